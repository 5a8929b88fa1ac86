"""Storage layer: scratch tables, output directories and incrementally updated tables."""
