"""Column expressions for timestamps, text, CSV fields and name similarity."""
