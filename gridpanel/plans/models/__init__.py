"""Jobs that fit and apply models."""
