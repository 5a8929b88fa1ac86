"""Jobs that process daily city weather data."""
