"""Jobs that ingest raw files and archives into typed tables."""
