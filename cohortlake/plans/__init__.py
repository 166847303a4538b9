"""End-to-end jobs: ingest runs and the named jobs over given tables."""
