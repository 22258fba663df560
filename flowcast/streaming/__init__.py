"""Structured Streaming jobs: incremental ingest with exactly-once file output."""
