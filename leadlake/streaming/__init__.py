"""Structured Streaming jobs: keyed-table ingestion and arrival monitoring."""
