"""Structured Streaming jobs: CSV export ingest and the running per-country rating table."""
