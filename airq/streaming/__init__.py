"""Structured Streaming jobs: incremental ingest and continuously maintained daily results."""
