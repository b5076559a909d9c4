"""Structured Streaming jobs: live reports, resumable ingest and fact appends."""
