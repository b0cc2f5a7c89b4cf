"""Structured Streaming jobs: score arriving export files, publish runs as they complete, ingest pixels."""
