"""Structured Streaming jobs: the ingest pipeline and running aggregates over the topic."""
