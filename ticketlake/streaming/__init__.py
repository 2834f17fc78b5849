"""Structured Streaming jobs: CSV ingest into bronze and stateful stream reports."""
