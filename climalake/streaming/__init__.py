"""Structured Streaming jobs: incremental ingest, quarantine and continuously merged tables."""
