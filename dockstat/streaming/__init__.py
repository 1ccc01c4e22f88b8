"""Structured Streaming jobs: feed ingest, status landing and live reports."""
