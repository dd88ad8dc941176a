"""Structured Streaming jobs: feed ingest, raw archiving and live aggregates."""
