"""Structured Streaming jobs: bronze ingest, silver dimensions and facts, alerts."""
