"""Structured Streaming versions of the ingest and user-state jobs."""
