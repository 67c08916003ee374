"""Structured Streaming versions of ingestion, scoring and score monitoring."""
