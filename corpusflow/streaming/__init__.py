"""Structured Streaming versions of ingestion, run-log upserts and classification."""
