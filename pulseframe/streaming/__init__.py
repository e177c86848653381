"""Structured Streaming ingestion, scoring and monitoring."""
