"""Structured Streaming versions of the ingest and of the lookup service."""
