"""Structured Streaming versions of ingest and of the state the reports keep."""
