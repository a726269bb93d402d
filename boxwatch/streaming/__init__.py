"""Structured Streaming versions of the ingest, detection and monitoring jobs."""
