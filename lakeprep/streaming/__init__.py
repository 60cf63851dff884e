"""Structured Streaming versions of the ingest, monitoring and crawl jobs."""
