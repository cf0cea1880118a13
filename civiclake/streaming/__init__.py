"""Structured Streaming: CSV ingestion and incremental table updates as raw rows arrive."""
