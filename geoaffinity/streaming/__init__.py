"""Structured Streaming forms of post ingestion and monthly place activity."""
