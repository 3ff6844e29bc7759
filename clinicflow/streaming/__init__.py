"""Structured Streaming ingest of arriving landing files."""
