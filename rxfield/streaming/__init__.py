"""Structured Streaming: file streams with the declared schema, running aggregates and the sales ingest."""
