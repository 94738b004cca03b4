"""Incremental loads and continuously updated aggregates with Structured Streaming."""
