"""Incremental jobs over arriving corpus lines (Structured Streaming)."""
