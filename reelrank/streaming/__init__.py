"""Structured Streaming jobs that update tables incrementally as interactions arrive."""
