"""Structured Streaming jobs that update tables incrementally as records arrive."""
