"""Structured Streaming jobs that incrementally update features as records arrive."""
