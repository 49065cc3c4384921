"""Structured Streaming versions of the profiling jobs."""
