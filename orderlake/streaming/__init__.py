"""Structured Streaming jobs that update a lake's tables as records arrive."""
