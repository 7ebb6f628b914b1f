"""Structured Streaming jobs that update stored tables as readings arrive."""
