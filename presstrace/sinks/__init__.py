"""Parquet sinks that stay consistent when a write is interrupted."""
