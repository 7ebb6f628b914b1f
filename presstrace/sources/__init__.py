"""Readers that convert files, messages and plant records to the declared schemas."""
