"""Batch jobs that read a source and write or maintain the stored outputs."""
