"""Predefined queries over a directory of plant tables.

Each query is a function of ``(spark, data_dir)``. The accompanying ``*_SQL`` constant is a DuckDB reference
implementation, written for clarity rather than scalability; the tests compare the two results.
"""
