"""Transformations of readings and bins; each takes DataFrames and returns a DataFrame."""
