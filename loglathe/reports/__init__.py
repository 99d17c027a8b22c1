"""Reports on parsed events. Each takes one or more DataFrames and returns a DataFrame."""
