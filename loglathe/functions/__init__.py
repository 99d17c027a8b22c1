"""Column expressions that work in both batch and streaming queries."""
