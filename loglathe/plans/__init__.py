"""Helpers for tuning Spark query plans on large, skewed data."""
