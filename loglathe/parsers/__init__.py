"""Parsers for each log type. Malformed lines are flagged and kept, never dropped."""
