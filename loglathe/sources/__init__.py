"""Readers for log files, log shipper envelopes and Parquet tables."""
