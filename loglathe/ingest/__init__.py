"""End-to-end jobs that ingest log data from the landing zone into tables."""
