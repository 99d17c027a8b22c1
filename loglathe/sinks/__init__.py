"""Table and archive sinks that write each load exactly once."""
