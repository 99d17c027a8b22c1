"""Deduplication of log records, keeping the first occurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by, struct

# Warnings are duplicates when they have the same message and caller.
WARNING_KEYS = ("message", "opaque_id")


def fill_null_keys(records: DataFrame, keys: Sequence[str] = WARNING_KEYS) -> DataFrame:
    """Replace nulls in `keys` with empty strings so that null and empty keys are grouped together."""
    return records.fillna("", list(keys))


def deduplicate_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the earliest record in each group, ordered by `ts` and then `record_id`.

    Adds `suppressed`, the number of duplicates removed, and the group's `last_ts`. Uses an
    aggregation instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in records.columns if name not in keys]
    return (
        records.groupBy(*keys)
        .agg(
            min_by(struct(*value_cols), struct("ts", "record_id")).alias("_first"),
            expr("count(*) - 1 AS suppressed"),
            expr("max(ts) AS last_ts"),
        )
        .select(*keys, "_first.*", "suppressed", "last_ts")
    )
