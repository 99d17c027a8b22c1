"""Detect sources that have stopped sending events."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loglathe.functions.time import DAY, MICROS_PER_SECOND, micros_between
from loglathe.plans.lineage import materialize

INACTIVITY_TIMEOUT = 14 * DAY


def with_idle_micros(sources: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add `idle_micros`: the time from each row's `last_seen` to `as_of`.

    `as_of` defaults to the latest `last_seen`, so replaying historical data reproduces the original results.
    """
    reference_time = lit(as_of) if as_of else sources.agg(F.max("last_seen")).scalar()
    return sources.withColumn(
        "idle_micros", micros_between("last_seen", reference_time)
    )


def silent_sources(
    events: DataFrame,
    timeout_seconds: int = INACTIVITY_TIMEOUT,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each `host` with its latest `seen_at`, flagged `silent` if its idle time exceeds the timeout."""
    hosts = materialize(events.groupBy("host").agg(F.max("seen_at").alias("last_seen")))
    return (
        with_idle_micros(hosts, as_of)
        .selectExpr(
            "host", "last_seen", f"idle_micros DIV {MICROS_PER_SECOND} AS idle_seconds"
        )
        .withColumn("silent", col("idle_seconds") > timeout_seconds)
    )
