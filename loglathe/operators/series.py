"""Time series operators: lag and as-of join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from loglathe.functions.time import HOUR, bucket_number
from loglathe.plans.windows import with_running_aggregate


def with_previous(
    readings: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Add a `previous` struct with the preceding reading's time and value, or null for the first reading.

    Timestamps must be unique within each series.
    """
    return with_running_aggregate(
        readings,
        "previous",
        F.max,
        struct(time_col, value_col),
        keys=keys,
        order=[time_col],
        slice_by=bucket_number(time_col, HOUR),
        include_current=False,
    )


def as_of_join(
    events: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    reading_time_col: str,
    tie_break: str,
) -> DataFrame:
    """Join each event to the latest reading at or before it, with no lookback limit.

    Readings with the same timestamp are resolved by the highest `tie_break`. Unmatched events get
    null reading columns. Events and readings are unioned into one timeline per key instead of being
    joined, so an event never fans out to multiple readings.
    """
    value_cols = [
        name
        for name in readings.columns
        if name not in (*keys, reading_time_col, tie_break)
    ]
    timeline_df = events.withColumns(
        {"_time": col(event_time_col), "_is_event": lit(True)}
    ).unionByName(
        readings.dropna(subset=[*keys, reading_time_col]).select(
            *keys,
            col(reading_time_col).alias("_time"),
            lit(False).alias("_is_event"),
            struct(reading_time_col, tie_break, *value_cols).alias("_reading"),
        ),
        allowMissingColumns=True,
    )
    forward_filled_df = with_running_aggregate(
        timeline_df,
        "_reading",
        F.max,
        col("_reading"),
        keys=keys,
        order=["_time", "_is_event"],
        slice_by=bucket_number("_time", HOUR),
    )
    return forward_filled_df.filter("_is_event").select(*events.columns, "_reading.*")
