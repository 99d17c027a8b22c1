"""Rate limiting for repeated warnings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loglathe.functions.time import utc_date
from loglathe.operators.repeats import WARNING_KEYS, deduplicate_records, fill_null_keys
from loglathe.plans.lineage import materialize
from loglathe.sinks.event_table import EventTable
from loglathe.streaming.runner import start_stream


def start_daily_limit(
    records: DataFrame,
    table_path: str,
    checkpoint: str,
    keys: Sequence[str] = WARNING_KEYS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends one record per UTC day and `keys` to the event table at `table_path`.

    The table itself serves as the deduplication state: each batch is deduplicated and then checked against
    the stored records for the dates it covers. This needs no watermark or in-memory state, and
    high-volume warnings are reduced before the shuffle.
    """
    dedup_keys = ["event_date", *keys]

    def write_batch(batch: DataFrame, load_id: str) -> None:
        table = EventTable(batch.sparkSession, table_path)
        deduplicated = deduplicate_records(batch, dedup_keys).select(*batch.columns)
        table.append(table.unseen(materialize(deduplicated), dedup_keys), load_id)

    dated_records = fill_null_keys(records, keys).withColumn(
        "event_date", utc_date("ts")
    )
    return start_stream(dated_records, "daily-limit", checkpoint, write_batch, every)


def deduplicate_within_watermark(
    records: DataFrame, delay: str, keys: Sequence[str] = WARNING_KEYS
) -> DataFrame:
    """Deduplicate a stream by `keys` within a watermark `delay`, such as "1 hour".

    This needs no table, but records that arrive more than `delay` late are also dropped.
    """
    return (
        fill_null_keys(records, keys)
        .withWatermark("ts", delay)
        .dropDuplicatesWithinWatermark(list(keys))
    )
