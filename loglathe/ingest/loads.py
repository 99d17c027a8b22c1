"""Idempotent batch loads into tables. Each load id is applied exactly once, regardless of retries."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from loglathe.functions.time import utc_date
from loglathe.operators.buckets import breakdown, count, daily, sum_of, terms
from loglathe.sinks.event_table import EventTable
from loglathe.sinks.keyed_table import KeyedTable

SOURCE_POSITION = ("file_id", "log_offset")


def split_loads_by_arrival(
    df: DataFrame, cutoff_dates: Sequence[date], arrival_col: str = "ingested_at"
) -> Iterator[tuple[int, DataFrame]]:
    """Split a backlog into loads numbered from 1, starting a new load at each of the UTC `cutoff_dates`."""
    for load_number, cutoff in enumerate(sorted(cutoff_dates), start=1):
        is_before_cutoff = f"{arrival_col} < timestamp'{cutoff} 00:00:00Z'"
        yield load_number, df.filter(is_before_cutoff)
        df = df.filter(f"{arrival_col} IS NULL OR NOT {is_before_cutoff}")
    yield len(cutoff_dates) + 1, df


def append_hits(table: EventTable, hits: DataFrame, load_id: str) -> bool:
    """Append hits with all their columns, deriving `event_date` from `ts`, or from `ingested_at` if `ts` is null."""
    return table.append(
        hits.withColumn("event_date", utc_date(coalesce("ts", "ingested_at"))), load_id
    )


def merge_deliveries(table: EventTable, envelopes: DataFrame, load_id: str) -> bool:
    """Insert the shipped lines whose source position is not already in the table.

    Redeliveries are deduplicated within and across loads. Identical text at a different position is kept.
    """
    if table.has_load(load_id):
        return False
    # A redelivered line is an exact copy, so only its own date partition needs checking for duplicates.
    deduplicated = envelopes.dropDuplicates(list(SOURCE_POSITION)).withColumn(
        "event_date", utc_date("shipped_at")
    )
    return table.append(
        table.unseen(deduplicated, ("event_date", *SOURCE_POSITION)), load_id
    )


class DailyTraffic:
    """Hit and byte totals per day and response code, updated incrementally from numbered loads."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, keys=["day", "response"])

    def add(self, hits: DataFrame, load_number: int) -> bool:
        """Add a load to the totals. Late-arriving hits update their event date; other rows are not rewritten."""
        keys = self._table.keys
        totals = breakdown(
            hits,
            [daily(), terms("response", "response")],
            hits=count(),
            bytes=sum_of("bytes"),
        )
        updates = totals.selectExpr(
            "*", f"{load_number:d} AS first_load", f"{load_number:d} AS last_load"
        )
        if self._table.exists():
            updates = (
                updates.alias("new")
                .join(self.read().alias("old"), keys, "left")
                .selectExpr(
                    *keys,
                    "new.hits + coalesce(old.hits, 0) AS hits",
                    "new.bytes + coalesce(old.bytes, 0) AS bytes",
                    "least(new.first_load, old.first_load) AS first_load",
                    "greatest(new.last_load, old.last_load) AS last_load",
                )
            )
        return self._table.upsert(updates, str(load_number))

    def read(self) -> DataFrame:
        return self._table.read()
