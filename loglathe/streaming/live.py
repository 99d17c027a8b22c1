"""Streaming aggregations maintained as materialized views."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, when, window
from pyspark.sql.streaming import StreamingQuery

from loglathe.functions.time import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
)
from loglathe.operators.buckets import cardinality, count, sum_of
from loglathe.operators.inactivity import INACTIVITY_TIMEOUT, with_idle_micros
from loglathe.operators.loggers import ERROR_LEVELS, has_level
from loglathe.operators.ranking import top_per_parent
from loglathe.parsers.server_json import DEFAULT_SERVICE, parse_server_json
from loglathe.session import configured
from loglathe.sinks.keyed_table import KeyedTable
from loglathe.streaming.runner import start_stream


@dataclass(frozen=True)
class LiveView:
    """A materialized view: `aggregate` groups a stream by `keys` and `present` post-processes stored rows on read.

    Rankings and comparisons across keys belong in `present`, since any batch can change them.
    Every batch commits all `state_partitions`, so keep the number low for views with few keys per day.
    For keys that grow with the data, pass None to use the session's shuffle partitions. The number
    is fixed when the query first starts.
    """

    name: str
    keys: Sequence[str]
    aggregate: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame] | None = None
    state_partitions: int | None = 4

    def start(
        self,
        stream: DataFrame,
        table_path: str,
        checkpoint: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the query that maintains the table at `table_path`. Each batch upserts only the changed rows."""

        def write_batch(updates: DataFrame, load_id: str) -> None:
            if not KeyedTable(updates.sparkSession, table_path, self.keys).upsert(
                updates, load_id
            ):
                # Force evaluation, since the aggregation state only advances if the batch is computed.
                updates.write.format("noop").mode("append").save()

        settings = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with configured(stream.sparkSession, settings):
            return start_stream(
                self.aggregate(stream),
                self.name,
                checkpoint,
                write_batch,
                every,
                output_mode="update",
            )

    def read(self, spark: SparkSession, table_path: str) -> DataFrame:
        """Read the view as of the last completed batch."""
        df = KeyedTable(spark, table_path, self.keys).read()
        return self.present(df) if self.present else df


def live_histogram(
    events: DataFrame,
    seconds: int,
    keys: Sequence[str] = (),
    lateness: str | None = None,
    **metrics: Column,
) -> DataFrame:
    """Compute `metrics` by `keys` and tumbling window over `ts`, identified by `bucket_start`.

    By default there is no watermark, so late events are kept and the state holds a row for every bucket seen.
    Setting `lateness`, such as "2 days", adds a watermark that evicts older buckets and drops their late events.
    """
    if lateness:
        events = events.withWatermark("ts", lateness)
    return (
        events.groupBy(window("ts", f"{seconds:d} seconds"), *keys)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(expr("window.start AS bucket_start"), *keys, *metrics)
    )


def _aggregate_daily(
    events: DataFrame, keys: Sequence[str] = (), **metrics: Column
) -> DataFrame:
    buckets = live_histogram(events, DAY, keys, **metrics)
    return buckets.select(utc_date("bucket_start").alias("day"), *keys, *metrics)


def non_200_view(top_n: int = 5) -> LiveView:
    """Build a view over hits with each day's most frequent non-200 response codes."""
    return LiveView(
        "non-200",
        ["day", "response"],
        lambda hits: _aggregate_daily(
            hits.filter("response != 200"), ["response"], hits=count()
        ),
        lambda counts: top_per_parent(counts, ["day"], "response", "hits", top_n),
    )


def bytes_view(seconds: int = 12 * HOUR, late_after_seconds: int = HOUR) -> LiveView:
    """Build a view over hits with the on-time hit count, on-time bytes and late hit count per time bucket.

    Lateness is determined by each hit's `ingested_at`. A watermark would make it depend on batch boundaries,
    and would drop late hits without recording which bucket they belonged to.
    """

    def aggregate(hits: DataFrame) -> DataFrame:
        is_late = (
            micros_between("ts", "ingested_at") > late_after_seconds * MICROS_PER_SECOND
        )
        on_time_bytes = sum_of(when(~is_late, hits["bytes"]))
        return live_histogram(
            hits,
            seconds,
            hits=count_if(~is_late),
            bytes=on_time_bytes,
            late_hits=count_if(is_late),
        )

    return LiveView("bytes", ["bucket_start"], aggregate)


def unique_visitors_view() -> LiveView:
    """Build a view of daily geolocated hits and approximate distinct visitors, using one small sketch per day."""

    def aggregate(hits: DataFrame) -> DataFrame:
        geolocated_hits = hits.filter("geoip.ip IS NOT NULL")
        return _aggregate_daily(
            geolocated_hits, hits=count(), visitors=cardinality("geoip.ip", approx=True)
        )

    return LiveView("unique-visitors", ["day"], aggregate)


def node_health_view(
    service: str = DEFAULT_SERVICE, state_partitions: int | None = None
) -> LiveView:
    """Build a view over JSON server lines with each host's daily warning, error and GC report counts."""

    def aggregate(lines: DataFrame) -> DataFrame:
        return (
            parse_server_json(lines, service)
            .groupBy("host", utc_date(coalesce("ts", "read_at")).alias("day"))
            .agg(
                count().alias("events"),
                count_if(has_level("warn")).alias("warnings"),
                count_if(has_level(*ERROR_LEVELS)).alias("errors"),
                F.count("gc_kind").alias("gc_reports"),
            )
        )

    return LiveView(
        "node-health", ["host", "day"], aggregate, state_partitions=state_partitions
    )


def source_status_view(
    timeout_seconds: int = INACTIVITY_TIMEOUT, state_partitions: int | None = None
) -> LiveView:
    """Build a view of each host's latest metric snapshot, with a `silent` flag for inactive hosts."""

    def aggregate(snapshots: DataFrame) -> DataFrame:
        latest = expr(
            "max(struct(polled_at AS last_seen, snapshot_id, dataset, payload)) AS latest"
        )
        return snapshots.groupBy("host").agg(latest).select("host", "latest.*")

    def flag_inactive_hosts(hosts: DataFrame) -> DataFrame:
        is_inactive = col("idle_micros") > timeout_seconds * MICROS_PER_SECOND
        return (
            with_idle_micros(hosts)
            .withColumn("silent", is_inactive)
            .drop("idle_micros")
        )

    return LiveView(
        "source-status", ["host"], aggregate, flag_inactive_hosts, state_partitions
    )
