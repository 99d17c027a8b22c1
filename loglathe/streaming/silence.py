"""Alert once when a source becomes inactive and again when it recovers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lead, lit, when
from pyspark.sql.streaming import StreamingQuery

from loglathe.functions.time import MICROS_PER_SECOND, micros_between
from loglathe.operators.combine import union_all
from loglathe.operators.inactivity import INACTIVITY_TIMEOUT
from loglathe.plans.lineage import materialize
from loglathe.sinks.event_table import EventTable
from loglathe.sinks.keyed_table import KeyedTable
from loglathe.storage import LOAD_COLUMN
from loglathe.streaming.runner import start_stream

_MONITOR_KEYS = ("timeout_seconds", "host")
_TIMEOUT_MICROS = f"(timeout_seconds * {MICROS_PER_SECOND})"


@dataclass(frozen=True)
class SilenceMonitor:
    """Monitors a stream of heartbeats (rows with `host` and `seen_at`) against each of the `timeouts`, in seconds.

    The clock is the maximum event time across all hosts, at microsecond precision, so a replay produces the same
    alerts. A host is reported `silent` in the same batch that advances the clock more than a timeout past its
    `last_seen`, and `returned` on its next heartbeat. Heartbeats older than the host's latest, duplicates and rows
    with a null are ignored. Each host's last seen time and `silent` flag are stored in `<output>/hosts`.
    """

    output: str
    state: str
    timeouts: Sequence[int] = (INACTIVITY_TIMEOUT,)

    def __post_init__(self):
        if not self.timeouts or min(self.timeouts) < 1:
            raise ValueError("give at least one timeout, and none below a second")

    def start(self, heartbeats: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start appending alerts. With a trigger interval `every`, such as "10 seconds", the query keeps running."""
        return start_stream(
            heartbeats.select("host", "seen_at"),
            "silence",
            self.state,
            self.advance,
            every,
        )

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Read alerts: `timeout_seconds`, `host`, `last_seen`, `kind` and `alert_ts` (the expiry or recovery time)."""
        return self._alerts(spark).read().drop(LOAD_COLUMN)

    def advance(self, heartbeats: DataFrame, load_id: str) -> None:
        """Process one batch. Alerts are written before host state is updated, so a retry starts from the same state."""
        spark = heartbeats.sparkSession
        host_state = KeyedTable(spark, f"{self.output}/hosts", _MONITOR_KEYS)
        if host_state.has_load(load_id):
            return
        spans = self._spans(heartbeats).withColumn(
            "was_silent", lit(None).cast("boolean")
        )
        if host_state.exists():
            spans = union_all(
                [spans, host_state.read().withColumnRenamed("silent", "was_silent")]
            )
        gaps = _detect_gaps(materialize(spans))
        expiry_sql = f"timestamp_micros(unix_micros(last_seen) + {_TIMEOUT_MICROS})"
        alerts_sql = f"""inline(filter(array(
            struct('silent' AS kind, if(was_silent, NULL, {expiry_sql}) AS alert_ts),
            struct('returned' AS kind, next_seen AS alert_ts)), alert -> alert.alert_ts IS NOT NULL))"""
        self._alerts(spark).append(
            gaps.filter("silent").selectExpr(*_MONITOR_KEYS, "last_seen", alerts_sql),
            load_id,
        )
        updates = gaps.filter(
            "next_seen IS NULL AND silent IS DISTINCT FROM was_silent"
        )
        host_state.upsert(
            updates.select(*_MONITOR_KEYS, "last_seen", "silent"), load_id
        )

    def _alerts(self, spark: SparkSession) -> EventTable:
        return EventTable(spark, f"{self.output}/alerts", partition_by=())

    def _spans(self, heartbeats: DataFrame) -> DataFrame:
        """Aggregate heartbeats to `first_seen` and `last_seen` per host and timeout-sized time bucket.

        No gap within a bucket can exceed the timeout, so even the busiest host needs only two timestamps per bucket.
        """
        timeouts = lit(sorted(set(self.timeouts))).cast("array<bigint>")
        return (
            heartbeats.filter("host IS NOT NULL AND seen_at IS NOT NULL")
            .select(explode(timeouts).alias("timeout_seconds"), "host", "seen_at")
            .groupBy(
                *_MONITOR_KEYS,
                expr(
                    f"unix_micros(seen_at) - pmod(unix_micros(seen_at), {_TIMEOUT_MICROS}) AS slot"
                ),
            )
            .agg(
                F.min("seen_at").alias("first_seen"),
                F.max("seen_at").alias("last_seen"),
            )
            .drop("slot")
        )


def _detect_gaps(spans: DataFrame) -> DataFrame:
    """Add the next span's start time and a `silent` flag for gaps that exceed the timeout.

    Spans from stored host state have a non-null `was_silent`.
    """
    host_window = Window.partitionBy(*_MONITOR_KEYS)
    max_ts = spans.agg(F.max("last_seen")).scalar()
    return (
        spans.withColumn(
            "known",
            F.max(when(col("was_silent").isNotNull(), col("last_seen"))).over(
                host_window
            ),
        )
        .filter("was_silent IS NOT NULL OR known IS NULL OR last_seen > known")
        .withColumn(
            "next_seen", lead("first_seen").over(host_window.orderBy("last_seen"))
        )
        .withColumn(
            "silent",
            micros_between("last_seen", coalesce("next_seen", max_ts))
            > expr(_TIMEOUT_MICROS),
        )
    )
