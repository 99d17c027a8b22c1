"""Ingestion of metric snapshots into a table with one row per measurement."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loglathe.functions.time import utc_date
from loglathe.ingest.job import IngestJob
from loglathe.parsers.metrics import (
    decode_snapshots,
    enabled_snapshots,
    measurements,
    unreadable_snapshots,
)
from loglathe.plans.lineage import materialize
from loglathe.sinks.event_table import EventTable, filter_new_rows
from loglathe.sources.envelopes import MetricSnapshots
from loglathe.sources.landing import LandingSource
from loglathe.sources.schemas import STREAM_POLICY
from loglathe.streaming.runner import BatchWriter

# A redelivered snapshot is an exact copy, so only its own event date needs checking for duplicates.
_SNAPSHOT_KEY = ("event_date", "snapshot_id")


@dataclass(frozen=True)
class MetricIngest(IngestJob):
    """Ingests every numeric value from the metric streams enabled in the `policy` Parquet table.

    Redelivered snapshots are deduplicated within and across runs. Unreadable payloads are
    quarantined with a failure reason.
    """

    policy: str

    def source_at(self, path: str) -> LandingSource:
        return MetricSnapshots(path)

    def prepare(self, spark: SparkSession) -> BatchWriter:
        policy = spark.read.schema(STREAM_POLICY).parquet(self.policy)
        measurements_table = self.measurements(spark)
        quarantine_table = self.quarantine(spark)

        def write_batch(snapshots: DataFrame, load_id: str) -> None:
            enabled = enabled_snapshots(snapshots, policy).withColumn(
                "event_date", utc_date("polled_at")
            )
            new_snapshots = filter_new_rows(
                [measurements_table, quarantine_table], enabled, _SNAPSHOT_KEY
            )
            decoded = materialize(decode_snapshots(new_snapshots))
            measurements_table.append(
                measurements(decoded).withColumn("event_date", utc_date("ts")), load_id
            )
            quarantine_table.append(unreadable_snapshots(decoded), load_id)

        return write_batch

    def measurements(self, spark: SparkSession) -> EventTable:
        return self.tables(spark).table(
            "measurements", partition_by=("dataset", "event_date")
        )

    def quarantine(self, spark: SparkSession) -> EventTable:
        return self.tables(spark).table("quarantine", partition_by=())
