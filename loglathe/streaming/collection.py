"""Run all streams of a collection policy concurrently, writing each dataset to its own table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit, map_from_arrays, try_element_at
from pyspark.sql.streaming import StreamingQuery

from loglathe.operators.buckets import cardinality, count
from loglathe.operators.policy import enabled_kinds
from loglathe.sinks.warehouse import Warehouse
from loglathe.streaming.runner import await_streams, start_all, start_stream

_SUMMARY_SCHEMA = (
    "dataset string, kind string, target string, events bigint, hosts bigint"
)


def prepare_lines(
    lines: DataFrame, path_suffix: str = "", dataset: str | None = None
) -> DataFrame:
    """Convert lines whose path ends in `path_suffix` to the `Collection` input schema.

    Pass `dataset` to tag lines that have no such column.
    """
    return lines.filter(lines["path"].endswith(path_suffix)).select(
        lit(dataset).alias("dataset") if dataset else "dataset",
        "host",
        expr(
            f"{'read_at' if 'read_at' in lines.columns else 'current_timestamp()'} AS received_at"
        ),
        "path",
        "file_id",
        expr("line_no AS position"),
        "message",
    )


def prepare_snapshots(snapshots: DataFrame) -> DataFrame:
    """Convert metric snapshots to the `Collection` input schema."""
    return snapshots.selectExpr(
        "dataset",
        "host",
        "polled_at AS received_at",
        "string(NULL) AS path",
        "bigint(NULL) AS file_id",
        "snapshot_id AS position",
        "payload AS message",
    )


@dataclass(frozen=True)
class Collection:
    """Writes the raw events of enabled datasets to `<output>/<kind>-<dataset>-<namespace>`."""

    output: str
    state: str
    namespace: str = "default"
    tags: Sequence[str] = ("monitoring",)

    def start(
        self,
        policy: DataFrame,
        streams: Mapping[str, DataFrame],
        every: str | None = None,
    ) -> list[StreamingQuery]:
        """Validate the policy, then start the named streams, each with its own checkpoint."""
        kinds = enabled_kinds(policy)
        if not kinds:
            return []
        targets = [
            f"{kind}-{dataset}-{self.namespace}" for dataset, kind in kinds.items()
        ]
        kind = try_element_at(
            map_from_arrays(lit(list(kinds)), lit(list(kinds.values()))), "dataset"
        )
        metadata_columns = {
            "namespace": lit(self.namespace),
            "tags": lit(list(self.tags)).cast("array<string>"),
            "route": concat_ws("-", "kind", "dataset", lit(self.namespace)),
        }

        def write_batch(batch: DataFrame, load_id: str) -> None:
            Warehouse(batch.sparkSession, self.output).append_routed(
                batch, targets, load_id, partition_by=()
            )

        def start_query(name: str, events: DataFrame) -> StreamingQuery:
            enabled_events = (
                events.withColumn("kind", kind)
                .filter("kind IS NOT NULL")
                .withColumns(metadata_columns)
            )
            return start_stream(
                enabled_events, name, f"{self.state}/{name}", write_batch, every
            )

        return start_all(start_query(name, events) for name, events in streams.items())

    def run(
        self,
        policy: DataFrame,
        streams: Mapping[str, DataFrame],
        every: str | None = None,
    ) -> None:
        """Start the streams and wait for all of them to terminate."""
        await_streams(self.start(policy, streams, every))

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the event count and distinct host count for each target table."""
        warehouse = Warehouse(spark, self.output)
        pattern = f"*-{self.namespace}"
        if not warehouse.names(pattern):
            return spark.createDataFrame([], _SUMMARY_SCHEMA)
        return (
            warehouse.scan(pattern, label="target")
            .groupBy("dataset", "kind", "target")
            .agg(count().alias("events"), cardinality("host").alias("hosts"))
        )
