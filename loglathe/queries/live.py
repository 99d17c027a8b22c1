"""Streaming queries that process all available data in a data directory's tables and then stop."""

from pyspark.sql import DataFrame, SparkSession

from loglathe.ingest.archiving import DEPRECATION_LOGGER
from loglathe.operators.loggers import under_logger
from loglathe.plans.lineage import scratch_folder
from loglathe.sinks.event_table import EventTable
from loglathe.sources.tables import read_table, stream_table
from loglathe.streaming import live
from loglathe.streaming.collection import Collection, prepare_lines, prepare_snapshots
from loglathe.streaming.rate_limit import start_daily_limit
from loglathe.streaming.runner import await_streams


def _refresh_and_read_view(view: live.LiveView, stream: DataFrame) -> DataFrame:
    scratch_dir = scratch_folder(stream.sparkSession, view.name)
    await_streams([view.start(stream, f"{scratch_dir}/table", f"{scratch_dir}/state")])
    return view.read(stream.sparkSession, f"{scratch_dir}/table")


def live_non_200(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running top five non-200 response codes per day."""
    return _refresh_and_read_view(
        live.non_200_view(), stream_table(spark, data_dir, "web_hits")
    )


def live_bytes_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running byte totals per 12-hour window, counting hits over an hour late separately."""
    return _refresh_and_read_view(
        live.bytes_view(), stream_table(spark, data_dir, "web_hits")
    )


def live_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a running approximate count of distinct geolocated visitors per day."""
    return _refresh_and_read_view(
        live.unique_visitors_view(), stream_table(spark, data_dir, "web_hits")
    )


def live_node_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running daily counts of warnings, errors and garbage collections per node."""
    return _refresh_and_read_view(
        live.node_health_view(), stream_table(spark, data_dir, "server_json_lines")
    )


def live_source_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot for each monitored host and whether the host has stopped reporting."""
    return _refresh_and_read_view(
        live.source_status_view(), stream_table(spark, data_dir, "metric_snapshots")
    )


def deprecation_suppress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deprecation warnings, rate-limited to one per day, message and caller."""
    scratch_dir = scratch_folder(spark, "passed-warnings")
    warnings_df = stream_table(spark, data_dir, "log_records").filter(
        under_logger(DEPRECATION_LOGGER)
    )
    await_streams(
        [start_daily_limit(warnings_df, f"{scratch_dir}/table", f"{scratch_dir}/state")]
    )
    emitted_df = EventTable(spark, f"{scratch_dir}/table").read()
    return emitted_df.selectExpr(
        "event_date AS day", "message", "opaque_id", "record_id", "ts"
    )


def monitoring_policy_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all enabled log and metric streams concurrently and return a summary of each target."""
    scratch_dir = scratch_folder(spark, "collection")
    collection = Collection(
        f"{scratch_dir}/targets",
        f"{scratch_dir}/state",
        tags=("monitoring", "search", "portal"),
    )
    streams = {
        "server-logs": prepare_lines(
            stream_table(spark, data_dir, "server_json_lines"), "_server.json"
        ),
        "portal-logs": prepare_lines(
            stream_table(spark, data_dir, "app_lines"), ".json", dataset="portal.log"
        ),
        "metrics": prepare_snapshots(stream_table(spark, data_dir, "metric_snapshots")),
    }
    collection.run(read_table(spark, data_dir, "stream_policy"), streams)
    return collection.summary(spark)
