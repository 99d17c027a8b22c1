"""Queries for log levels, sinks, layouts, archives and retention over `log_records` and `archive_files`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from loglathe.functions.layouts import (
    app_text,
    json_line,
    layout_by,
    parse_json_lines,
    server_text,
)
from loglathe.functions.text import ascii_lower
from loglathe.functions.time import utc_date
from loglathe.ingest.archiving import (
    DEPRECATION_LOGGER,
    SERVER_ARCHIVE_BYTES,
    DEFAULT_LOGGING_CONFIG,
    LogArchives,
)
from loglathe.operators import retention
from loglathe.operators.loggers import fan_out, filter_levels, under_logger
from loglathe.operators.repeats import WARNING_KEYS, deduplicate_records, fill_null_keys
from loglathe.operators.rollover import plan_rollover
from loglathe.plans.lineage import scratch_folder
from loglathe.sinks.archives import ArchiveStore
from loglathe.sinks.event_table import EventTable
from loglathe.sources.tables import read_table

ROLLOVER_LIMITS = (SERVER_ARCHIVE_BYTES, 1024)


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_records")


def _text_line() -> Column:
    return layout_by("service", {"portal": app_text}, default=server_text)


def logger_level_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that meet their logger's level threshold, with the matching rule."""
    filtered_df = filter_levels(
        _read_records(spark, data_dir), DEFAULT_LOGGING_CONFIG.services
    )
    return filtered_df.select(
        "record_id", ascii_lower("log_level").alias("log_level"), "rule", "threshold"
    )


def logger_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each record to the partition of every sink its logger routes to, and return the assignments."""
    sink_table = EventTable(
        spark, scratch_folder(spark, "sinks"), partition_by=["sink"]
    )
    sink_table.append(
        fan_out(_read_records(spark, data_dir), DEFAULT_LOGGING_CONFIG.services), "all"
    )
    return sink_table.read().select("record_id", "sink", "rule")


def format_pattern_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record using its service's bracketed text layout."""
    return _read_records(spark, data_dir).select(
        "record_id", _text_line().alias("line")
    )


def deprecation_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each deprecation warning per caller, with its duplicate count."""
    warnings_df = _read_records(spark, data_dir).filter(
        under_logger(DEPRECATION_LOGGER)
    )
    return deduplicate_records(
        fill_null_keys(warnings_df.select(*WARNING_KEYS, "record_id", "ts", "host")),
        WARNING_KEYS,
    )


def archive_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan archive rollover for each host's daily text log, with size limits of 256 MB and 1 KB."""
    sized_df = _read_records(spark, data_dir).withColumns(
        {"day": utc_date("ts"), "size": octet_length(_text_line()) + 1}
    )
    return plan_rollover(sized_df, ["host", "day"], ROLLOVER_LIMITS)


def json_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all records to daily JSON archives and read them back."""
    archives = ArchiveStore(spark, scratch_folder(spark, "json-archives"))
    archives.write(
        _read_records(spark, data_dir), json_line(), "all", SERVER_ARCHIVE_BYTES
    )
    return parse_json_lines(archives.lines()).selectExpr(
        "record_id",
        "date(substring_index(archive, '-', 3)) AS archive_day",
        "line",
        "ts",
        "log_level",
        "logger",
        "cluster_name",
        "node_name",
        "message",
        "opaque_id",
        "stack_trace",
    )


def log_archive_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all records using the default logging config and return a daily summary of the archives."""
    archives = LogArchives(spark, scratch_folder(spark, "log-archives"))
    archives.run(_read_records(spark, data_dir), "all")
    return archives.daily_contents()


def retain_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each host's server archives as expired once their cumulative size, newest first, exceeds 2 GB."""
    archives_df = read_table(spark, data_dir, "archive_files").filter(
        "startswith(file_name, cluster_name || '-')"
    )
    flagged_df = retention.retain_by_size(
        archives_df,
        ["host", "cluster_name"],
        DEFAULT_LOGGING_CONFIG.retention.max_bytes,
    )
    return flagged_df.select("host", "file_name", "running_bytes", "expired")


def retain_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each host's deprecation and slow log archives as expired, except the newest four per stream."""
    policy = DEFAULT_LOGGING_CONFIG.retention
    archives_df = read_table(spark, data_dir, "archive_files").filter(
        col("log_stream").isin(list(policy.counted_sinks))
    )
    flagged_df = retention.retain_newest(
        archives_df, ["host", "cluster_name", "log_stream"], policy.max_files
    )
    return flagged_df.select("host", "file_name", "log_stream", "recency", "expired")
