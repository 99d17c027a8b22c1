"""Filtering, routing, archiving and retention of log records according to a logging configuration."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    lit,
    map_from_arrays,
    row_number,
)

from loglathe.functions.layouts import (
    Layout,
    app_text,
    json_line,
    layout_by,
    server_text,
)
from loglathe.operators.combine import union_all
from loglathe.operators.loggers import (
    ROOT,
    LoggerRule,
    ServiceLogging,
    fan_out,
    filter_levels,
)
from loglathe.operators.repeats import WARNING_KEYS, deduplicate_records
from loglathe.operators.retention import retain_by_size
from loglathe.plans.lineage import materialize
from loglathe.sinks.archives import ArchiveStore
from loglathe.sinks.compaction import MIN_PARTS_TO_COMPACT, keep_compact
from loglathe.sinks.event_table import EventTable
from loglathe.sinks.keyed_table import KeyedTable
from loglathe.storage import LOAD_COLUMN

MB = 2**20
GB = 2**30

_WARNING_KEY = ["host", "sink", "warning"]
_ARCHIVE_KEY = ["host", "sink", "archive"]


@dataclass(frozen=True)
class ArchiveSink:
    """Write settings for a sink. With `first_only`, warnings are deduplicated per host, keeping the first."""

    layout: Layout
    max_bytes: int
    daily: bool = False
    first_only: bool = False


@dataclass(frozen=True)
class RetentionPolicy:
    """Per-host retention limits: a total of `max_bytes` across the archives of all `sized_sinks`, and the
    newest `max_files` archives for each of the `counted_sinks`.
    """

    sized_sinks: Sequence[str] = ()
    max_bytes: int = 2 * GB
    counted_sinks: Sequence[str] = ()
    max_files: int = 4


@dataclass(frozen=True)
class LoggingConfig:
    """Logger rules per service and the sinks to archive. Unlisted sinks are not written."""

    services: Mapping[str, ServiceLogging]
    sinks: Mapping[str, ArchiveSink]
    retention: RetentionPolicy = RetentionPolicy()


DEPRECATION_LOGGER = "org.example.deprecation"
SERVER_ARCHIVE_BYTES = 256 * MB

# Log levels, sinks, size limits and retention for the search servers and their portal.
DEFAULT_LOGGING_CONFIG = LoggingConfig(
    services={
        "search": ServiceLogging(
            LoggerRule(ROOT, "info", ["console", "server_json", "server_text"]),
            [
                LoggerRule("org.example.action", "info"),
                LoggerRule(
                    DEPRECATION_LOGGER, "deprecation", ["deprecation"], additive=False
                ),
                LoggerRule(
                    "index.search.slowlog",
                    "trace",
                    ["index_search_slowlog"],
                    additive=False,
                ),
                LoggerRule(
                    "index.indexing.slowlog.index",
                    "trace",
                    ["index_indexing_slowlog"],
                    additive=False,
                ),
            ],
        ),
        "portal": ServiceLogging(
            LoggerRule(ROOT, "info", ["console", "portal_text", "portal_json"]),
            [
                LoggerRule("plugins", "info", ["portal_text"], additive=False),
                LoggerRule("search", "warn", ["portal_text"], additive=False),
            ],
        ),
    },
    sinks={
        "server_json": ArchiveSink(json_line, SERVER_ARCHIVE_BYTES, daily=True),
        "server_text": ArchiveSink(server_text, SERVER_ARCHIVE_BYTES, daily=True),
        "deprecation": ArchiveSink(json_line, GB, first_only=True),
        "index_search_slowlog": ArchiveSink(json_line, GB),
        "index_indexing_slowlog": ArchiveSink(json_line, GB),
        "portal_text": ArchiveSink(app_text, GB),
        "portal_json": ArchiveSink(json_line, GB),
    },
    retention=RetentionPolicy(
        sized_sinks=["server_json", "server_text"],
        counted_sinks=["deprecation", "index_search_slowlog", "index_indexing_slowlog"],
    ),
)


class LogArchives:
    """Manages log archives per host and sink in the `path` directory.

    A load reads the seen warnings and retained files only for its own hosts. Retention bounds the retained files, so
    the cost of a load does not grow with the archive history. The archive contents and expired files tables are
    compacted whenever they reach `merge_at` small parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        config: LoggingConfig = DEFAULT_LOGGING_CONFIG,
        merge_at: int = MIN_PARTS_TO_COMPACT,
    ):
        self.setup = config
        self.store = ArchiveStore(spark, path, keys=["host", "sink"], merge_at=merge_at)
        self.expiry_lists = EventTable(spark, f"{path}/expired", partition_by=())
        self._warnings = KeyedTable(
            spark, f"{path}/warnings", _WARNING_KEY, search_by="host"
        )
        self._retained = KeyedTable(
            spark, f"{path}/retained", ["host", "file_name"], search_by="host"
        )

    def run(self, records: DataFrame, load_id: str) -> None:
        """Archive a load, then record the newly expired files under its load id.

        An expired file is treated as deleted: it is never listed again and does not count towards its host's limits.
        """
        if not self._retained.has_load(load_id):
            self._write(records, load_id)
            self._expire(load_id)

    def daily_contents(self) -> DataFrame:
        """Return the archived record count and the first and last timestamps per host, sink and day."""
        return (
            self.store.contents()
            .groupBy("host", "sink", "day")
            .agg(
                F.sum("records").alias("records"),
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
            )
        )

    def expired(self) -> DataFrame:
        """Return the expired files across all loads. The files are only listed, not deleted."""
        return self.expiry_lists.read().drop(LOAD_COLUMN)

    def _write(self, records: DataFrame, load_id: str) -> None:
        """Filter by level, route by logger, deduplicate warnings and write the archives.

        Deduplication keeps the earliest occurrence from the first load that contains the warning.
        """
        sinks = self.setup.sinks
        sink = col("sink")
        routed = fan_out(
            filter_levels(records, self.setup.services), self.setup.services
        )
        routed = routed.select(*records.columns, "sink").filter(sink.isin(list(sinks)))
        needs_dedup = sink.isin(
            [name for name, settings in sinks.items() if settings.first_only]
        )
        warning_id = array(*(coalesce(key, lit("")) for key in WARNING_KEYS))
        new_warnings = deduplicate_records(
            routed.filter(needs_dedup).withColumn("warning", warning_id), _WARNING_KEY
        )
        if self._warnings.exists():
            seen_warnings = self._warnings.read(
                among=routed.filter(needs_dedup).select("host")
            )
            new_warnings = new_warnings.join(seen_warnings, _WARNING_KEY, "left_anti")
        new_warnings = materialize(new_warnings)
        size_limits = map_from_arrays(
            lit(list(sinks)), lit([settings.max_bytes for settings in sinks.values()])
        )
        self.store.write(
            routed.filter(~needs_dedup).unionByName(
                new_warnings.select(*routed.columns)
            ),
            layout_by(
                "sink",
                {name: settings.layout for name, settings in sinks.items()},
                default=json_line,
            ),
            load_id,
            max_bytes=size_limits[sink],
            daily=sink.isin(
                [name for name, settings in sinks.items() if settings.daily]
            ),
        )
        self._warnings.upsert(new_warnings.select(*_WARNING_KEY), load_id)

    def _expire(self, load_id: str) -> None:
        """Record expired files before updating the retained files table, so a retry starts from the same state."""
        files = self.store.listing([load_id]).withColumn("is_new", lit(True))
        if self._retained.exists():
            retained_files = self._retained.read(among=files.select("host")).withColumn(
                "is_new", lit(False)
            )
            files = files.unionByName(retained_files.select(*files.columns))
        files = materialize(files)
        flagged = materialize(
            files.join(self._past_retention(files), _ARCHIVE_KEY, "left").fillna(
                False, ["expired"]
            )
        )
        expired_files = flagged.filter("expired").select(
            "host", "sink", "file_name", "modified", "bytes"
        )
        keep_compact(self.expiry_lists, self.store.merge_at)
        self.expiry_lists.append(expired_files, load_id)
        policy = self.setup.retention
        changes = flagged.filter("is_new != expired").filter(
            col("sink").isin([*policy.sized_sinks, *policy.counted_sinks])
        )
        self._retained.upsert(changes.drop("is_new"), load_id, remove_if=col("expired"))

    def _past_retention(self, files: DataFrame) -> DataFrame:
        """Return the keys of the archives in `files` that exceed the retention limits, flagged as `expired`."""
        policy = self.setup.retention
        totals = files.groupBy(*_ARCHIVE_KEY).agg(
            F.sum("bytes").alias("bytes"), F.max("modified").alias("modified")
        )
        archives = materialize(
            totals.withColumn("file_name", concat_ws("/", "archive", "sink"))
        )
        size_limited = retain_by_size(
            archives.filter(col("sink").isin(list(policy.sized_sinks))),
            ["host"],
            policy.max_bytes,
        )
        # Archives are numbered in write order, so one with only late-arriving records still ranks as recent.
        recency_rank = row_number().over(
            Window.partitionBy("host", "sink").orderBy(desc("archive"))
        )
        count_limited = archives.filter(col("sink").isin(list(policy.counted_sinks)))
        flagged = union_all(
            [
                size_limited,
                count_limited.withColumn("expired", recency_rank > policy.max_files),
            ]
        )
        return flagged.filter("expired").select(*_ARCHIVE_KEY, "expired").distinct()
