"""Rolling, gzip-compressed archives of rendered log records."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, when

from loglathe.functions.time import truncate_to_millis, utc_date
from loglathe.operators.rollover import with_byte_offsets
from loglathe.plans.joins import broadcast_if_small
from loglathe.plans.lineage import materialize
from loglathe.session import configured
from loglathe.sinks.compaction import MIN_PARTS_TO_COMPACT, keep_compact
from loglathe.sinks.event_table import EventTable
from loglathe.sinks.gzip_files import write_gzip_files
from loglathe.sinks.keyed_table import KeyedTable
from loglathe.sources.byte_ranges import is_reachable
from loglathe.storage import LOAD_COLUMN, WRITE_SETTINGS, Location

# File index for a load. It is stored in the load's directory so that it is published together with the files.
_WRITTEN_FILES_PATH = "_written/files"


class ArchiveStore:
    """Store archives under `files/load=<id>/<keys>/archive=<day>-<number>/` and track them in a contents table.

    An archive that spans several loads has one file per load; the gzip files can be concatenated. The contents table
    is compacted whenever it reaches `merge_at` small parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        merge_at: int = MIN_PARTS_TO_COMPACT,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.merge_at = merge_at
        self._log = [*keys, "period"]
        self._files = Location(spark, f"{path}/files")
        self._contents = EventTable(spark, f"{path}/contents", partition_by=())
        self._totals = KeyedTable(
            spark, f"{path}/totals", self._log, search_by="period"
        )

    def write(
        self,
        records: DataFrame,
        line: Column,
        load_id: str,
        max_bytes: Column | int,
        daily: Column | bool = True,
    ) -> None:
        """Archive each record's `line` in timestamp order. Does nothing if the load is already archived.

        Each combination of non-null keys is a separate log that resumes from earlier loads. It rolls over every
        `max_bytes` of uncompressed text (to within one record), and also at midnight UTC if `daily` is set.
        Archive boundaries are computed from record sizes alone, so the text is shuffled only once. Each file is one
        unit of work, so a skewed log is written by as many tasks as it has archives.
        """
        if self._totals.has_load(load_id):
            return
        period = coalesce(when(lit(daily), utc_date("ts").cast("string")), lit(""))
        lines = records.select(
            *self.keys,
            period.alias("period"),
            "ts",
            "record_id",
            line.alias("line"),
            lit(max_bytes).alias("limit"),
        )
        sizes = materialize(
            lines.withColumn("size", expr("octet_length(line) + 1")).drop("line")
        )
        log_stats = self._logs(sizes)
        boundaries = broadcast_if_small(self._borders(sizes, log_stats))
        partition_cols = [*self.keys, "archive"]
        if not self._files.load(load_id).exists():
            with self._files.staging() as staging_dir, configured(
                self.spark, WRITE_SETTINGS
            ):
                partitioned_lines = self._with_archive(lines, boundaries).repartition(
                    *partition_cols
                )
                sorted_lines = partitioned_lines.sortWithinPartitions(
                    *partition_cols, "ts", "record_id"
                )
                _write_files(
                    sorted_lines.select(*partition_cols, "line"),
                    partition_cols,
                    staging_dir,
                )
                staging_dir.publish_as(self._files.load(load_id))
        contents = (
            self._with_archive(sizes, boundaries)
            .groupBy(*partition_cols, "period", utc_date("ts").alias("day"))
            .agg(
                expr("count(*) AS records"),
                expr("sum(size) AS text_bytes"),
                truncate_to_millis(F.min("ts")).alias("first_ts"),
                truncate_to_millis(F.max("ts")).alias("last_ts"),
            )
        )
        keep_compact(self._contents, self.merge_at)
        self._contents.append(
            contents.join(self._written(load_id).hint("merge"), partition_cols, "left"),
            load_id,
        )
        self._totals.upsert(
            log_stats.selectExpr(*self._log, "stored + added AS stored"), load_id
        )

    def _written(self, load_id: str) -> DataFrame:
        """Return keys, `archive`, `file_name` and `bytes` per file, listing the load only if it has no file index."""
        load_dir = self._files.load(load_id)
        partition_cols = [*self.keys, "archive"]
        if (load_dir / _WRITTEN_FILES_PATH).exists():
            file_name = concat_ws(
                "/", lit(unquote(load_dir.uri().replace(":///", ":/"))), "name"
            ).alias("file_name")
            return self.spark.read.parquet(
                (load_dir / _WRITTEN_FILES_PATH).path
            ).select(*partition_cols, file_name, "bytes")
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return self._read([load_id], "binaryFile", schema).selectExpr(
            *partition_cols, "path AS file_name", "length AS bytes"
        )

    def _logs(self, sizes: DataFrame) -> DataFrame:
        """Return bytes already `stored`, bytes `added` and the current archive `number` for each log in this load."""
        log_stats = sizes.groupBy(*self._log).agg(
            expr("sum(size) AS added"), expr("min(limit) AS limit")
        )
        if self._totals.exists():
            totals = self._totals.read(among=sizes.select("period"))
            log_stats = log_stats.join(totals, self._log, "left").fillna(0, ["stored"])
        else:
            log_stats = log_stats.withColumn("stored", lit(0))
        return materialize(log_stats.withColumn("number", expr("stored DIV limit + 1")))

    def _borders(self, sizes: DataFrame, log_stats: DataFrame) -> DataFrame:
        """Return each log's current archive `number` and, on rollover, the first record per archive in `later`."""
        rollover_logs = log_stats.filter("stored + added > number * limit").drop(
            "limit"
        )
        if rollover_logs.isEmpty():
            return log_stats.selectExpr(*self._log, "number")
        # Only logs that roll over need their records sorted.
        boundaries = (
            with_byte_offsets(sizes.join(rollover_logs, self._log), self._log)
            .groupBy(*self._log, expr("(stored + offset) DIV limit + 1 AS number"))
            .agg(expr("min(struct(ts, record_id)) AS first"))
            .groupBy(*self._log)
            .agg(expr("collect_list(struct(first, number)) AS later"))
        )
        return log_stats.join(boundaries, self._log, "left").select(
            *self._log, "number", "later"
        )

    def _with_archive(self, df: DataFrame, boundaries: DataFrame) -> DataFrame:
        number_sql = "number"
        if "later" in boundaries.columns:
            number_sql = "coalesce(array_max(filter(later, one -> one.first <= struct(ts, record_id)).number), number)"
        archive_name = expr(
            f"concat_ws('-', nullif(period, ''), format_string('%06d', {number_sql}))"
        )
        return df.join(boundaries, self._log).withColumn("archive", archive_name)

    def contents(self) -> DataFrame:
        """Return `records`, `text_bytes`, `first_ts`, `last_ts` and file info per load, keys, `archive` and `day`."""
        return self._contents.read()

    def lines(self) -> DataFrame:
        """Read every archived `line`, with its load, keys and `archive`."""
        return self._read(self._files.load_ids(), "text", "line string", lineSep="\n")

    def listing(self, load_ids: Sequence[str] | None = None) -> DataFrame:
        """Return each file's `archive`, `file_name`, compressed `bytes` and latest record timestamp as `modified`.

        Reads the contents table for `load_ids` (all loads by default) without listing any archive directories.
        """
        files = self._contents.read(load_ids).groupBy(
            *self.keys, "archive", "file_name"
        )
        return files.agg(
            F.max("bytes").alias("bytes"), F.max("last_ts").alias("modified")
        )

    def _read(
        self,
        load_ids: Sequence[str],
        file_format: str,
        data_schema: str,
        **options: str,
    ) -> DataFrame:
        schema = ", ".join(
            [
                data_schema,
                *(f"{name} string" for name in (LOAD_COLUMN, *self.keys, "archive")),
            ]
        )
        # Skip empty loads: with no partition directories, Spark would look for the partition columns inside the files.
        load_paths = [
            load.path
            for load in map(self._files.load, load_ids)
            if any("=" in name for name in load.names())
        ]
        if not load_paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.load(
            load_paths, file_format, schema, basePath=self._files.path, **options
        )


def _write_files(
    lines: DataFrame, partition_cols: Sequence[str], target: Location
) -> None:
    """Write gzip files with Arrow, falling back to Spark (much slower per file) on unsupported file systems."""
    target.make_folder()
    if is_reachable(target.uri()):
        write_gzip_files(lines, partition_cols, target.uri()).write.parquet(
            (target / _WRITTEN_FILES_PATH).path
        )
    else:
        lines.write.mode("append").partitionBy(*partition_cols).text(
            target.path, compression="gzip"
        )
