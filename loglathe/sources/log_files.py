"""Read plain and compressed text files as numbered lines."""

import re
import time
import uuid
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    regexp_extract,
    replace,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from loglathe.plans.joins import broadcast_if_small
from loglathe.plans.lineage import materialize, pin_partitions
from loglathe.plans.windows import with_running_aggregate
from loglathe.sinks.compaction import keep_compact
from loglathe.sinks.event_table import EventTable
from loglathe.sources.byte_ranges import is_reachable
from loglathe.sources.landing import LandingSource
from loglathe.sources.schemas import STAMPED_LINES
from loglathe.sources.small_files import SMALL_BYTES, list_files, read_files
from loglathe.storage import LOAD_COLUMN, Location

# Columns common to all raw line tables.
LINE_COLUMNS = ("file_id", "line_no", "host", "path", "message")

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_IS_COMPRESSED_SQL = "path RLIKE '(?i)[.](gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$'"
_DIGEST_SQL = "sum(hash(message)) AS digest"
_GLOB_CHARACTER = r"[\\*?\[\]{}]"

# Load id prefixes for file registry loads that do not come from a streaming micro-batch.
_SWEPT, _TOUCHED = "swept-", "touched-"


class FileChangedError(RuntimeError):
    """Raised when a file is modified or replaced after a stream has read it."""


@dataclass(frozen=True)
class LogFiles(LandingSource):
    """Source for completed or rotated log files, with one record per line.

    `message` is the line without its line feed or the file's byte order mark, `line_no` is 1-based,
    `file_id` is a hash of `path` and `read_at` is the file's modification time. `host` is extracted from
    the path by the capture group in `host_pattern`, by default the parent directory name. Every line
    is tagged with `dataset`. A path like `/logs/**/*.json` matches file names recursively.

    Enabling `offsets` costs a shuffle and adds `log_offset`, the line's byte offset, and `terminated`,
    which indicates whether a line feed follows the line (always true for compressed files).
    """

    dataset: str | None = None
    host_pattern: str = r"/([^/]*)/[^/]*$"
    offsets: bool = False

    def record_schema(self, spark: SparkSession) -> str:
        return STAMPED_LINES + (
            ", log_offset bigint, terminated boolean" if self.offsets else ""
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._scan(self._reader(spark))

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return `path`, `size` and `modified` for all current non-empty files, without opening them."""
        root, options = self._lookup()
        files = spark.read.load(
            [root] if Location(spark, root).has_matches() else [],
            "binaryFile",
            **options,
        )
        stats = files.selectExpr(
            "_metadata.file_path AS path",
            "length AS size",
            "modificationTime AS modified",
        )
        return stats.filter("size > 0")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all lines of the current files in batch mode."""
        # Line numbering takes two passes, which must use the same file splits. A micro-batch is
        # planned once, but a batch scan would be replanned, possibly for fewer executors.
        return self.records(pin_partitions(self._scan(spark.read)))

    def records(self, batch: DataFrame) -> DataFrame:
        return self._numbered(batch, self._splits(batch))

    def resume(
        self, spark: SparkSession, state: str, watching: bool
    ) -> Callable[[DataFrame, str], DataFrame]:
        """Return a function that registers each micro-batch's files and numbers their lines.

        A stream tracks files by path only, so store a digest of each file and fail if its content changes.
        All files are checked at startup. While watching, only those modified since the previous batch are.
        Files already ingested by `sweep` are skipped.
        """
        registry, checked_at = _get_file_registry(spark, state), time.time()
        if registry.exists():
            self._check(self.listing(spark), registry)
        has_sweeps = bool(_count_sweeps(registry))

        def process_batch(batch: DataFrame, load_id: str) -> DataFrame:
            nonlocal checked_at
            splits = self._splits(batch)
            if watching and registry.exists():
                since, checked_at = timestamp_seconds(lit(int(checked_at))), time.time()
                self._check(
                    self.listing(spark)
                    .filter(col("modified") >= since)
                    .join(splits, "path", "anti"),
                    registry,
                )
            if has_sweeps:
                swept_files = registry.read().filter(
                    col(LOAD_COLUMN).startswith(_SWEPT)
                )
                splits = broadcast_if_small(
                    splits.join(swept_files.hint("merge"), "path", "anti")
                )
            registry.append(_contents(splits), load_id)
            keep_compact(registry)
            return self._numbered(batch, splits)

        return process_batch

    def can_sweep(self, spark: SparkSession) -> bool:
        """Return whether `path` is a directory (not a glob) that executors can list and read through Arrow."""
        return not re.search(_GLOB_CHARACTER, self.path) and is_reachable(
            Location(spark, self.path).uri()
        )

    def sweep(self, spark: SparkSession, state: str) -> Iterator[tuple[DataFrame, str]]:
        """Yield the records and load id for each batch of files not yet registered in `state`.

        Ingests the same files and uses the same registry as a stream, but keeps the file listing on the executors
        and finds new files with an anti join. Each batch is registered before it is yielded; see `unfinished`.
        """
        registry = _get_file_registry(spark, state)
        files = list_files(spark, Location(spark, self.path).uri())
        if registry.exists():
            self._check(files, registry)
        registry.declare(files.selectExpr("*", "0L AS digest").schema)
        while True:
            # Concurrent runs derive the same load id and therefore get the same files.
            # A different state directory has a different first writer, so its ids do not collide.
            load_id = f"{_SWEPT}{registry.manifest.at(1).writer}-{_count_sweeps(registry):010d}"
            if registry.load_ids():
                files = materialize(
                    files.join(registry.read().hint("merge"), "path", "anti")
                )
                if files.isEmpty():
                    return
            registry.append(_with_digests(self._first_batch(files)), load_id)
            keep_compact(registry)
            yield self._records_of(registry.read([load_id])), load_id

    def unfinished(
        self, spark: SparkSession, state: str, stored: Collection[str]
    ) -> Iterator[tuple[DataFrame, str]]:
        """Yield the records and load id for each batch registered in `state` but missing from the `stored` loads."""
        registry = _get_file_registry(spark, state)
        for load_id in sorted(set(registry.load_ids()).difference(stored)):
            if not load_id.startswith(_TOUCHED):
                yield self._records_of(registry.read([load_id])), load_id

    def host(self, path: Column | str = "path") -> Column:
        """Extract the host name from `path`."""
        return regexp_extract(
            url_decode(replace(path, lit("+"), lit("%2B"))), self.host_pattern, 1
        )

    def stamped(self, lines: DataFrame) -> DataFrame:
        """Add `dataset` to numbered lines and select the columns of `record_schema`."""
        dataset = lit(self.dataset).cast("string").alias("dataset")
        return lines.select(
            *LINE_COLUMNS,
            dataset,
            "read_at",
            *(("log_offset", "terminated") if self.offsets else ()),
        )

    def _first_batch(self, files: DataFrame) -> DataFrame:
        """Select the oldest files, up to `max_files` or `max_bytes` but at least one."""
        weight, limit = (
            (expr("1L"), self.max_files)
            if self.max_files
            else (col("size"), self.max_bytes)
        )
        if (files.select(F.sum(weight)).first()[0] or 0) <= limit:
            return files
        mtime = unix_seconds("modified")
        totals = with_running_aggregate(
            files,
            "total",
            F.sum,
            weight,
            keys=[],
            order=["modified", "path"],
            slice_by=mtime,
        )
        return materialize(
            totals.filter(col("total") <= greatest(weight, lit(limit))).drop("total")
        )

    def _records_of(self, files: DataFrame) -> DataFrame:
        small_file_lines, scanned_lines = _read_listed_files(files)
        metadata_columns = {
            "file_id": xxhash64("path"),
            "host": self.host(),
            "read_at": col("modified"),
        }
        records = self.stamped(small_file_lines.withColumns(metadata_columns))
        return (
            records
            if scanned_lines is None
            else records.unionByName(self.records(pin_partitions(scanned_lines)))
        )

    def _check(self, files: DataFrame, registry: EventTable) -> None:
        """Re-read files whose size or mtime differs from the registry, and raise if their content has changed."""
        if files.isEmpty():
            return
        registered = registry.read().hint("merge")
        modified_files = files.join(registered, "path", "semi").join(
            registered, ["path", "size", "modified"], "anti"
        )
        earliest, latest = modified_files.selectExpr(
            "unix_micros(min(modified))", "unix_micros(max(modified))"
        ).first()
        if earliest is None:
            return
        rescanned_lines = self._scan(files.sparkSession.read).filter(
            unix_micros("read_at").between(earliest, latest)
        )
        current_digests = materialize(
            _contents(self._splits(rescanned_lines)).join(
                modified_files, "path", "semi"
            )
        )
        if changed_file := current_digests.join(
            registered, ["path", "size", "digest"], "anti"
        ).first():
            raise FileChangedError(
                f"{changed_file.path} has changed since it was read. Give rotated files names of their own, "
                "or collect them with collect_rotating, which follows files that grow and are renamed."
            )
        registry.append(current_digests, f"touched-{uuid.uuid4().hex}")

    def _numbered(self, batch: DataFrame, splits: DataFrame) -> DataFrame:
        """Assign line numbers without shuffling the lines.

        Row ids are consecutive within a file split. The line count of each split gives a
        per-split shift that converts those ids to line numbers.
        """
        shifts = splits.select(
            "file_id", "split_start", "text_size", "shift", "bytes_before", "host"
        )
        lines = _with_row_ids(batch).join(shifts, ["file_id", "split_start"])
        lines = lines.withColumn("line_no", expr("row_id + shift"))
        if self.offsets:
            cumulative_bytes = F.sum("bytes").over(
                Window.partitionBy("file_id", "split_start").orderBy("line_no")
            )
            lines = lines.withColumn(
                "stop", cumulative_bytes + lines["bytes_before"]
            ).selectExpr(
                "*",
                "stop - bytes AS log_offset",
                "coalesce(stop <= text_size, true) AS terminated",
            )
        return self.stamped(lines)

    def _splits(self, batch: DataFrame) -> DataFrame:
        """Return one row per file split, with a `digest` of its lines, its line number shift and its byte offset."""
        bom_size = len(BYTE_ORDER_MARK.encode())
        running_window = "OVER (PARTITION BY file_id ORDER BY split_start)"
        # Spark silently strips the byte order mark, so infer it from bytes that no line accounts for.
        has_bom = "text_size > sum(bytes) OVER (PARTITION BY file_id)"
        agg_exprs = (
            "count(*) AS lines",
            "max(row_id) AS last_id",
            "sum(bytes) AS bytes",
            _DIGEST_SQL,
        )
        return broadcast_if_small(
            _with_row_ids(batch)
            .groupBy("file_id", "split_start", "path", "file_size", "read_at")
            .agg(*map(expr, agg_exprs))
            .withColumns(
                {
                    "text_size": expr(f"if({_IS_COMPRESSED_SQL}, NULL, file_size)"),
                    "host": self.host(),
                }
            )
            .selectExpr(
                "*",
                f"sum(lines) {running_window} - last_id AS shift",
                f"sum(bytes) {running_window} - bytes + if({has_bom}, {bom_size}, 0) AS bytes_before",
            )
        )

    def _lookup(self) -> tuple[str, dict]:
        """Return the root path and reader options for file discovery."""
        root, globstar, name_pattern = self.path.partition("/**/")
        return root, {"recursiveFileLookup": True} | (
            {"pathGlobFilter": name_pattern} if globstar else {}
        )

    def _scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        root, options = self._lookup()
        return _with_file_metadata(reader.text(root, lineSep="\n", **options))


def _get_file_registry(spark: SparkSession, state: str) -> EventTable:
    return EventTable(spark, f"{state}/files", partition_by=())


def _count_sweeps(registry: EventTable) -> int:
    return sum(load_id.startswith(_SWEPT) for load_id in registry.load_ids())


def _read_listed_files(files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the lines of small uncompressed files, and a Spark scan of large or compressed files, if any."""
    is_small = expr(f"size <= {SMALL_BYTES} AND NOT {_IS_COMPRESSED_SQL}")
    paths = [
        re.sub(_GLOB_CHARACTER, r"\\\g<0>", unquote(file.path))
        for file in files.filter(~is_small).collect()
    ]
    scanned_lines = (
        _with_file_metadata(files.sparkSession.read.text(paths, lineSep="\n"))
        if paths
        else None
    )
    return read_files(files.filter(is_small)), scanned_lines


def _with_digests(files: DataFrame) -> DataFrame:
    """Add each file's `digest`, computed as in `_contents`. It is null for a file with no lines."""
    small_file_lines, scanned_lines = _read_listed_files(files)
    lines = (
        small_file_lines
        if scanned_lines is None
        else small_file_lines.unionByName(scanned_lines, allowMissingColumns=True)
    )
    return files.join(
        lines.groupBy("path").agg(expr(_DIGEST_SQL)).hint("merge"), "path", "left"
    )


def _with_file_metadata(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS read_at",
        "_metadata.file_size AS file_size",
        "value AS message",
    )


def _with_row_ids(batch: DataFrame) -> DataFrame:
    return batch.selectExpr(
        "*",
        "monotonically_increasing_id() AS row_id",
        "octet_length(message) + 1L AS bytes",
    )


def _contents(splits: DataFrame) -> DataFrame:
    """Return `path`, `size`, `modified` and `digest` for each file, independent of split boundaries."""
    return (
        splits.groupBy("path", "file_size", "read_at")
        .sum("digest")
        .toDF("path", "size", "modified", "digest")
    )
