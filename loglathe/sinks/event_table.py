"""Event tables: Parquet under `load=<id>/event_date=<day>/`, with a manifest that tracks the live folders."""

import json
import time
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from loglathe.functions.sql import identifier
from loglathe.session import configured
from loglathe.sinks.file_ranges import write_ranges
from loglathe.sinks.manifest import Commit, Manifest, Part
from loglathe.sinks.widening import widen_type
from loglathe.storage import (
    LOAD_COLUMN,
    WRITE_SETTINGS,
    Location,
    is_hidden,
    listing_settings,
)

BY_DAY = ("event_date",)

_SCHEMA_FILE = "_columns.json"
_REWRITES = "_rewrites"
_REWRITE_COLUMN = "_rewrite"
_PART_PATH_REGEX = (
    rf"/((?:{LOAD_COLUMN}|{_REWRITES}/{_REWRITE_COLUMN})=[^/]*(?:/[^/]*=[^/]*)*)/[^/]*$"
)

# A search reads whole pages and checks one Bloom filter per row group. Each filter is sized to the values it holds.
_SEARCHABLE_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.row.count.limit": "500",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


@dataclass(frozen=True)
class StagedRewrite:
    """Parts that are written but not yet visible to readers, and the parts they will replace."""

    schema: StructType
    added: Sequence[Part]
    replaced: Sequence[Part]


class EventTable:
    """A table with idempotent appends: each load is stored once, regardless of retries.

    Loads may omit columns, add columns and widen numeric types; all are read with the latest schema. Files are sorted
    by the `search_by` fields and have Bloom filters on them, so equality filters skip most data. The layout is fixed
    when the table is created. Any number of jobs may append, rewrite and read concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = BY_DAY,
        search_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.manifest = Manifest(
            self.folder, Commit(list(partition_by), list(search_by))
        )
        self._own_folders: dict[Part, Location] = {}

    def exists(self) -> bool:
        return self.manifest.head().number > 0

    def has_load(self, load_id: str) -> bool:
        return self.manifest.has_load(load_id, self.manifest.head())

    def load_ids(self) -> list[str]:
        """Return the sorted IDs of all loads ever committed."""
        return self.manifest.load_ids()

    def schema(self) -> StructType:
        head = self.manifest.head()
        if not head.number:
            raise FileNotFoundError(f"nothing has been stored in {self.folder.path}")
        return StructType(list(head.schema))

    def schema_versions(self) -> list[StructType]:
        """Return the table's schema history, oldest first."""
        return [
            schema
            for schema, _ in groupby(
                commit.schema for commit in self.manifest.snapshots()
            )
        ][::-1]

    def check(self, schema: StructType) -> None:
        """Validate that rows with `schema` can be appended, or raise a `ValueError` naming the offending field."""
        if LOAD_COLUMN in map(str.lower, schema.names):
            raise ValueError(
                f"the column name {LOAD_COLUMN!r} is reserved for the load id"
            )
        widen_type(self.manifest.head().schema, schema)

    def declare(self, schema: StructType) -> None:
        """Create the table with `schema`, or validate schema compatibility if it already exists."""
        self.check(schema)
        if not self.exists():
            self.manifest.commit(schema)

    def append(self, events: DataFrame, load_id: str) -> bool:
        """Append `events` as one load. Return False without writing if the load is already committed."""
        if self.has_load(load_id):
            return False
        self.declare(events.schema)
        head = self.manifest.head()
        # Searchable loads are sorted, and a whole split of compressed input may not fit in one task's memory.
        rebalanced_df = rebalance(events, head.partition_by or head.search_by[:1])
        with self.folder.staging() as staging_dir:
            write_files(rebalanced_df, staging_dir, head.partition_by, head.search_by)
            return self.publish(staging_dir, load_id, events.schema)

    def publish(self, staging_dir: Location, load_id: str, schema: StructType) -> bool:
        """Commit staged files as a load. Files already moved into place by an earlier attempt take precedence."""
        target = self.folder.load(load_id)
        folder_name = f"{LOAD_COLUMN}={load_id}"
        (staging_dir / _SCHEMA_FILE).write_text(schema.json())
        parts = self._move_in(staging_dir, folder_name)
        written_schema = StructType.fromJson(
            json.loads((target / _SCHEMA_FILE).read_text())
        )
        return self.manifest.commit(written_schema, parts, load_id=load_id)

    def read(self, load_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the given loads (all by default), with each event's load ID in the `load` column."""
        if load_ids is None:
            return self.read_parts(self.parts())
        folders = {f"{LOAD_COLUMN}={load_id}" for load_id in load_ids}
        live_parts = self.parts()
        # Parts are listed in commit order, and a rewrite that precedes a load cannot contain any of its rows.
        positions = {part.folder: index for index, part in enumerate(live_parts)}
        start = min(
            (positions.get(folder, 0) for folder in folders), default=len(live_parts)
        )
        parts = [
            *(part for part in live_parts if part.folder in folders),
            *filter(is_rewritten, live_parts[start:]),
        ]
        return self.read_parts(parts).filter(col(LOAD_COLUMN).isin(list(load_ids)))

    def parts(self, days: Sequence[date] | None = None) -> list[Part]:
        """Return the live parts, optionally pruned to those that may contain an `event_date` in `days`."""
        head = self.manifest.head()
        parts = self.manifest.live_parts(head)
        if days is None or BY_DAY[0] not in head.partition_by:
            return parts
        date_partitions = {f"{BY_DAY[0]}={day}" for day in days}
        return [
            part
            for part in parts
            if date_partitions.intersection(part.partition.split("/"))
        ]

    def paths(self, parts: Sequence[Part] | None = None) -> list[str]:
        """Return the folder paths of `parts`. Defaults to the live parts, which are what external tools should read."""
        return [
            f"{self.folder.path}/{part.path}"
            for part in (self.parts() if parts is None else parts)
        ]

    def read_parts(
        self, parts: Sequence[Part], file_column: str | None = None
    ) -> DataFrame:
        """Read `parts` with the `load` column and, optionally, each event's file path in `file_column`."""
        schema = self.schema().add(LOAD_COLUMN, "string")
        columns = list(map(identifier, schema.names))
        if file_column:
            columns.append(f"_metadata.file_path AS {file_column}")
        scans = []
        # Appended loads encode the load ID in the folder name, while rewritten files store it as a column.
        for rewritten, group in groupby(sorted(parts, key=is_rewritten), is_rewritten):
            base = self.folder / _REWRITES if rewritten else self.folder
            with configured(self.spark, listing_settings(self.spark), override=False):
                df = self.spark.read.load(
                    self.paths(list(group)), "parquet", schema, basePath=base.path
                )
            scans.append(df.selectExpr(*columns))
        if not scans:
            return self.spark.createDataFrame(
                [], schema.add(file_column, "string") if file_column else schema
            ).limit(0)
        return scans[0].union(scans[1]) if len(scans) > 1 else scans[0]

    def parts_holding(self, condition: Column) -> list[Part]:
        """Return the live parts that contain at least one event matching `condition`."""
        parts = self.parts()
        files_df = (
            self.read_parts(parts, "_file").filter(condition).select("_file").distinct()
        )
        paths = {
            unquote(path)
            for path, in files_df.select(extract_part_path("_file"))
            .distinct()
            .collect()
        }
        return [part for part in parts if part.path in paths]

    def rewrite(self, parts: Sequence[Part], events: DataFrame) -> StagedRewrite:
        """Stage `events` to replace `parts` on `swap_in`, preserving their `load` column and partitioning."""
        head = self.manifest.head()
        schema = events.drop(LOAD_COLUMN).schema
        self.check(schema)
        (self.folder / _REWRITES).make_folder()
        with self.folder.staging() as staging_dir:
            write_files(events, staging_dir, head.partition_by, head.search_by)
            if head.search_by:
                write_ranges(
                    self.spark,
                    staging_dir,
                    schema,
                    head.search_by[0],
                    len(head.partition_by),
                )
            return StagedRewrite(
                schema,
                self._move_in(
                    staging_dir, f"{_REWRITES}/{_REWRITE_COLUMN}=r{uuid.uuid4().hex}"
                ),
                parts,
            )

    def swap_in(self, rewrite: StagedRewrite, keeps_events: bool = False) -> None:
        """Commit a rewrite atomically. Concurrent appends are preserved; a conflicting rewrite raises `Conflict`.

        `keeps_events` declares that the events only moved between files, so change feed readers can skip the commit.
        """
        self.manifest.commit(
            rewrite.schema, rewrite.added, rewrite.replaced, keeps_events=keeps_events
        )

    def replaced_paths(self, grace_seconds: float = 0) -> list[str]:
        """Return the folders replaced at least `grace_seconds` ago, for a cleanup job to archive or delete."""
        return self.paths(self._replaced(grace_seconds))

    def remove_replaced(self, grace_seconds: float = 3600) -> list[str]:
        """Delete only the `replaced_paths` written by this instance, and return the rest.

        The grace period must exceed the longest query, because a reader keeps using the files it started with.
        """
        for part in self._own_folders.keys() & self._replaced(grace_seconds):
            self._own_folders.pop(part).remove()
        return self.replaced_paths(grace_seconds)

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose non-null `keys` are not in the table yet; see `filter_new_rows`."""
        return filter_new_rows([self], df, keys)

    def _replaced(self, grace_seconds: float) -> list[Part]:
        old_commits = (
            commit
            for commit in self.manifest.snapshots()
            if commit.made_at <= time.time() - grace_seconds
        )
        return [
            part
            for commit in old_commits
            for part in commit.replaced
            if (self.folder / part.path).exists()
        ]

    def _move_in(self, staging_dir: Location, folder_name: str) -> list[Part]:
        published = staging_dir.publish_as(self.folder / folder_name)
        depth = len(self.manifest.head().partition_by)
        parts = [
            Part(folder_name, partition)
            for partition in _list_partitions(self.folder / folder_name, depth)
        ]
        if published:
            self._own_folders |= {part: self.folder / part.path for part in parts}
        return parts


def is_rewritten(part: Part) -> bool:
    """Return whether `part` was written by a compaction or backfill rather than a load."""
    return part.folder.startswith(_REWRITES)


def extract_part_path(column: str) -> Column:
    """Extract the part path from a file URI, leaving it URL-encoded."""
    return regexp_extract(column, _PART_PATH_REGEX, 1)


def filter_new_rows(
    tables: Sequence[EventTable], df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose non-null `keys` are not in any of `tables` yet. The first key must be a date.

    Only dates present in `df` are listed and read, so a late-arriving row adds one day to the scan, not all days since.
    """
    tables = [table for table in tables if table.exists()]
    days = [row[0] for row in df.select(keys[0]).distinct().collect()] if tables else []
    for table in tables:
        stored_df = table.read_parts(
            table.parts(days if keys[0] in BY_DAY else None)
        ).filter(col(keys[0]).isin(days))
        df = df.join(stored_df.select(*keys), list(keys), "left_anti")
    return df


def rebalance(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance by `keys` so that a low-volume key gets one file and a skewed key is split across tasks."""
    return events.hint("rebalance", *keys) if keys else events


def write_files(
    events: DataFrame,
    target: Location,
    partition_by: Sequence[str],
    search_by: Sequence[str],
) -> None:
    """Write one file per task and partition into a new folder."""
    options = {}
    if search_by:
        events = events.sortWithinPartitions(*partition_by, *search_by)
        options = dict(_SEARCHABLE_PARQUET_OPTIONS)
    for name in search_by:
        # Parquet writes no Bloom filter for a dictionary-encoded column, and a search would read the whole dictionary.
        options |= {
            f"parquet.bloom.filter.enabled#{name}": "true",
            f"parquet.enable.dictionary#{name}": "false",
        }
    with configured(events.sparkSession, WRITE_SETTINGS):
        events.write.options(**options).partitionBy(*partition_by).parquet(target.path)


def _list_partitions(folder: Location, depth: int) -> Iterator[str]:
    """Yield the relative paths of the partition folders `depth` levels below `folder`."""
    if not depth:
        yield ""
        return
    for name in folder.names():
        if not is_hidden(name):
            yield from (
                f"{name}/{subpath}".rstrip("/")
                for subpath in _list_partitions(folder / name, depth - 1)
            )
