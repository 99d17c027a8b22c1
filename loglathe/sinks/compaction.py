"""Compact an event table's small loads into a few files per day without blocking reads or writes."""

from collections import Counter
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, lit, map_from_arrays

from loglathe.plans.joins import broadcast_if_small, measure_bytes
from loglathe.session import configured
from loglathe.sinks.event_table import (
    EventTable,
    StagedRewrite,
    is_rewritten,
    extract_part_path,
)
from loglathe.sinks.file_ranges import has_ranges, read_ranges
from loglathe.sinks.manifest import Conflict, Part
from loglathe.storage import LOAD_COLUMN, listing_settings

TARGET_BYTES = 256 * 2**20
MIN_PARTS_TO_COMPACT = 25
# In-memory bytes that one task sorts per searchable file. On disk, the events take a tenth of that or far less.
SORT_BYTES = 256 * 2**20

_REPORT_SCHEMA = "partition string, files_before bigint, bytes_before bigint, files_after bigint, bytes_after bigint"


def compact(
    table: EventTable, target_bytes: int = TARGET_BYTES, min_parts: int = 2
) -> DataFrame:
    """Begin a `Compaction`, commit it, and return its report."""
    return Compaction.begin(table, target_bytes, min_parts).commit()


def keep_compact(table: EventTable, merge_at: int = MIN_PARTS_TO_COMPACT) -> None:
    """Compact partitions that have at least `merge_at` uncompacted parts. Cheap enough to call on every load.

    If a concurrent job rewrites the same parts first, its commit is kept and the conflict is ignored.
    """
    if merge_at < 2:
        raise ValueError("it takes at least two parts to merge")
    if rewrite := Compaction.begin(table, min_parts=merge_at).rewrite:
        with suppress(Conflict):
            table.swap_in(rewrite, keeps_events=True)


@dataclass(frozen=True)
class Compaction:
    """A staged compaction, not yet visible to readers. Aborting before `commit` leaves the table unchanged."""

    table: EventTable
    rewrite: StagedRewrite | None
    before: dict[str, tuple[int, int]]

    @classmethod
    def begin(
        cls, table: EventTable, target_bytes: int = TARGET_BYTES, min_parts: int = 2
    ) -> "Compaction":
        """Merge uncompacted parts into files of about `target_bytes`, in partitions with at least `min_parts` of them.

        A part is uncompacted if its files average under half that size, so late-arriving data never triggers a rewrite
        of the whole day. In a searchable table every load counts as uncompacted, and the output is range-partitioned on
        the first `search_by` field. Those files must be sorted, so they are also limited to `SORT_BYTES` of events
        in memory. Each output file is written by one task, so a large day is spread over many tasks. Events keep their
        `load`. Other parts and concurrently written loads are unaffected.
        """
        selected_parts = _parts_in_fragmented_partitions(
            _uncompacted_parts(
                table,
                _parts_in_fragmented_partitions(table.parts(), min_parts),
                target_bytes,
            ),
            min_parts,
        )
        if not selected_parts:
            return cls(table, None, {})
        head = table.manifest.head()
        files = _files(table, selected_parts)
        events = table.read_parts(selected_parts, "_file")
        totals_before = _totals(files)
        if head.search_by:
            stored_bytes = sum(size for _, size in totals_before.values())
            num_partitions = (
                max(
                    stored_bytes // target_bytes,
                    measure_bytes(events.drop("_file", LOAD_COLUMN)) // SORT_BYTES,
                )
                + 1
            )
            # Include `_file` so that a skewed value too large for one output file is split by source file.
            repartitioned = events.repartitionByRange(
                num_partitions, *head.partition_by, head.search_by[0], "_file"
            )
        else:
            repartitioned = _repartition_by_source_file(
                events, files, totals_before, target_bytes
            )
        return cls(
            table,
            table.rewrite(selected_parts, repartitioned.drop("_file")),
            totals_before,
        )

    def commit(self) -> DataFrame:
        """Publish the compacted files and return each partition's file count and bytes before and after.

        The old files are retained for in-flight readers; see `EventTable.replaced_paths`.
        """
        totals_after = {}
        if self.rewrite:
            self.table.swap_in(self.rewrite, keeps_events=True)
            totals_after = _totals(_files(self.table, self.rewrite.added))
        rows = [
            (unquote(name), *totals, *totals_after.get(name, (0, 0)))
            for name, totals in self.before.items()
        ]
        return self.table.spark.createDataFrame(rows, _REPORT_SCHEMA)


def _parts_in_fragmented_partitions(
    parts: Sequence[Part], min_parts: int
) -> list[Part]:
    counts = Counter(part.partition for part in parts)
    return [part for part in parts if counts[part.partition] >= min_parts]


def _uncompacted_parts(
    table: EventTable, parts: Sequence[Part], target_bytes: int
) -> list[Part]:
    parts_to_check = (
        list(filter(is_rewritten, parts)) if table.manifest.head().search_by else parts
    )
    if not parts_to_check:
        return list(parts)
    avg_sizes = (
        _files(table, parts_to_check)
        .groupBy(extract_part_path("_file"))
        .agg(avg("size"))
    )
    compacted_paths = {
        unquote(path) for path, size in avg_sizes.collect() if 2 * size >= target_bytes
    }
    if table.manifest.head().search_by:
        compacted_paths |= {
            part.path for part in _parts_near_sort_limit(table, parts_to_check)
        }
    return [part for part in parts if part.path not in compacted_paths]


def _parts_near_sort_limit(table: EventTable, parts: Sequence[Part]) -> list[Part]:
    """Return a searchable table's rewritten parts whose files average at least half of `SORT_BYTES` in memory."""
    folders = list(
        filter(
            has_ranges,
            (table.folder / name for name in {part.folder for part in parts}),
        )
    )
    if not folders:
        return []
    key_type = (
        table.read_parts([])
        .select(table.manifest.head().search_by[0])
        .schema[0]
        .dataType
    )
    avg_sizes = (
        read_ranges(table.spark, folders, key_type)
        .groupBy("folder_name", "partition")
        .agg(avg("memory"))
    )
    near_limit = {
        (name, partition)
        for name, partition, size in avg_sizes.collect()
        if 2 * (size or 0) >= SORT_BYTES
    }
    return [
        part
        for part in parts
        if (part.folder.rpartition("/")[2], part.partition) in near_limit
    ]


def _repartition_by_source_file(
    events: DataFrame,
    files: DataFrame,
    totals: dict[str, tuple[int, int]],
    target_bytes: int,
) -> DataFrame:
    """Repartition events so each task gets about `target_bytes` of consecutive files from one table partition."""
    *offsets, num_partitions = accumulate(
        (size // target_bytes + 1 for _, size in totals.values()), initial=0
    )
    offset = map_from_arrays(lit(list(totals)), lit(offsets))[col("partition")]
    bytes_before = F.sum("size").over(
        Window.partitionBy("partition").orderBy("_file")
    ) - col("size")
    assignments = files.select(
        "_file",
        (offset + floor(bytes_before / target_bytes)).cast("int").alias("_target"),
    )
    return (
        events.join(broadcast_if_small(assignments), "_file", "left")
        .repartitionById(num_partitions, "_target")
        .drop("_target")
    )


def _files(table: EventTable, parts: Sequence[Part]) -> DataFrame:
    """List `_file`, `size` and `partition` for the files in `parts` without opening them."""
    with configured(table.spark, listing_settings(table.spark), override=False):
        files = table.spark.read.load(
            table.paths(parts), "binaryFile", recursiveFileLookup=True
        )
    depth = len(table.manifest.head().partition_by)
    partition_sql = f"array_join(slice(split(_metadata.file_path, '/'), {-depth - 1}, {depth}), '/') AS partition"
    return files.selectExpr(
        "_metadata.file_path AS _file", "length AS size", partition_sql
    )


def _totals(files: DataFrame) -> dict[str, tuple[int, int]]:
    totals = files.groupBy("partition").agg(F.count("*"), F.sum("size"))
    return {
        partition: (count, size) for partition, count, size in sorted(totals.collect())
    }
