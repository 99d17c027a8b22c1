"""Exact-match lookups with data skipping, for tables created with the lookup field in `search_by`."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, exists, lit, when
from pyspark.sql.types import ArrayType

from loglathe.plans.lineage import materialize
from loglathe.sinks.event_table import EventTable, is_rewritten
from loglathe.sinks.file_ranges import has_ranges, read_ranges
from loglathe.sinks.manifest import Part

MAX_PUSHED_VALUES = 1000

# For longer IN lists, only the min/max range of the values is checked against Parquet's page indexes.
_VALUES_PER_LIST = 10


@dataclass(frozen=True)
class SearchResult:
    """The matching `rows` and scan metrics: rows decoded, total rows stored and files opened."""

    rows: DataFrame
    rows_read: int
    rows_stored: int
    files_opened: int

    @property
    def share_read(self) -> float:
        return self.rows_read / max(1, self.rows_stored)


def search(
    table: EventTable, condition: Column, among: Sequence | None = None
) -> SearchResult:
    """Fetch the events matching `condition`, such as `build_in_filter("clientip", ...)`, and collect scan metrics.

    With `among`, the first `search_by` field must also match one of those values, and compacted files whose range
    contains none are pruned. Ranges, Bloom filters and page indexes have no false negatives, so no match is lost.
    """
    candidates_df, in_filter, pruned_rows = _prune_files(table, among)
    filtered_df = candidates_df.filter(in_filter & condition)
    result_df = materialize(filtered_df)
    # A scan's numOutputRows counts the rows it could not skip, before the filter itself is applied.
    scans = filtered_df._jdf.queryExecution().executedPlan().collectLeaves()
    rows_read = sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
    return SearchResult(
        result_df,
        rows_read,
        candidates_df.count() + pruned_rows,
        len(candidates_df.inputFiles()),
    )


def read_matching_events(table: EventTable, values_df: DataFrame) -> DataFrame:
    """Read the events whose first `search_by` field is in the single column of `values_df`, which may be any size."""
    pushdown_values = collect_pushdown_values(values_df)
    candidates_df, in_filter, _ = _prune_files(table, pushdown_values)
    if pushdown_values is not None:
        return candidates_df.filter(in_filter)
    field = table.manifest.head().search_by[0]
    return candidates_df.join(
        values_df.distinct().toDF("_wanted"), col(field) == col("_wanted"), "left_semi"
    )


def build_in_filter(field: str, values: Sequence) -> Column:
    """Build an `isin` filter as an OR of short lists, so scans can also skip the data between the values."""
    if len(values) <= _VALUES_PER_LIST:
        return col(field).isin(list(values))
    return build_in_filter(field, values[::2]) | build_in_filter(field, values[1::2])


def collect_pushdown_values(
    values_df: DataFrame, extra_values: Sequence = ()
) -> list | None:
    """Collect a column's distinct values plus `extra_values`; None above `MAX_PUSHED_VALUES`, as little is skipped."""
    values = [value for value, in values_df.distinct().take(MAX_PUSHED_VALUES + 1)]
    return None if len(values) > MAX_PUSHED_VALUES else [*values, *extra_values]


def _prune_files(
    table: EventTable, values: Sequence | None
) -> tuple[DataFrame, Column, int]:
    """Return a scan of the files that may contain `values`, a filter on those values, and the pruned row count."""
    if values is None:
        return table.read(), lit(True), 0
    if not (fields := table.manifest.head().search_by):
        raise ValueError(f"{table.folder.path} was created without search_by")
    parts, pruned_rows = table.parts(), 0
    rewrites = {part.folder for part in parts if is_rewritten(part)}
    if indexed_folders := {
        folder: table.folder / folder
        for folder in rewrites
        if has_ranges(table.folder / folder)
    }:
        data_type = table.read_parts([]).select(fields[0]).schema[0].dataType
        search_values = lit(list(values)).cast(ArrayType(data_type))
        in_range = exists(
            search_values, lambda value: value.between(col("least"), col("greatest"))
        )
        pruning_df = (
            read_ranges(table.spark, list(indexed_folders.values()), data_type)
            .groupBy("folder_name", "partition")
            .agg(
                collect_list(when(in_range, col("name"))),
                F.sum(when(in_range, 0).otherwise(col("rows"))),
            )
        )
        live_parts = {
            (part.folder.rpartition("/")[2], part.partition): part for part in parts
        }
        parts = [part for part in parts if part.folder not in indexed_folders]
        for folder_name, partition, file_names, row_count in pruning_df.collect():
            if part := live_parts.get((folder_name, partition)):
                parts += [Part(part.path, name) for name in file_names]
                pruned_rows += row_count
    return table.read_parts(parts), build_in_filter(fields[0], values), pruned_rows
