"""Skew-resistant running aggregates that avoid processing an entire group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from loglathe.functions.sql import identifier
from loglathe.plans.lineage import materialize

# The row limit per slice is the number of rows per core, clamped to these bounds.
SMALL_SLICE_ROWS = 40_000
MAX_SLICE_ROWS = 20_000_000


def with_running_aggregate(
    df: DataFrame,
    target: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
    include_current: bool = True,
    harmless_rows: int | None = SMALL_SLICE_ROWS,
) -> DataFrame:
    """Add `target`: the running aggregate of `value`, partitioned by `keys` and sorted by `order`.

    The result matches a window partitioned by `keys`, but each group is split into slices that
    are processed in parallel. Each slice starts from a seed row that aggregates all preceding
    slices, so the group-wide sort only handles one pre-aggregated row per slice.

    `agg_func` must be able to merge its own partial results, like `sum`, `min` and `max`. `slice_by`
    must be non-decreasing in `order`. If skew makes a slice too large, the rows are range-partitioned
    instead. Slices of up to `harmless_rows` rows never trigger this; if `slice_by` already bounds
    slice size, pass `harmless_rows=None` to skip the counting pass. `df` is read more than once,
    so it must be deterministic.
    """
    sliced_df = df.withColumns(
        {target: value, "_slice": slice_by, "_is_row": lit(True)}
    )
    if harmless_rows is not None:
        sliced_df = _rebalance_slices(sliced_df, keys, order, harmless_rows)
    agg_expr = agg_func(target)
    seed_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(agg_expr.alias(target))
        .withColumns({target: agg_expr.over(seed_window), "_is_row": lit(False)})
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        sliced_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumn(target, agg_expr.over(running_window))
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def _rebalance_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    min_row_limit: int,
) -> DataFrame:
    """Reassign slices by range partitioning if any slice is too large; otherwise return `df` unchanged."""
    slice_counts_df = df.groupBy(*keys, "_slice").count()
    largest_slice_rows, total_rows = slice_counts_df.selectExpr(
        "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
    ).first()
    row_limit = max(
        min_row_limit,
        min(
            total_rows // df.sparkSession.sparkContext.defaultParallelism,
            MAX_SLICE_ROWS,
        ),
    )
    if largest_slice_rows <= row_limit:
        return df
    repartitioned_df = df.repartitionByRange(
        4 * total_rows // row_limit,
        *keys,
        *order,
        xxhash64(*map(identifier, df.columns)),
    )
    # Range boundaries are sampled, so checkpoint to ensure that seed rows and data rows use the same slices.
    return materialize(repartitioned_df.withColumn("_slice", spark_partition_id()))
