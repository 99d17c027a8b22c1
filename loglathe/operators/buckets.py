"""Bucket aggregations: metrics grouped by terms, time and geohash buckets, nested in any order."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
)

from loglathe.functions.geo import cell_geohash, grid_cell
from loglathe.functions.sql import identifier
from loglathe.functions.time import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    micros_between,
    utc_date,
)
from loglathe.operators.ranking import top_k, top_per_parent

# Candidate intervals, in seconds, for automatic date histograms.
AUTO_INTERVALS = (
    1,
    5,
    10,
    30,
    MINUTE,
    5 * MINUTE,
    10 * MINUTE,
    30 * MINUTE,
    HOUR,
    3 * HOUR,
    12 * HOUR,
    DAY,
    7 * DAY,
    30 * DAY,
    365 * DAY,
)
AUTO_BUCKETS = 100

# 2^14 registers: at most 16 KB per sketch, for a standard error of about 0.8%.
SKETCH_LOG2_REGISTERS = 14

_COUNT = "_events"


def count() -> Column:
    """Count events."""
    return expr("count(*)")


def sum_of(field: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(field), lit(0))


def distinct_sketch(field: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct values."""
    return hll_sketch_agg(field, SKETCH_LOG2_REGISTERS)


def cardinality(field: Column | str, approx: bool = False) -> Column:
    """Count distinct non-null values. With `approx`, estimate the count without shuffling the values."""
    return (
        hll_sketch_estimate(distinct_sketch(field)) if approx else count_distinct(field)
    )


@dataclass(frozen=True, eq=False)
class Bucket:
    """One grouping level of a breakdown. Events with a null `key` do not form a bucket.

    If `size` is set, only the top `size` buckets per parent are kept, ranked by event count or by the
    metric named in `order_by`. `additive` means that a bucket's metric is the sum of its children's.
    `label` converts the key to its display value after aggregation.
    """

    name: str
    key: Column
    size: int | None = None
    order_by: str | None = None
    descending: bool = True
    additive: bool = False
    min_count: int = 1
    label: Callable[[Column], Column] | None = None


def terms(
    name: str,
    field: str,
    size: int | None = None,
    order_by: str | None = None,
    descending: bool = True,
    additive: bool = False,
) -> Bucket:
    """Bucket events by the value of a field."""
    return Bucket(name, col(field), size, order_by, descending, additive)


def daily(name: str = "day", field: str = "ts", min_count: int = 1) -> Bucket:
    """Bucket events by UTC calendar day."""
    return Bucket(name, utc_date(field), min_count=min_count)


def date_histogram(
    seconds: int, name: str = "bucket_start", field: str = "ts", min_count: int = 1
) -> Bucket:
    """Bucket events into fixed intervals, aligned to the Unix epoch and keyed by start time."""
    return Bucket(name, bucket_start(field, seconds), min_count=min_count)


def geohash_grid(name: str, point_field: str, precision: int) -> Bucket:
    """Bucket events by the geohash cell of `point_field`, a struct with `lat` and `lon`."""
    cell = grid_cell(col(f"{point_field}.lat"), col(f"{point_field}.lon"), precision)
    return Bucket(name, cell, label=lambda cell_id: cell_geohash(cell_id, precision))


def auto_interval(span_seconds: float) -> int:
    """Return the smallest interval that splits the span into at most `AUTO_BUCKETS` buckets, or else the largest."""
    candidates = (
        interval
        for interval in AUTO_INTERVALS
        if span_seconds <= interval * AUTO_BUCKETS
    )
    return next(candidates, AUTO_INTERVALS[-1])


def time_span(events: DataFrame, field: str = "ts") -> float:
    """Return the seconds between the earliest and latest events, or 0 if there are no events."""
    micros = events.agg(micros_between(F.min(field), F.max(field))).first()[0]
    return (micros or 0) / MICROS_PER_SECOND


def breakdown(
    events: DataFrame, buckets: Sequence[Bucket], /, **metrics: Column
) -> DataFrame:
    """Compute `metrics` for each combination of non-null keys in the nested `buckets`.

    An outer bucket with a size limit is ranked on all of its events, including those whose inner keys
    are null or filtered out. Its ranking metric is returned as `<bucket>_count` or
    `<bucket>_<metric>`. Counts and additive metrics are rolled up from the innermost level. Ranking
    by a non-additive metric, such as a distinct count, requires a separate aggregation.
    """
    if not metrics:
        raise ValueError("a breakdown needs at least one metric")
    if unknown := {bucket.order_by for bucket in buckets} - {None, *metrics}:
        raise ValueError(
            f"buckets are ordered by unknown metrics: {', '.join(sorted(unknown))}"
        )
    if not buckets:
        return events.agg(*(metric.alias(name) for name, metric in metrics.items()))
    keys = [bucket.name for bucket in buckets]
    metric_cols = list(metrics)
    leaf_aggs = _aggregate_metrics(events, buckets, metrics)
    result = _select_buckets(leaf_aggs, buckets).drop(_COUNT)
    for depth, bucket in enumerate(buckets[:-1], start=1):
        if bucket.size is None and bucket.min_count <= 1:
            continue
        rank_col = bucket.order_by or _COUNT
        if bucket.order_by and not bucket.additive:
            aggs = _aggregate_metrics(
                events, buckets[:depth], {rank_col: metrics[rank_col]}
            )
        else:
            aggs = leaf_aggs.groupBy(*keys[:depth]).agg(
                *(F.sum(name).alias(name) for name in {_COUNT, rank_col})
            )
        metric_cols.append(f"{bucket.name}_{bucket.order_by or 'count'}")
        rank_metric = col(rank_col).alias(metric_cols[-1])
        result = result.join(
            _select_buckets(aggs, buckets[:depth]).select(*keys[:depth], rank_metric),
            keys[:depth],
        )
    labels = {
        bucket.name: bucket.label(col(bucket.name))
        for bucket in buckets
        if bucket.label
    }
    return result.withColumns(labels).select(*keys, *metric_cols)


def _aggregate_metrics(
    events: DataFrame, buckets: Sequence[Bucket], metrics: Mapping[str, Column]
) -> DataFrame:
    """Aggregate the metrics for each combination of bucket keys. Inner keys may still be null."""
    aggs = events.groupBy(*(bucket.key.alias(bucket.name) for bucket in buckets)).agg(
        expr(f"count(*) AS {_COUNT}"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    # A join would infer this filter on one side only, which would prevent the two sides from sharing a scan.
    return (
        aggs.filter(f"{identifier(buckets[0].name)} IS NOT NULL")
        if buckets[0].size is not None
        else aggs
    )


def _select_buckets(aggs: DataFrame, buckets: Sequence[Bucket]) -> DataFrame:
    """Keep the innermost buckets that have no null keys, meet `min_count` and rank in the top `size`."""
    *parent_keys, key = keys = [bucket.name for bucket in buckets]
    level = buckets[-1]
    # Combining the null check with the count prevents predicate pushdown, so it runs once per
    # bucket. Pushed below the aggregation, it would recompute every key for every event.
    keys_not_null = " AND ".join(f"{identifier(name)} IS NOT NULL" for name in keys)
    aggs = aggs.filter(
        f"if({keys_not_null}, {_COUNT}, 0) >= {max(level.min_count, 1):d}"
    )
    if level.size is None:
        return aggs
    rank_args = (key, level.order_by or _COUNT, level.size, level.descending)
    return (
        top_per_parent(aggs, parent_keys, *rank_args).drop("position")
        if parent_keys
        else top_k(aggs, *rank_args)
    )
