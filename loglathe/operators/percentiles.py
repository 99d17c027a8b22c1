"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from loglathe.plans.lineage import materialize
from loglathe.plans.windows import with_running_aggregate

_VALUES_PER_SLICE = 2**15


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], field: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute the `count`, `total` and percentiles of an integer field for each group of non-null `keys`.

    `p50` is the smallest value with at least 50% of the values at or below it. Spark's built-in exact
    percentile keeps all of a group's distinct values in one task's memory; here they are counted
    and ranked in range buckets.
    """
    counts = materialize(
        df.groupBy(*keys, col(field).alias("value")).count().filter("value IS NOT NULL")
    )
    totals = counts.groupBy(*keys).agg(
        expr("sum(count) AS size"), expr("sum(count * value) AS total")
    )
    ranked_df = with_running_aggregate(
        counts,
        "rank",
        F.sum,
        col("count"),
        keys=keys,
        order=["value"],
        slice_by=expr(f"value DIV {_VALUES_PER_SLICE}"),
        harmless_rows=None,
    )
    return (
        ranked_df.join(totals, list(keys))
        .groupBy(*keys, expr("size AS count"), "total")
        .agg(
            *(
                expr(f"min(if(rank * 100 >= size * {pct:d}, value, NULL)) AS p{pct:d}")
                for pct in percentiles
            )
        )
    )
