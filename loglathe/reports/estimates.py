"""Traffic metrics based on bounded-size sketches, for when exact computation is too expensive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
    when,
)

from loglathe.functions.time import utc_date
from loglathe.operators.buckets import (
    breakdown,
    cardinality,
    count,
    daily,
    distinct_sketch,
    terms,
)


def estimated_visits_by_city(hits: DataFrame) -> DataFrame:
    """Compute the exact hit count and approximate distinct visitor count per city."""
    visitors = cardinality("clientip", approx=True)
    return breakdown(
        hits, [terms("city", "geoip.city_name")], hits=count(), visitors=visitors
    )


def daily_visitor_sketches(hits: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of geolocated IP addresses per `day`, to be stored and merged later."""
    return (
        hits.filter("ts IS NOT NULL AND geoip.ip IS NOT NULL")
        .groupBy(utc_date("ts").alias("day"))
        .agg(distinct_sketch("geoip.ip").alias("visitors"))
    )


def visitors_over_ranges(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct visitors.

    A day may have several sketches, one per load containing data for that day. The windows run over one
    small sketch per calendar day, so their input does not grow with traffic volume.
    """
    merged_sketch = hll_union_agg("visitors")
    day_window = Window.orderBy(unix_date("day"))
    return (
        sketches.groupBy("day")
        .agg(merged_sketch.alias("visitors"))
        .select(
            "day",
            hll_sketch_estimate("visitors").alias("day_visitors"),
            hll_sketch_estimate(
                merged_sketch.over(day_window.rangeBetween(-6, 0))
            ).alias("week_visitors"),
            hll_sketch_estimate(merged_sketch.over(day_window)).alias("total_visitors"),
        )
    )


def frequent_values(events: DataFrame, field: str, share: float) -> DataFrame:
    """Return the values of `field` that make up at least `share` of its non-null rows, with counts in `hits`.

    The first pass keeps slightly more than `1 / share` Misra-Gries counters per task, which guarantees
    no false negatives. The second pass computes exact counts for those candidates only. Neither memory
    usage nor shuffle size grows with the number of distinct values.
    """
    values = events.select(col(field).alias("value")).filter("value IS NOT NULL")
    candidates = values.freqItems(["value"], support=0.9 * share).first()[0]
    value_col = values["value"]
    counts = values.groupBy(
        when(value_col.isin(candidates), value_col).alias("value")
    ).agg(count().alias("hits"))
    return (
        counts.agg(
            expr("sum(hits) AS total"),
            expr("collect_list(struct(value, hits)) AS candidates"),
        )
        .selectExpr("total", "inline(candidates)")
        .filter(f"value IS NOT NULL AND hits >= total * {share:.10f}")
        .select(col("value").alias(field.rpartition(".")[2]), "hits")
    )


def response_size_percentiles(hits: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the daily median, 95th and 99th percentiles of `bytes`, within `rank_error` of the true rank."""
    quantiles = percentile_approx("bytes", [0.5, 0.95, 0.99], round(1 / rank_error))
    return breakdown(
        hits.filter("bytes IS NOT NULL"), [daily()], hits=count(), sizes=quantiles
    ).selectExpr(
        "day",
        "hits",
        "sizes[0] AS p50_bytes",
        "sizes[1] AS p95_bytes",
        "sizes[2] AS p99_bytes",
    )
