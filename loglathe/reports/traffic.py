"""Drill-down reports for the dashboard. All take the hit table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    left,
    lit,
    median,
    struct,
)

from loglathe.functions.text import url_path
from loglathe.functions.time import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    bucket_number,
    micros_between,
)
from loglathe.operators.buckets import (
    breakdown,
    cardinality,
    count,
    date_histogram,
    geohash_grid,
    sum_of,
    terms,
)
from loglathe.operators.ranking import paginate, top_per_parent
from loglathe.plans.lineage import materialize
from loglathe.reports.panels import hits_by_city


def traffic_histogram(hits: DataFrame, bucket_seconds: int) -> DataFrame:
    """Aggregate hits, bytes and distinct visitors per time bucket."""
    return breakdown(
        hits,
        [date_histogram(bucket_seconds)],
        hits=count(),
        bytes=sum_of("bytes"),
        visitors=cardinality("clientip"),
    )


def request_terms(hits: DataFrame) -> DataFrame:
    """Aggregate hits, distinct visitors and bytes per request URL."""
    buckets = [terms("request", "request")]
    return breakdown(
        hits,
        buckets,
        hits=count(),
        visitors=cardinality("clientip"),
        bytes=sum_of("bytes"),
    )


def visitor_drill_down(hits: DataFrame, size: int = 5) -> DataFrame:
    """Break down traffic by country, city and operating system, ranking each level by distinct visitors.

    The hits are scanned and deduplicated once, and all three levels aggregate the result.
    """
    levels = {
        "country": "geoip.country_name",
        "city": "geoip.city_name",
        "os": "useragent.os",
    }
    distinct_visitors = materialize(
        hits.select(*levels.values(), "clientip").toDF(*levels, "clientip").distinct()
    )
    buckets = [terms(name, name, size, order_by="visitors") for name in levels]
    return breakdown(
        distinct_visitors, buckets, visitors=cardinality("clientip")
    ).select(*levels, "country_visitors", "city_visitors", "visitors")


def city_page(hits: DataFrame, number: int, per_page: int = 10) -> DataFrame:
    """Return one page of cities, ordered by hit count descending."""
    return paginate(
        hits_by_city(hits, size=None), [desc("hits"), "city"], number, per_page
    )


def map_zoom_levels(hits: DataFrame, finest: int = 6) -> DataFrame:
    """Count hits and distinct visitors per geohash cell, for every precision from 1 to `finest`.

    Hits are pre-aggregated to one row per client and highest-precision cell, so only those rows
    are exploded across the coarser levels.
    """
    grid = geohash_grid("cell", "geoip.location", finest)
    return (
        hits.groupBy(grid.key.alias("cell"), "clientip")
        .agg(count().alias("hits"))
        .filter("cell IS NOT NULL")
        .withColumn("cell", grid.label(col("cell")))
        .selectExpr("*", f"explode(sequence(1, {finest:d})) AS precision")
        .groupBy("precision", left("cell", "precision").alias("geohash"))
        .agg(F.sum("hits").alias("hits"), cardinality("clientip").alias("visitors"))
    )


def sessionize(hits: DataFrame, gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Group each client's hits into sessions, split at inactivity gaps longer than `gap_seconds`.

    Hits in one time bucket of that length always share a session. They are pre-aggregated per bucket,
    so the window sees at most one row per bucket and client, even for a skewed key such as a proxy IP.
    """
    hit_struct = struct("ts", "hit_id", "request")
    client_buckets = (
        hits.filter("ts IS NOT NULL AND clientip IS NOT NULL")
        .groupBy("clientip", bucket_number("ts", gap_seconds).alias("slot"))
        .agg(
            F.min(hit_struct).alias("first"),
            F.max(hit_struct).alias("last"),
            count().alias("hits"),
            sum_of("bytes").alias("bytes"),
        )
    )
    client_window = Window.partitionBy("clientip").orderBy("slot")
    gap_micros = micros_between(lag("last.ts").over(client_window), "first.ts")
    return (
        client_buckets.withColumn(
            "after_pause", gap_micros > gap_seconds * MICROS_PER_SECOND
        )
        .withColumn("visit", count_if("after_pause").over(client_window))
        .groupBy("clientip", "visit")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("hits").alias("hits"),
            F.sum("bytes").alias("bytes"),
        )
        .selectExpr(
            "clientip",
            "first.ts AS started",
            "last.ts AS ended",
            "hits",
            "bytes",
            "first.request AS entry_request",
            "last.request AS exit_request",
        )
    )


def broken_links(hits: DataFrame) -> DataFrame:
    """Report pages that returned 404, with error count, distinct visitors, top referrer and time of the last 200."""
    pages = hits.filter("request IS NOT NULL").withColumn("page", url_path("request"))
    not_found = pages.filter("response = 404")
    totals = not_found.groupBy("page").agg(
        count().alias("misses"), cardinality("clientip").alias("visitors")
    )
    referrer_counts = (
        not_found.filter("referrer IS NOT NULL").groupBy("page", "referrer").count()
    )
    top_referrers = top_per_parent(referrer_counts, ["page"], "referrer", "count", 1)
    last_ok = (
        pages.filter("response = 200").groupBy("page").agg(F.max("ts").alias("last_ok"))
    )
    return totals.join(
        top_referrers.selectExpr("page", "referrer AS top_referrer"), "page", "left"
    ).join(last_ok, "page", "left")


def traffic_anomalies(hits: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score hourly hit counts against the baseline for that hour of day, using only days with traffic.

    `expected` is the median and `spread` the median absolute deviation (at least 1), so spikes
    and outages do not shift the baseline. Hours without traffic count as 0 hits. After
    the first aggregation there is one row per calendar hour, regardless of input size.
    """
    hourly_counts = (
        hits.filter("ts IS NOT NULL")
        .groupBy(bucket_number("ts", HOUR).alias("hour"))
        .count()
    )
    zero_filled_counts = (
        hourly_counts.groupBy(expr("hour - pmod(hour, 24) AS midnight"))
        .agg(expr("map_from_entries(collect_list(struct(hour, `count`))) AS by_hour"))
        .selectExpr("by_hour", "explode(sequence(midnight, midnight + 23)) AS hour")
        .selectExpr(
            "hour",
            "pmod(hour, 24) AS hour_of_day",
            "coalesce(by_hour[hour], 0) AS hits",
        )
    )
    hour_window = Window.partitionBy("hour_of_day")
    deviation = expr("hits - expected")
    return (
        zero_filled_counts.withColumn("expected", median("hits").over(hour_window))
        .withColumn(
            "spread", greatest(median(F.abs(deviation)).over(hour_window), lit(1.0))
        )
        .withColumn("score", deviation / col("spread"))
        .withColumn("anomaly", F.abs("score") > threshold)
        .withColumn("hour_start", expr(f"timestamp_seconds(hour * {HOUR})"))
        .select("hour_start", "hits", "expected", "spread", "score", "anomaly")
    )
