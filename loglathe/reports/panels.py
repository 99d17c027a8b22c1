"""The nine web traffic dashboard panels and the combined dashboard query.

All take a hit table with `ts`, `clientip`, `response`, `bytes`, `geoip` and `useragent`.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import TimestampType

from loglathe.functions.geo import cell_corner
from loglathe.functions.time import DAY, bucket_start, format_utc
from loglathe.operators.buckets import (
    auto_interval,
    breakdown,
    daily,
    date_histogram,
    geohash_grid,
    sum_of,
    terms,
    time_span,
)
from loglathe.operators.combine import union_all
from loglathe.operators.filters import (
    Match,
    TimeRange,
    apply_filters,
    filter_time_range,
)
from loglathe.plans.lineage import materialize

MAP_PRECISION = 2

NOT_OK = Match("response", 200, negate=True)
KNOWN_DEVICE = Match("useragent.device", "Other", negate=True)
KNOWN_OS = Match("useragent.os", "Other", negate=True)
NO_CRAWLER = Match("useragent.device", "Spider", negate=True)

# SQL for each metric over raw hits. Summaries store the metric in a column of the same name, which is summed instead.
_METRIC_EXPRESSIONS = {
    "_hits": "count(*)",
    "_clients": "count(DISTINCT clientip)",
    "_located": "count(DISTINCT geoip.ip)",
}
# Grouping keys for each dashboard summary. The first key must be unique to its summary.
_SUMMARY_KEYS = {
    "place": ["location"],
    "time": ["ts", "response"],
    "agent": ["country_name", "os", "device"],
    "city": ["city_name", "clientip"],
    "address": ["ip"],
}


def traffic_by_location(hits: DataFrame, precision: int = MAP_PRECISION) -> DataFrame:
    """Count hits per geohash cell."""
    return breakdown(
        hits,
        [geohash_grid("geohash", "geoip.location", precision)],
        hits=_metric_column(hits, "_hits"),
    )


def non_200_over_time(hits: DataFrame, size: int = 5) -> DataFrame:
    """Return the most frequent non-200 response codes for each day."""
    buckets = [daily(), terms("response", "response", size, order_by="hits")]
    return breakdown(
        apply_filters(hits, [NOT_OK]), buckets, hits=_metric_column(hits, "_hits")
    )


def traffic_by_country_device(hits: DataFrame, size: int = 5) -> DataFrame:
    """Return the top devices in the top countries, excluding crawlers and unknown devices."""
    return _breakdown_by_country(
        apply_filters(hits, [KNOWN_DEVICE, NO_CRAWLER]), "device", size
    )


def traffic_by_country_os(hits: DataFrame, size: int = 5) -> DataFrame:
    """Return the top operating systems in the top countries, excluding unknown systems."""
    return _breakdown_by_country(apply_filters(hits, [KNOWN_OS]), "os", size)


def hits_by_city(hits: DataFrame, size: int | None = 10) -> DataFrame:
    """Return the cities with the most hits."""
    return breakdown(
        hits,
        [terms("city", "geoip.city_name", size, order_by="hits")],
        hits=_metric_column(hits, "_hits"),
    )


def unique_visits_by_city(hits: DataFrame, size: int | None = 10) -> DataFrame:
    """Return the cities with the most distinct client IPs."""
    city_bucket = terms("city", "geoip.city_name", size, order_by="visitors")
    return breakdown(hits, [city_bucket], visitors=_metric_column(hits, "_clients"))


def unique_visitors(hits: DataFrame) -> DataFrame:
    """Count the distinct IPs that have a GeoIP record."""
    return breakdown(hits, [], visitors=_metric_column(hits, "_located"))


def total_visitors(hits: DataFrame) -> DataFrame:
    """Count all hits, including crawlers and repeat visits."""
    return breakdown(hits, [], hits=_metric_column(hits, "_hits"))


def bytes_over_time(hits: DataFrame, time_range: TimeRange | None = None) -> DataFrame:
    """Sum bytes served per time bucket. Bucket width is based on `time_range`, or on the data's span if omitted."""
    bucket_seconds = auto_interval(
        time_range.seconds if time_range else time_span(hits)
    )
    return breakdown(
        hits, [date_histogram(bucket_seconds)], bytes=sum_of("bytes")
    ).selectExpr("bucket_start", f"bigint({bucket_seconds}) AS width_seconds", "bytes")


def dashboard(
    hits: DataFrame, time_range: TimeRange, filters: Iterable[Match] = ()
) -> DataFrame:
    """Compute all panels for one time range and set of filters, as `panel`, `key1`, `key2` and `value`.

    The hits are scanned once and pre-aggregated into small summaries that the panels are computed from.
    """
    bucket_seconds = math.gcd(auto_interval(time_range.seconds), DAY)
    summaries = _build_summaries(
        apply_filters(filter_time_range(hits, time_range), filters), bucket_seconds
    )
    return union_all(
        [
            _to_panel_rows(
                "traffic_by_location",
                traffic_by_location(summaries["place"]),
                "hits",
                "geohash",
            ),
            _to_panel_rows(
                "non_200_over_time",
                non_200_over_time(summaries["time"]),
                "hits",
                "day",
                "response",
            ),
            _to_panel_rows(
                "traffic_by_country_device",
                traffic_by_country_device(summaries["agent"]),
                "hits",
                "country",
                "device",
            ),
            _to_panel_rows(
                "traffic_by_country_os",
                traffic_by_country_os(summaries["agent"]),
                "hits",
                "country",
                "os",
            ),
            _to_panel_rows(
                "hits_by_city", hits_by_city(summaries["city"]), "hits", "city"
            ),
            _to_panel_rows(
                "unique_visits_by_city",
                unique_visits_by_city(summaries["city"]),
                "visitors",
                "city",
            ),
            _to_panel_rows(
                "unique_visitors", unique_visitors(summaries["address"]), "visitors"
            ),
            _to_panel_rows("total_visitors", total_visitors(summaries["time"]), "hits"),
            _to_panel_rows(
                "bytes_over_time",
                bytes_over_time(summaries["time"], time_range),
                "bytes",
                "bucket_start",
            ),
        ]
    )


def _metric_column(df: DataFrame, name: str) -> Column:
    return sum_of(name) if name in df.columns else expr(_METRIC_EXPRESSIONS[name])


def _breakdown_by_country(hits: DataFrame, attribute: str, size: int) -> DataFrame:
    levels = {"country": "geoip.country_name", attribute: f"useragent.{attribute}"}
    buckets = [
        terms(name, field, size, order_by="hits", additive=True)
        for name, field in levels.items()
    ]
    return breakdown(hits, buckets, hits=_metric_column(hits, "_hits"))


def _build_summaries(hits: DataFrame, bucket_seconds: int) -> dict[str, DataFrame]:
    """Build every summary in `_SUMMARY_KEYS` in one scan, using the hit table's column layout.

    The first aggregation deduplicates IPs within each group, and the second counts them. This keeps
    distinct counts exact without any summary growing with the number of hits, clients or coordinates.
    """
    fields = [field for keys in _SUMMARY_KEYS.values() for field in keys]
    when_clauses = " ".join(
        f"WHEN grouping({keys[0]}) = 0 THEN '{name}'"
        for name, keys in _SUMMARY_KEYS.items()
    )
    ts = bucket_start("ts", bucket_seconds).alias("ts")
    summaries = materialize(
        hits.select(ts, "response", "bytes", "clientip", "geoip.*", "useragent.*")
        .withColumn(
            "location",
            cell_corner(col("location.lat"), col("location.lon"), MAP_PRECISION),
        )
        .groupingSets(list(_SUMMARY_KEYS.values()), *fields)
        .agg(
            expr(f"CASE {when_clauses} END AS summary"),
            expr("count(*) AS hits"),
            expr("sum(bytes) AS bytes"),
        )
        .groupBy(
            "summary", *(field for field in fields if field not in ("clientip", "ip"))
        )
        .agg(
            expr("sum(hits) AS _hits"),
            expr("sum(bytes) AS bytes"),
            expr("count(clientip) AS _clients"),
            expr("count(ip) AS _located"),
        )
    ).selectExpr(
        "*",
        "struct(country_name, city_name, location) AS geoip",
        "struct(os, device) AS useragent",
    )
    return {name: summaries.filter(f"summary = '{name}'") for name in _SUMMARY_KEYS}


def _to_panel_rows(
    name: str, panel: DataFrame, value_col: str, *keys: str
) -> DataFrame:
    """Convert a panel to the common dashboard schema."""

    def format_key(key: str) -> Column:
        is_timestamp = isinstance(panel.schema[key].dataType, TimestampType)
        return format_utc(key) if is_timestamp else panel[key].cast("string")

    padding = [lit("")] * (2 - len(keys))
    return panel.select(lit(name), *map(format_key, keys), *padding, value_col).toDF(
        "panel", "key1", "key2", "value"
    )
