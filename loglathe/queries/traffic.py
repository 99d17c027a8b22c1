"""Web traffic queries over the `web_hits` table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from loglathe.functions.time import HOUR
from loglathe.operators.filters import (
    Match,
    TimeRange,
    apply_filters,
    filter_time_range,
)
from loglathe.plans.lineage import scratch_folder
from loglathe.reports import crawlers, estimates, page_flow, panels, traffic
from loglathe.sinks.event_table import EventTable
from loglathe.sources.tables import read_table

# The dashboard's saved time range, and a saved search for failed page loads that excludes crawlers.
SAVED_RANGE = TimeRange(
    datetime(2015, 5, 10, 19, 10, 56, 990_000, tzinfo=UTC),
    datetime(2015, 5, 25, 19, 10, 56, 990_000, tzinfo=UTC),
)
SAVED_SEARCH = (
    Match("verb", "GET"),
    panels.NOT_OK,
    panels.NO_CRAWLER,
    Match("httpversion", "1.0", disabled=True),
)
SITE = "http://www.site.example/"


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_hits")


def traffic_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine dashboard panels for the saved time range."""
    return panels.dashboard(_hits(spark, data_dir), SAVED_RANGE)


def traffic_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per two-character geohash for the traffic map."""
    return panels.traffic_by_location(_hits(spark, data_dir))


def non_200_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent non-200 response codes per day."""
    return panels.non_200_over_time(_hits(spark, data_dir))


def traffic_by_country_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five devices in each of the top five countries by traffic."""
    return panels.traffic_by_country_device(_hits(spark, data_dir))


def traffic_by_country_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five operating systems in each of the top five countries by traffic."""
    return panels.traffic_by_country_os(_hits(spark, data_dir))


def hits_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by request count."""
    return panels.hits_by_city(_hits(spark, data_dir))


def unique_visits_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by number of distinct client IP addresses."""
    return panels.unique_visits_by_city(_hits(spark, data_dir))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct geolocated IP addresses."""
    return panels.unique_visitors(_hits(spark, data_dir))


def total_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all hits."""
    return panels.total_visitors(_hits(spark, data_dir))


def bytes_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes served per time bucket, choosing the bucket width from the data."""
    return panels.bytes_over_time(_hits(spark, data_dir))


def filtered_hit_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits in the saved time range that match the saved search."""
    matching_hits = apply_filters(
        filter_time_range(_hits(spark, data_dir), SAVED_RANGE), SAVED_SEARCH
    )
    return matching_hits.select(
        "hit_id", "ts", "clientip", "request", "response", "useragent.device"
    )


def two_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hits, bytes and visitors into two-hour buckets."""
    return traffic.traffic_histogram(_hits(spark, data_dir), 2 * HOUR)


def geohash_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traffic map at six zoom levels."""
    return traffic.map_zoom_levels(_hits(spark, data_dir), finest=6)


def request_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hits, visitors and bytes per requested URL."""
    return traffic.request_terms(_hits(spark, data_dir))


def nested_distinct_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a nested breakdown of the top countries, cities and operating systems by distinct visitors."""
    return traffic.visitor_drill_down(_hits(spark, data_dir))


def city_table_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third page of cities ranked by hits, with ten rows per page."""
    return traffic.city_page(_hits(spark, data_dir), number=2)


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's hits with a 30-minute inactivity timeout."""
    return traffic.sessionize(_hits(spark, data_dir))


def broken_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing pages with their top referrer and the time of their last successful request."""
    return traffic.broken_links(_hits(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly traffic with the baseline for that time of day."""
    return traffic.traffic_anomalies(_hits(spark, data_dir))


def unique_visits_by_city_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per city."""
    return estimates.estimated_visits_by_city(_hits(spark, data_dir))


def visitor_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time visitors using only stored daily sketches."""
    sketch_table = EventTable(
        spark, scratch_folder(spark, "visitor-summaries"), partition_by=()
    )
    sketch_table.append(estimates.daily_visitor_sketches(_hits(spark, data_dir)), "all")
    return estimates.visitors_over_ranges(sketch_table.read())


def top_requests_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the URLs that receive at least 0.5% of all requests, using bounded memory."""
    return estimates.frequent_values(_hits(spark, data_dir), "request", share=0.005)


def response_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile response sizes per day."""
    return estimates.response_size_percentiles(_hits(spark, data_dir))


def crawler_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each client's crawler probability with a model trained on user agent labels."""
    return crawlers.train_and_score_crawlers(
        _hits(spark, data_dir), scratch_folder(spark, "crawler-model")
    )


def page_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for the site's pages from the links that visitors followed."""
    return page_flow.page_rank(page_flow.followed_links(_hits(spark, data_dir), SITE))
