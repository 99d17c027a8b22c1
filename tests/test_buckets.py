from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import desc

from loglathe.functions.time import DAY, HOUR
from loglathe.operators.buckets import (
    auto_interval,
    breakdown,
    cardinality,
    count,
    date_histogram,
    sum_of,
    terms,
)
from loglathe.operators.filters import (
    Match,
    TimeRange,
    apply_filters,
    filter_time_range,
)
from loglathe.operators.percentiles import exact_percentiles
from loglathe.operators.ranking import paginate
from loglathe.reports.panels import dashboard
from tests.rows import NOON, hits
from tests.support import collect_tuples


def test_parent_buckets_are_ranked_by_total_event_count(spark):
    rows = (
        [("a", None)] * 5
        + [("b", "x"), ("b", "y"), ("b", "y"), ("b", None)]
        + [("c", "x")] * 4
        + [(None, "x")] * 9
    )
    events_df = spark.createDataFrame(rows, "parent string, child string")
    result_df = breakdown(
        events_df,
        [terms("p", "parent", size=2), terms("c", "child", size=1)],
        hits=count(),
    )
    assert (result_df.columns, collect_tuples(result_df)) == (
        ["p", "c", "hits", "p_count"],
        [("b", "y", 2, 4)],
    )


def test_buckets_can_be_ranked_by_any_metric_in_either_direction(spark):
    events_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", None)],
        "key string, n int",
    )
    metrics = {"hits": count(), "kinds": cardinality("n"), "total": sum_of("n")}
    assert collect_tuples(
        breakdown(events_df, [terms("key", "key", 1, order_by="kinds")], **metrics)
    ) == [("b", 2, 2, 3)]
    assert collect_tuples(
        breakdown(events_df, [terms("key", "key", 1, descending=False)], **metrics)
    ) == [("c", 1, 0, 0)]
    with pytest.raises(ValueError):
        breakdown(events_df, [terms("key", "key", 1, order_by="absent")], **metrics)


def test_date_histogram_includes_bucket_start_and_applies_min_count(spark):
    timestamps = [
        NOON - timedelta(microseconds=1),
        NOON,
        NOON + timedelta(hours=2, microseconds=-1),
        None,
    ]
    events_df = hits(spark, [{"ts": ts} for ts in timestamps])
    assert collect_tuples(
        breakdown(events_df, [date_histogram(2 * HOUR, min_count=2)], hits=count())
    ) == [(NOON, 2)]


@pytest.mark.parametrize(
    ("span", "width"),
    [
        (0, 1),
        (100, 1),
        (100.000001, 5),
        (15 * DAY, 12 * HOUR),
        (10**6 * DAY, 365 * DAY),
    ],
)
def test_auto_interval_selects_bucket_width(span, width):
    assert auto_interval(span) == width


def test_negated_filters_keep_nulls_and_disabled_filters_are_ignored(spark):
    events_df = hits(
        spark,
        [
            {"useragent": ("x", "Spider")},
            {"useragent": ("x", "spider")},
            {"useragent": None},
        ],
    )
    filters = [
        Match("useragent.device", "Spider", negate=True),
        Match("verb", "GET", disabled=True),
    ]
    assert collect_tuples(apply_filters(events_df, filters), "hit_id") == [(2,), (3,)]
    assert collect_tuples(
        apply_filters(events_df, [Match("useragent.device", "Spider")]), "hit_id"
    ) == [(1,)]


def test_time_range_bounds_are_inclusive(spark):
    microsecond = timedelta(microseconds=1)
    events_df = hits(
        spark,
        [
            {"ts": ts}
            for ts in (
                NOON - microsecond,
                NOON,
                NOON + microsecond,
                NOON + 2 * microsecond,
                None,
            )
        ],
    )
    assert collect_tuples(
        filter_time_range(events_df, TimeRange(NOON, NOON + microsecond)), "hit_id"
    ) == [(2,), (3,)]
    for invalid_bounds in (
        (NOON + microsecond, NOON),
        (datetime(2015, 1, 1), datetime(2015, 1, 2)),
    ):
        with pytest.raises(ValueError):
            TimeRange(*invalid_bounds)


def test_pagination_returns_each_row_exactly_once(spark):
    df = spark.createDataFrame(
        [(name, ord(name) % 3) for name in "abcdefg"], "name string, n int"
    )
    pages = [
        sorted(
            collect_tuples(
                paginate(df, [desc("n"), "name"], page_index, 3), "position", "name"
            )
        )
        for page_index in range(4)
    ]
    assert [len(rows) for rows in pages] == [3, 3, 1, 0]
    assert sum(pages, []) == list(enumerate("beadgcf", start=1))


def test_exact_percentiles(spark):
    values = [None, -70_000, 5, 5, 5, 40_000, 10**9, *range(100, 114)]
    df = spark.createDataFrame(
        [("a", value) for value in values] + [("b", 7)], "key string, n bigint"
    )
    sorted_values = sorted(values[1:])
    expected = [
        (
            "a",
            20,
            sum(sorted_values),
            sorted_values[0],
            sorted_values[9],
            sorted_values[18],
        ),
        ("b", 1, 7, 7, 7, 7),
    ]
    assert (
        sorted(collect_tuples(exact_percentiles(df, ["key"], "n", [5, 50, 95])))
        == expected
    )


def test_dashboard_filters_apply_to_every_panel(spark):
    geoip = ("1.1.1.1", "Land", "Town", (0.0, 0.0))
    hit = {
        "clientip": "1.1.1.1",
        "response": 404,
        "bytes": 7,
        "geoip": geoip,
        "useragent": ("OS", "Phone"),
    }
    events_df = hits(spark, [hit | {"verb": "GET"}, hit | {"verb": "PUT"}])
    time_range = TimeRange(NOON, NOON)
    assert set(
        collect_tuples(dashboard(events_df, time_range, [Match("verb", "GET")]))
    ) == {
        ("traffic_by_location", "s0", "", 1),
        ("non_200_over_time", "2015-05-12", "404", 1),
        ("traffic_by_country_device", "Land", "Phone", 1),
        ("traffic_by_country_os", "Land", "OS", 1),
        ("hits_by_city", "Town", "", 1),
        ("unique_visits_by_city", "Town", "", 1),
        ("unique_visitors", "", "", 1),
        ("total_visitors", "", "", 1),
        ("bytes_over_time", "2015-05-12 12:00:00", "", 7),
    }
    no_matches_df = dashboard(events_df, time_range, [Match("verb", "HEAD")])
    assert set(collect_tuples(no_matches_df)) == {
        ("unique_visitors", "", "", 0),
        ("total_visitors", "", "", 0),
    }
