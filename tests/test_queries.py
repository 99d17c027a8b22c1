"""Validate each built-in query against its reference SQL or its documented error bounds."""

import inspect
import json
import math
import re
from collections import defaultdict

import pytest
from loglathe.queries.catalog import all_queries
from loglathe.queries.definitions import SQL_FOLDER, load_sql_definition
from tests.brute_force import area_under_roc, exact_page_rank
from tests.support import assert_same_table, data_folder, records, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = sorted(
    name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").exists()
)


@pytest.fixture(scope="module")
def data():
    return data_folder("sf0.01")


def sql_rows(sql, data):
    return run_sql(sql, data).to_pylist()


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(3, 0.05 * exact)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data, name):
    assert_same_table(
        QUERIES[name](spark, data).toArrow(), run_sql(load_sql_definition(name), data)
    )


def test_unique_visits_by_city_approx(spark, data):
    expected = sql_rows(
        f"WITH hits AS (FROM web_hits) FROM (\n{load_sql_definition('panel_cities')})",
        data,
    )
    actual = {
        row["city"]: row
        for row in records(QUERIES["unique_visits_by_city_approx"](spark, data))
    }
    assert {city: row["hits"] for city, row in actual.items()} == {
        row["city"]: row["hits"] for row in expected
    }
    assert all(
        is_within_tolerance(actual[row["city"]]["visitors"], row["visitors"])
        for row in expected
    )


def addresses_by_day(data):
    ips_by_day = defaultdict(list)
    for row in sql_rows(
        "SELECT ts::DATE AS day, geoip.ip FROM web_hits WHERE ts NOTNULL AND geoip.ip NOTNULL",
        data,
    ):
        ips_by_day[row["day"]].append(row["ip"])
    return ips_by_day


def test_live_unique_visitors(spark, data):
    ips_by_day = addresses_by_day(data)
    actual = records(QUERIES["live_unique_visitors"](spark, data))
    assert {row["day"]: row["hits"] for row in actual} == {
        day: len(ips) for day, ips in ips_by_day.items()
    }
    assert all(
        is_within_tolerance(row["visitors"], len(set(ips_by_day[row["day"]])))
        for row in actual
    )


def test_visitor_summary_rollup(spark, data):
    ips_by_day = addresses_by_day(data)
    actual = records(QUERIES["visitor_summary_rollup"](spark, data))
    assert sorted(row["day"] for row in actual) == sorted(ips_by_day)
    for row in actual:
        for column, lookback_days in (
            ("day_visitors", 0),
            ("week_visitors", 6),
            ("total_visitors", math.inf),
        ):
            window_ips = (
                ips
                for day, ips in ips_by_day.items()
                if 0 <= (row["day"] - day).days <= lookback_days
            )
            assert is_within_tolerance(row[column], len(set().union(*window_ips)))


def test_response_size_percentiles(spark, data):
    sql = "SELECT ts::DATE AS day, list(bytes ORDER BY bytes) AS sizes FROM web_hits WHERE ts NOTNULL AND bytes NOTNULL"
    sizes_by_day = {
        row["day"]: row["sizes"] for row in sql_rows(f"{sql} GROUP BY 1", data)
    }
    actual = records(QUERIES["response_size_percentiles"](spark, data))
    assert {row["day"]: row["hits"] for row in actual} == {
        day: len(sizes) for day, sizes in sizes_by_day.items()
    }
    for row in actual:
        for percentile in (50, 95, 99):
            ranks = [
                rank
                for rank, size in enumerate(sizes_by_day[row["day"]], start=1)
                if size == row[f"p{percentile}_bytes"]
            ]
            assert (
                min(abs(rank - percentile / 100 * row["hits"]) for rank in ranks)
                <= 0.002 * row["hits"] + 1
            )


def test_crawler_classifier(spark, data):
    scores = QUERIES["crawler_classifier"](spark, data).toArrow()
    labels_sql = """SELECT clientip, coalesce(bool_or(useragent.device = 'Spider'), false) AS is_crawler,
                min(hit_id) % 3 = 0 AS held_out FROM web_hits WHERE clientip NOTNULL GROUP BY 1"""
    assert_same_table(scores.drop_columns("score"), run_sql(labels_sql, data))
    rows = scores.to_pylist()
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert (
        area_under_roc(
            [(row["score"], row["is_crawler"]) for row in rows if row["held_out"]]
        )
        >= 0.9
    )


def test_page_flow_rank(spark, data):
    links_sql = """SELECT split_part(referrer[24:], '?', 1) AS source, split_part(request, '?', 1) AS target,
               count(*) AS weight FROM web_hits
               WHERE request NOTNULL AND starts_with(referrer, 'http://www.site.example/') GROUP BY ALL"""
    degrees_sql = f"""SELECT page, sum(i)::BIGINT AS links_in, sum(o)::BIGINT AS links_out
                  FROM (SELECT unnest([target, source]) AS page, unnest([weight, 0]) AS i, unnest([0, weight]) AS o
                        FROM ({links_sql})) GROUP BY 1"""
    ranks = QUERIES["page_flow_rank"](spark, data).toArrow()
    assert_same_table(ranks.drop_columns("score"), run_sql(degrees_sql, data))
    expected = exact_page_rank(
        [tuple(row.values()) for row in sql_rows(links_sql, data)]
    )
    assert {row["page"]: row["score"] for row in ranks.to_pylist()} == pytest.approx(
        expected, rel=0.001
    )


def test_json_archive_round_trip(spark, data):
    restored = QUERIES["json_archive_round_trip"](spark, data).toArrow()
    source_sql = """SELECT record_id, ts::DATE AS archive_day, date_trunc('millisecond', ts) AS ts, log_level, logger,
               cluster_name, node_name, message, opaque_id, stack_trace FROM log_records"""
    assert_same_table(restored.drop_columns("line"), run_sql(source_sql, data))
    for row in restored.to_pylist():
        entry = json.loads(row["line"])
        assert len(row["line"].splitlines()) == 1 and None not in entry.values()
        assert (entry["record_id"], entry.get("x-opaque-id")) == (
            row["record_id"],
            row["opaque_id"],
        )


def test_deprecation_suppress_stream(spark, data):
    warnings_sql = """SELECT ts::DATE AS day, coalesce(message, '') AS message, coalesce(opaque_id, '') AS opaque_id,
                  record_id, ts FROM log_records WHERE starts_with(logger || '.', 'org.example.deprecation.')"""
    deduplicated = QUERIES["deprecation_suppress_stream"](spark, data).toArrow()
    distinct_keys_sql = f"SELECT DISTINCT day, message, opaque_id FROM ({warnings_sql})"
    assert_same_table(
        deduplicated.select(["day", "message", "opaque_id"]),
        run_sql(distinct_keys_sql, data),
    )
    warnings_by_id = {row["record_id"]: row for row in sql_rows(warnings_sql, data)}
    assert all(
        row == warnings_by_id[row["record_id"]] for row in deduplicated.to_pylist()
    )


def test_known_message_scan(spark):
    data, rules = data_folder("sf0.001"), {}
    for row in sql_rows(
        "SELECT record_id, message FROM log_records WHERE message IS NOT NULL ORDER BY 1",
        data,
    ):
        tokens = re.split("([A-Za-z0-9]+)", row["message"].partition("\n")[0])
        if any(word.isalpha() for word in tokens[1::2]):
            pattern = "".join(
                "[A-Za-z0-9]+" if re.search("[0-9]", token) else re.escape(token)
                for token in tokens
            )
            rules.setdefault(re.compile(pattern), row["record_id"])
    expected = {}
    for family in ("server_text", "app"):
        for row in sql_rows(f"FROM {family}_lines", data):
            matched_ids = [
                rule_id
                for pattern, rule_id in rules.items()
                if pattern.search(row["message"])
            ]
            expected[family, row["file_id"], row["line_no"]] = len(matched_ids), min(
                matched_ids, default=None
            )
    actual = [
        tuple(row.values())
        for row in records(QUERIES["known_message_scan"](spark, data))
    ]
    assert sorted(actual) == sorted((*key, *result) for key, result in expected.items())
