import json
import random
import string
from datetime import timedelta

import pytest

from loglathe.operators.inactivity import silent_sources
from loglathe.operators.patterns import PatternSet, extract
from loglathe.parsers.metrics import extract_readings
from loglathe.reports import crawlers, estimates, metrics, operations, traffic
from loglathe.reports.page_flow import followed_links, page_rank
from loglathe.reports.templates import mine_templates
from tests.brute_force import area_under_roc, exact_page_rank
from tests.rows import NOON, hits, lines, log_records, snapshots
from tests.support import records, collect_tuples

LINK_SCHEMA = "source string, target string, weight bigint"


def after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def test_sessionize_splits_on_gaps_over_30_minutes(spark):
    requests = [
        (0, None),
        (0, "/b"),
        (1800, "/c"),
        (3600, "/d"),
        (5400.000001, "/e"),
        (5401, None),
    ]
    rows = [
        {"clientip": "a", "ts": after_noon(seconds), "request": request}
        for seconds, request in requests
    ]
    sessions_df = traffic.sessionize(
        hits(spark, [*rows, {"clientip": None}, {"clientip": "a", "ts": None}])
    )
    assert sorted(collect_tuples(sessions_df)) == [
        ("a", NOON, after_noon(3600), 4, 0, None, "/d"),
        ("a", after_noon(5400.000001), after_noon(5401), 2, 0, "/e", None),
    ]


def test_broken_links(spark):
    not_found_hit = {"request": "/gone?a", "response": 404, "clientip": "c"}
    rows = [
        not_found_hit | {"referrer": referrer} for referrer in ("b", "a", None, None)
    ]
    rows += [
        {"request": page, "response": code}
        for page, code in (("/gone", 200), ("/fine", 200), ("", 404))
    ]
    actual = collect_tuples(traffic.broken_links(hits(spark, rows)))
    assert sorted(actual) == [("", 1, 0, None, None), ("/gone", 4, 1, "a", NOON)]


def test_traffic_anomalies_flags_spikes_and_outages(spark):
    counts = {(day, hour): 10 for day in range(5) for hour in (0, 1)} | {
        (1, 0): 40,
        (3, 1): 0,
    }
    rows = [
        {"ts": NOON + timedelta(days=day, hours=hour)}
        for (day, hour), n in counts.items()
        for _ in range(n)
    ]
    scored_df = traffic.traffic_anomalies(hits(spark, rows))
    assert scored_df.count() == 5 * 24
    assert sorted(collect_tuples(scored_df.filter("anomaly"), "hits", "score")) == [
        (0, -10.0),
        (40, 30.0),
    ]


def test_frequent_values_finds_heavy_hitters_in_high_cardinality_column(spark):
    case_sql = "CASE WHEN id % 100 = 0 THEN 'just enough' WHEN id % 3 = 1 THEN 'hot' WHEN id % 101 = 0 THEN 'too few'"
    events_df = spark.range(30_000, numPartitions=7).selectExpr(
        f"{case_sql} ELSE string(id) END AS request"
    )
    assert sorted(
        collect_tuples(estimates.frequent_values(events_df, "request", 0.01))
    ) == [("hot", 9900), ("just enough", 300)]
    assert (
        collect_tuples(estimates.frequent_values(events_df.limit(0), "request", 0.01))
        == []
    )


def test_estimated_visits_by_city(spark):
    def make_hit(city, client):
        return {"geoip": (None, None, city, None), "clientip": client}

    rows = [make_hit("Big", f"c{i % 5000}") for i in range(6000)]
    rows += [
        make_hit("big", "c1"),
        make_hit("", None),
        make_hit(None, "c1"),
        {"geoip": None},
    ]
    actual = sorted(
        collect_tuples(estimates.estimated_visits_by_city(hits(spark, rows)))
    )
    assert actual == [
        ("", 1, 0),
        ("Big", 6000, pytest.approx(5000, rel=0.03)),
        ("big", 1, 1),
    ]


def test_size_percentiles_are_within_rank_error_bound(spark):
    sizes = [2**33 + rank for rank in random.Random(1).sample(range(1, 10_001), 10_000)]
    rows = [{"bytes": size} for size in sizes] + [
        {"bytes": None},
        {"ts": None, "bytes": 1},
    ]
    percentiles_df = estimates.response_size_percentiles(
        hits(spark, [*rows, {"ts": after_noon(86_400), "bytes": 0}])
    )
    (_, first_day_hits, *quantiles), second_day_row = sorted(
        collect_tuples(percentiles_df)
    )
    assert (first_day_hits, second_day_row[1:]) == (10_000, (1, 0, 0, 0))
    assert [size - 2**33 for size in quantiles] == pytest.approx(
        [5000, 9500, 9900], abs=11
    )


def test_visitor_sketches_merge_across_loads(spark):
    def build_sketches(start, end, day):
        columns = (
            f"timestamp'2015-05-{day:02} 10:00:00Z' AS ts",
            "struct(string(id) AS ip) AS geoip",
        )
        return estimates.daily_visitor_sketches(
            spark.range(start, end).selectExpr(*columns)
        )

    sketches_df = (
        build_sketches(0, 60_000, 1)
        .union(build_sketches(40_000, 100_000, 1))
        .union(build_sketches(0, 150_000, 7))
        .union(build_sketches(0, 10, 8))
    )
    actual = [
        row[1:]
        for row in sorted(
            collect_tuples(
                estimates.visitors_over_ranges(
                    sketches_df.union(build_sketches(0, 10, 14))
                )
            )
        )
    ]
    expected = [
        (100_000,) * 3,
        (150_000,) * 3,
        (10, 150_000, 150_000),
        (10, 10, 150_000),
    ]
    assert all(
        estimate == pytest.approx(exact, rel=0.03)
        for estimate, exact in zip(actual, expected, strict=True)
    )


@pytest.mark.parametrize(
    "links",
    [
        [("a", "a", 3)],
        [("a", "b", 1), ("b", "a", 1), ("c", "a", 5), ("c", "d", 1), ("e", "e", 1)],
        [(f"leaf{i}", "hub", 1 + i % 3) for i in range(200)]
        + [("hub", "leaf0", 1), ("hub", "file", 2)],
    ],
)
def test_page_rank_matches_exact_solution(spark, links):
    actual = dict(
        collect_tuples(
            page_rank(spark.createDataFrame(links, LINK_SCHEMA)), "page", "score"
        )
    )
    assert actual == pytest.approx(exact_page_rank(links), rel=0.001)
    assert sum(actual.values()) == pytest.approx(1)


def test_page_rank_is_unchanged_when_hub_is_split_across_tasks(spark):
    links = [
        link
        for i in range(90)
        for link in (("hub", f"p{i}", 1 + i % 4), (f"p{i}", f"p{i // 2}", 1))
    ]
    links.append(("p0", "hub", 3))
    ranks_df = page_rank(spark.createDataFrame(links, LINK_SCHEMA), links_per_task=40)
    assert dict(collect_tuples(ranks_df, "page", "score")) == pytest.approx(
        exact_page_rank(links), rel=0.001
    )


def test_followed_links_includes_only_internal_referrers(spark):
    referrers = [
        "http://site.example/?q",
        "http://site.example/",
        "http://site.example.org/",
        None,
    ]
    events_df = hits(
        spark, [{"referrer": referrer, "request": "/a?b"} for referrer in referrers]
    )
    assert collect_tuples(followed_links(events_df, "http://site.example/")) == [
        ("/", "/a", 2)
    ]
    assert (
        collect_tuples(
            page_rank(followed_links(events_df, "http://elsewhere.example/"))
        )
        == []
    )


def generate_traffic(spark, has_crawler_agent):
    """Generate hits where every fourth client is a crawler; `has_crawler_agent` selects the clients labeled as such."""
    rng, rows = random.Random(5), []
    for step in range(6):
        for client in range(1, 241):
            is_crawler = client % 4 == 0
            request = rng.choice(
                ["/robots.txt", "/a", "/b"]
                if is_crawler
                else ["/a", "/a.png", "/b.css"]
            )
            referrer = (
                None
                if rng.random() < (0.9 if is_crawler else 0.3)
                else "http://site.example/"
            )
            agent = ("OS", "Spider" if has_crawler_agent(client) else "Phone")
            hit = {
                "clientip": f"c{client}",
                "ts": after_noon(step),
                "request": request,
                "referrer": referrer,
            }
            rows.append(hit | {"useragent": agent})
    return hits(spark, [*rows, {"clientip": "blank", "ts": None}])


def test_crawler_model_is_saved_and_evaluated_without_label_leakage(spark, tmp_path):
    labeled_df = generate_traffic(spark, lambda client: client % 4 == 0)
    scores = records(crawlers.train_and_score_crawlers(labeled_df, f"{tmp_path}/first"))
    scores_by_client = {row["clientip"]: row["score"] for row in scores}
    auc = area_under_roc(
        [(row["score"], row["is_crawler"]) for row in scores if row["held_out"]]
    )
    assert auc > 0.95
    assert crawlers.load_model_metrics(
        spark, f"{tmp_path}/first"
    ) == crawlers.ModelMetrics(20, 60, pytest.approx(auc))
    assert (
        dict(
            collect_tuples(
                crawlers.score_with_saved_model(labeled_df, f"{tmp_path}/first"),
                "clientip",
                "score",
            )
        )
        == scores_by_client
    )

    flipped_df = generate_traffic(
        spark, lambda client: (client % 4 == 0) != (client % 3 == 0)
    )
    retrained_scores = dict(
        collect_tuples(
            crawlers.train_and_score_crawlers(flipped_df, f"{tmp_path}/second"),
            "clientip",
            "score",
        )
    )
    assert retrained_scores == pytest.approx(scores_by_client, abs=1e-7)


def test_clients_get_default_score_when_training_set_is_empty(spark, tmp_path):
    scores_df = crawlers.train_and_score_crawlers(
        hits(spark, [{"hit_id": 3, "clientip": "a"}]), str(tmp_path)
    )
    assert collect_tuples(scores_df) == [("a", False, True, 0.5)]


def test_mine_templates_recovers_templates_and_matching_patterns(spark):
    rng = random.Random(2)

    def random_word():
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    generators = {
        "user <*> logged in from <*>": (
            300,
            lambda: f"user {random_word()}  logged in from 10.0.0.{rng.randrange(99)}",
        ),
        "user <*> logged out after <*>": (
            90,
            lambda: f"user {random_word()} logged out after {rng.randrange(99)}s",
        ),
        "disk (sda) is <*>% full [x|y]": (
            20,
            lambda: f"disk (sda) is {rng.randrange(99)}% full [x|y]",
        ),
        "ready": (5, lambda: " ready "),
    }
    messages = [
        generate() for count, generate in generators.values() for _ in range(count)
    ]
    templates = records(mine_templates(lines(spark, [*messages, None])))
    assert {row["template"]: row["lines"] for row in templates} == {
        template: count for template, (count, _) in generators.items()
    }

    raw_df = lines(spark, messages)
    matched_df = extract(
        raw_df, raw_df["message"], PatternSet([row["pattern"] for row in templates])
    )
    assert dict(collect_tuples(matched_df.groupBy("pattern_no").count())) == {
        i: row["lines"] for i, row in enumerate(templates, 1)
    }
    assert collect_tuples(matched_df, "slot1")[0] == (messages[0].split()[1],)


def test_mine_templates_ignores_coincidental_token_overlap(spark):
    messages = [f"{first} {second}" for first in "abc" for second in "xyz"]
    assert collect_tuples(
        mine_templates(lines(spark, [*messages, ""])), "template", "lines"
    ) == [("<*>", 10)]


def test_counter_rates_handle_resets_gaps_and_duplicate_polls(spark):
    polls = [(0, 100), (10, 1), (10, 150), (20, "160"), (20_010, 50), (20_020, 50)]
    rows = [
        {
            "polled_at": after_noon(seconds),
            "payload": json.dumps({"n": {"total": value}}),
        }
        for seconds, value in polls
    ]
    snapshots_df = snapshots(spark, rows)
    rates_df = metrics.counter_rates(
        extract_readings(
            snapshots_df.union(snapshots_df), "search.node_stats", "n.total"
        )
    )
    expected = [(10, False, 50, 5), (20_000, True, 50, 0.0025), (10, False, 0, 0)]
    assert [row[2:] for row in sorted(collect_tuples(rates_df))] == expected


def test_as_of_join_matches_each_problem_to_latest_reading(spark):
    rng = random.Random(4)
    polls = [(rng.choice("ab"), 600 * rng.randrange(200)) for _ in range(60)]
    problems = [(rng.choice("abc"), 300 * rng.randrange(-5, 450)) for _ in range(200)]
    snapshot_rows = [
        {"host": host, "polled_at": after_noon(seconds), "payload": f'{{"v": {n}}}'}
        for n, (host, seconds) in enumerate(polls)
    ]
    log_rows = [
        {"host": host, "ts": after_noon(seconds), "log_level": "Warn"}
        for host, seconds in problems
    ]
    readings_df = extract_readings(
        snapshots(spark, snapshot_rows), "search.node_stats", "v"
    )
    joined_df = metrics.join_problems_to_readings(
        log_records(spark, [*log_rows, {"log_level": "INFO"}]), readings_df
    )
    expected = []
    for record_id, (host, ts) in enumerate(problems, start=1):
        prior_readings = [
            (polled_at, n)
            for n, (polled_host, polled_at) in enumerate(polls)
            if polled_host == host and polled_at <= ts
        ]
        expected.append((record_id, max(prior_readings)[1] if prior_readings else None))
    assert sorted(collect_tuples(joined_df, "record_id", "value")) == expected


def test_dropped_line_is_reported_as_missing_bytes(spark):
    rows = [
        ("h", 1, 0, "\N{EURO SIGN}"),
        ("h", 1, 0, "\N{EURO SIGN}"),
        ("h", 1, 4, None),
        ("h", 1, 15, "after a gap"),
    ]
    envelopes_df = spark.createDataFrame(
        rows, "host string, file_id bigint, log_offset bigint, message string"
    )
    assert collect_tuples(operations.delivery_completeness(envelopes_df)) == [
        ("h", 1, 3, 1, 10)
    ]


def test_source_is_flagged_silent_after_timeout(spark):
    rows = [
        ("new", after_noon(100)),
        ("new", NOON),
        ("edge", after_noon(89.1)),
        ("old", after_noon(89)),
    ]
    activity_df = spark.createDataFrame(rows, "host string, seen_at timestamp")
    actual = collect_tuples(
        silent_sources(activity_df, timeout_seconds=10),
        "host",
        "idle_seconds",
        "silent",
    )
    assert sorted(actual) == [("edge", 10, False), ("new", 0, False), ("old", 11, True)]
    assert (
        silent_sources(activity_df, 10, as_of=after_noon(500)).filter("silent").count()
        == 3
    )
