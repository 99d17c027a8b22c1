"""URL filter tests. All URLs are synthetic."""

import random

from loglathe.llm import queries
from loglathe.llm.url_filter import apply_url_rules
from loglathe.queries.definitions import load_sql_definition
from tests.llm.corpus import with_clashing_columns
from tests.support import (
    assert_same_table,
    collect_multiset,
    data_folder,
    run_sql,
    collect_tuples,
)

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    sql = load_sql_definition("url_verdicts", queries.SQL_FOLDER)
    assert_same_table(
        queries.url_verdicts(spark, data_dir).toArrow(), run_sql(sql, data_dir)
    )


def test_url_filter_matches_brute_force_reference(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "b", "é"], k=rng.randint(1, 3)))
        return host, "/"[: rng.randrange(9)] and "/" + "".join(
            rng.choices("xy/", k=rng.randrange(4))
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = [generate_host_and_path() for _ in range(1500)]
    expected = {}
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), rule[2], len(rule[0])),
            default=None,
        )
        expected[page_id] = (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "allow")
        )
    pages_df = spark.createDataFrame(
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ],
        PAGES,
    )
    result_df = apply_url_rules(pages_df, spark.createDataFrame(rules, RULES))
    assert (
        dict(collect_tuples(result_df, "page_id", "struct(rule, verdict)")) == expected
    )


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("Example.ORG", None, "block"),
        ("example.org", "", "allow"),
        (None, "/", "block"),
        ("net", "/", None),
    ]
    urls = [
        None,
        "example.org/a",
        "HTTP://WWW.Example.org?q=/x",
        "http://notexample.org/A#b://c",
        "x://a.net/" + "p" * 99_999,
    ]
    pages_df = spark.createDataFrame([(None, url) for url in urls * 2], PAGES)
    result_df = apply_url_rules(
        with_clashing_columns(pages_df), spark.createDataFrame(rules * 2, RULES)
    )
    assert collect_multiset(
        result_df, "host", "left(path, 2)", "rule", "verdict", "key"
    ) == {
        ("", "", None, "block", "mine"): 4,
        ("www.example.org", "", "example.org", "block", "mine"): 2,
        ("notexample.org", "/A", None, "allow", "mine"): 2,
        ("a.net", "/p", None, "allow", "mine"): 2,
    }


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    pages_df = spark.range(8000, numPartitions=1).selectExpr(
        "bigint(NULL) AS page_id", "'http://hot.example/' AS url"
    )
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame([("example", "/", "block")], RULES)
    )
    partition_counts = collect_multiset(result_df, "spark_partition_id()", "verdict")
    assert max(partition_counts.values()) < 2000 and {
        verdict for _, verdict in partition_counts
    } == {"block"}


def test_empty_tables(spark):
    empty_rules_df = spark.createDataFrame([], RULES)
    pages_df = spark.createDataFrame([(1, "http://a/")], PAGES)
    assert collect_tuples(
        apply_url_rules(pages_df, empty_rules_df, default="block"), "verdict"
    ) == [("block",)]
    assert (
        apply_url_rules(
            pages_df.limit(0), spark.createDataFrame([("a", "/", "block")], RULES)
        ).count()
        == 0
    )
