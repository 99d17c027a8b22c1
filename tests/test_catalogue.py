"""Tests for matching against large regex rule catalogues. All rules and log lines are synthetic."""

import random
import re

import pytest

from loglathe.functions.regex_literals import literals_by_branch
from loglathe.ingest.review import MessageReview
from loglathe.operators.catalogue import RuleCatalogue, rules_from_messages
from loglathe.plans.joins import BROADCAST_LIMIT_SETTING
from loglathe.session import configured
from tests.rows import lines, log_records
from tests.support import collect_multiset, get_executed_plan, collect_tuples

RULE_SCHEMA = "rule_id long, pattern string"


@pytest.mark.parametrize(
    "pattern, literals",
    [
        (r"Disk \d+% full\.", [["disk ", "% full."]]),
        ("colou?r|(?i)GR[ae]Y{2,}", [["colo", "r"], ["gr"]]),
        (r"(never|seen)? kept (?!not)\\+", [[" kept "]]),
        ("a|", [["a"], []]),
        ("[^]a]", [[]]),
        (r"\x41bc", [[]]),
        ("(?x) a b", [[]]),
    ],
)
def test_required_literals(pattern, literals):
    assert literals_by_branch(pattern) == literals


def test_large_catalogue_matches_brute_force_reference(spark):
    rng = random.Random(1)
    words = [
        "lost",
        "Lost",
        "disk ",
        "connection to ",
        "é",
        "É",
        "😀",
        "a",
        " ",
        "7",
        "[x]",
        ".",
    ]
    regex_syntax = [
        r"\d+",
        "?",
        "*",
        "|",
        "(?i)",
        "(lost|a)",
        "[a-d]",
        "[^]a]",
        ".",
        r"\b",
        "^",
        "$",
        "{2}",
        "(",
        r"\Q.\E",
    ]
    fragments = [*map(re.escape, words)] * 3 + regex_syntax
    patterns = [
        "".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(5000)
    ] + ["", None, "(?iu)é"]
    rules_df = spark.createDataFrame(enumerate(patterns), RULE_SCHEMA)
    lines_df = lines(
        spark, ["".join(rng.choices(words, k=size % 25)) for size in range(60)] + [None]
    )
    catalogue = RuleCatalogue(rules_df)
    matches_df = catalogue.matches(lines_df, "message", ["line_no"])
    invalid_rule_ids = {
        rule_id for rule_id, in collect_tuples(catalogue.invalid_rules, "rule_id")
    }
    valid_rules_df = spark.createDataFrame(
        [rule for rule in enumerate(patterns) if rule[0] not in invalid_rule_ids],
        RULE_SCHEMA,
    )
    expected = collect_multiset(
        lines_df.join(valid_rules_df).filter("message RLIKE pattern"),
        "line_no",
        "rule_id",
    )
    assert (
        collect_multiset(matches_df, "line_no", "rule_id") == expected
        and len(expected) > 5000
        and 100 < len(invalid_rule_ids) < 1000
    )
    assert not any(
        node in get_executed_plan(matches_df)
        for node in ("Cartesian", "NestedLoop", "Python")
    )


def test_unmatched_lines_are_saved_for_review(spark, tmp_path):
    known_messages = [
        "took 15ms (node-7)\ntrace",
        "took 9s (node-x1)",
        "404 500",
        None,
        "3 retries left",
    ]
    rules_df = rules_from_messages(
        log_records(spark, [{"message": text} for text in known_messages])
    )
    rules_df = rules_df.unionByName(
        spark.createDataFrame([(9, "(unclosed")], RULE_SCHEMA)
    )
    messages = [
        "mistook long (node-b), no retries leftover",
        "took 15ms  (node-7)",
        "404 500",
        "",
    ]
    review = MessageReview(spark, str(tmp_path))
    review.scan(lines(spark, messages), rules_df, "1")
    assert collect_tuples(review.known.read(), "line_no", "matches", "rule_id") == [
        (1, 2, 1)
    ]
    assert collect_multiset(review.unexplained.read(), "message") == {
        (text,): 1 for text in messages[1:]
    }
    assert collect_tuples(review.invalid_rules.read(), "rule_id") == [(9,)]


@pytest.mark.parametrize("limit, broadcasts", [("1000000", 1), ("0", 0)])
def test_broadcasts_only_the_index_when_within_limit(
    spark, tmp_path, monkeypatch, limit, broadcasts
):
    """Patterns and messages are read from compressed Parquet files, so Spark underestimates their size."""
    messages = [f"{'long ' * 400}{name}" for name in ("disk", "heap", "queue")]
    spark.createDataFrame(enumerate(messages, start=1), RULE_SCHEMA).write.parquet(
        f"{tmp_path}/rules"
    )
    lines(spark, messages).write.parquet(f"{tmp_path}/lines")
    rules_df, lines_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("rules", "lines")
    )
    plans = []
    original_checkpoint = type(rules_df).checkpoint
    monkeypatch.setattr(
        type(rules_df),
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )
    with configured(spark, {BROADCAST_LIMIT_SETTING: limit}):
        matches_df = RuleCatalogue(rules_df).matches(lines_df, "message", ["line_no"])
    assert (
        "".join([*plans, get_executed_plan(matches_df)]).count("BroadcastExchange")
        == broadcasts
    )
    assert collect_multiset(matches_df, "line_no", "rule_id") == {
        (1, 1): 1,
        (2, 2): 1,
        (3, 3): 1,
    }
