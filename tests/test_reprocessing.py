"""Tests for replays, backfills and schemaless events. All log lines, valid or malformed, are synthetic."""

import json
import random
import time

import pytest
from pyspark.sql.functions import avg, col, lit, try_variant_get

from loglathe.functions.json_leaves import variant_leaf_json
from loglathe.ingest.schemaless import (
    convert_events_to_variant,
    event_json,
    parse_events,
)
from loglathe.operators.open_events import (
    copy,
    decode,
    expand_dots,
    remove,
    run_open_steps,
)
from loglathe.sinks.compaction import compact
from loglathe.sinks.event_table import EventTable
from loglathe.sources.tables import read_table
from tests.rows import lines
from tests.support import data_folder, collect_tuples, parse_utc

TIME = "2015-05-01T10:00:00Z"


def test_parse_events_preserves_unknown_fields_with_last_write_wins(spark):
    host = {"host": {"name": "h"}}
    cases = {
        '{"a.b": 1, "a": {"b": 2, "c": [1, {"x": null}], "e": {}}, "n": null}': {
            "a": {"b": 1, "c": [1, {"x": None}]}
        }
        | host,
        '{"a.b": true, "a": 2, "host": "flat", "q\\"\\u0001": "é"}': {
            "a": {"b": True},
            "host": "flat",
            'q"\x01': "é",
        },
        '{"log": "x", "level": {"n": 3}, "node.name": "", "node": {"id": 7}}': {
            "log": {"level": {"n": 3}},
            "search": {"node": {"id": 7}},
            **host,
        },
        '{"error.stack_trace": ["a", 2], "": {"": 0}}': {
            "error": {"stack_trace": "a\n2"},
            "": {"": 0},
        }
        | host,
        'cut "{': {
            "message": 'cut "{',
            "error": {"message": "Error while parsing JSON"},
        }
        | host,
    }
    actual = collect_tuples(
        parse_events(lines(spark, cases, dataset=None)), "original", "event", "fields"
    )
    assert {original: json.loads(event) for original, event, _ in actual} == cases
    assert actual[1][2] == ("a.b", "host", 'q"\x01')


def test_open_steps_run_in_order(spark):
    steps = [decode("message"), copy("a", "b"), remove("a"), copy("a", "c")]
    result_df = run_open_steps(
        lines(spark, ['{"a": 1, "x.y": 2}', "{}"]),
        {"absent": lit(None).cast("string")},
        steps,
    )
    assert collect_tuples(result_df, "event") == [('{"b":1,"x.y":2}',), ("{}",)]


def test_conflicting_dotted_keys_resolve_like_sequential_writes(spark):
    def expand_sequentially(fields):
        event = {}
        for key, value in sorted(fields.items(), key=lambda item: "." in item[0]):
            *parents, leaf = key.split(".")
            node = event
            for name in parents:
                node[name] = node[name] if isinstance(node.get(name), dict) else {}
                node = node[name]
            node[leaf] = value
        return event

    rng = random.Random(1)
    keys = [
        ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4))) for _ in range(99)
    ]
    cases = [
        {key: i for i, key in enumerate(rng.sample(keys, size % 12))}
        for size in range(300)
    ]
    result_df = run_open_steps(
        lines(spark, map(json.dumps, cases)), {}, [decode("message"), expand_dots()]
    )
    assert [json.loads(event) for event, in collect_tuples(result_df, "event")] == list(
        map(expand_sequentially, cases)
    )


def test_many_conflicting_keys_do_not_cause_quadratic_runtime(spark):
    fields = {f"k{i}": i for i in range(20_000)} | {f"k{i}.v": 0 for i in range(20_000)}
    start_time = time.monotonic()
    ((event,),) = collect_tuples(
        parse_events(lines(spark, [json.dumps(fields)], dataset=None, host=None)),
        "event",
    )
    assert json.loads(event) == {f"k{i}": {"v": 0} for i in range(20_000)}
    assert time.monotonic() - start_time < 90


def test_typical_lines_parse_in_jvm_and_variants_preserve_precision(spark, tmp_path):
    source_df = read_table(spark, data_folder("sf0.01"), "server_json_lines").filter(
        "dataset = 'search.server'"
    )
    assert (
        source_df.agg(
            avg(variant_leaf_json(col("message")).isNotNull().cast("int"))
        ).first()[0]
        > 0.9
    )
    table = EventTable(spark, str(tmp_path))
    large_int = 10**50 + 1
    for load_id, text in enumerate(
        ['{"n": 1.5}', '{"n": {"m": "x"}}', f'{{"n": {large_int}}}']
    ):
        table.append(
            convert_events_to_variant(
                parse_events(lines(spark, [text]), [decode("original")])
            ),
            str(load_id),
        )
    stored_df = (
        table.read()
        .orderBy("load")
        .select(event_json(), try_variant_get("event", "$.n.m", "string"))
    )
    assert [(json.loads(text)["n"], m) for text, m in collect_tuples(stored_df)] == [
        (1.5, None),
        ({"m": "x"}, "x"),
        (large_int, None),
    ]
