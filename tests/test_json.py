import json
import random

import pytest
from pyspark.sql.functions import col

from loglathe.functions.json_leaves import (
    leaf_values,
    variant_leaves,
    with_leaf_numbers,
    with_leaf_types,
)
from loglathe.operators.json_fields import LINES, NUMBER, STRING, TEXT, decode_json
from loglathe.reports.schemaless import field_census, merged_fields
from tests.rows import lines
from tests.support import collect_multiset, collect_tuples


def decode_texts(spark, texts, fields, **options):
    df = lines(spark, texts)
    return [
        value
        for (value,) in collect_tuples(
            decode_json(df, df["message"], "doc", fields, **options), "doc"
        )
    ]


def is_json_object(text):
    try:
        return isinstance(
            json.loads(text, parse_constant=lambda name: json.loads("")), dict
        )
    except ValueError:
        return False


def test_accepts_only_a_single_complete_json_object(spark):
    # Deliberately corrupted synthetic lines: every truncation of a valid line, plus random single-character edits.
    valid = '{"a": {"b": "x\\"y", "c": [1, {"d": null}]}, "e": -1.5e3, "f": true, "g": {"h": "i"}}'
    rng = random.Random(7)
    texts = [valid[:length] for length in range(len(valid) + 1)]
    for _ in range(3000):
        position = rng.randrange(len(valid))
        texts.append(
            valid[:position]
            + rng.choice(["", *'{}[]",:\\x1 \t'])
            + valid[position + rng.randrange(2) :]
        )
    texts += [
        f" {valid}\r",
        f"{valid} x",
        f"{valid},{valid}",
        f"{valid}]",
        f"[{valid}]",
        "{'a': 1}",
        '{"e": NaN}',
    ]
    texts += [
        "{}",
        "null",
        "42",
        '"text"',
        '{"a": 5}',
        '{"a": [1]}',
        '{"a": ""}',
        '{"e": 01}',
    ]
    expected = {text: is_json_object(text) for text in texts}
    fields = {"a.b": TEXT, "e": NUMBER, "g.h": STRING}
    for options in ({}, {"verbatim_numbers": True}):
        assert (
            dict(
                zip(
                    texts,
                    (
                        doc is not None
                        for doc in decode_texts(spark, texts, fields, **options)
                    ),
                )
            )
            == expected
        )
    assert (
        dict(
            collect_tuples(
                with_leaf_types(lines(spark, texts), "message", "a"),
                "message",
                "a IS NOT NULL",
            )
        )
        == expected
    )


def test_resolves_dotted_nested_and_duplicate_keys(spark):
    expected = {
        '{"a": {"b": {"c": "nested"}}}': "nested",
        '{"a": {"b.c": "mixed"}}': "mixed",
        '{"a.b.c": "dotted", "a": {"b": {"c": "nested"}}}': "dotted",
        '{"a": {"b": {"c": "nested"}}, "a.b.c": null}': "nested",
        '{"a.b.c": "first", "a.b.c": "last"}': "last",
        '{"a": 5, "a.b": {"c": true}}': "true",
        '{"A.B.C": "other case"}': None,
    }
    assert decode_texts(spark, expected, {"a.b.c": TEXT}) == [
        (value,) for value in expected.values()
    ]
    assert decode_texts(
        spark, ['{"a.b": 1}', '{"a": {"b": 2}}'], {"a.b": TEXT}, dotted_keys=False
    ) == [(None,), ("2",)]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (NUMBER, [1.5, None, None, None, None, None, None]),
        (STRING, [None, "7", None, None, None, '["a"]', None]),
        (LINES, ["1.5", "7", "true", "a\n2", "", '["a"]', None]),
    ],
)
def test_field_kinds_distinguish_json_types(spark, kind, expected):
    values = [1.5, "7", True, ["a", None, 2], [], '["a"]', None]
    assert decode_texts(
        spark, [json.dumps({"v": value}) for value in values], {"v": kind}
    ) == [(value,) for value in expected]


def test_verbatim_numbers_preserve_original_formatting(spark):
    numbers = ["1.50", "1e3", "-0", "1430474401.042"]
    texts = [f'{{"note": "1, 2]", "v": {number} }}' for number in numbers]
    actual = decode_texts(
        spark, texts, {"v": TEXT, "note": TEXT}, verbatim_numbers=True
    )
    assert actual == [(number, "1, 2]") for number in numbers]


def test_rejects_path_used_as_both_value_and_object(spark):
    with pytest.raises(ValueError):
        decode_json(lines(spark, []), col("message"), "doc", {"a": TEXT, "a.b": TEXT})


def test_extracts_leaves_at_any_depth(spark):
    nested = '{"k":' * 200 + "1" + "}" * 200
    text = r"""{"a.b": 1.50, "a": {"b": 2, "c": "{\"x\": 1}", "e": {}}, "n": 1, "n": null,
                "l": ["x", [1, true], {"y": 1e2}]}"""
    df = lines(spark, [text, nested, '{"half": "\\ud800"}', None])
    values, numbers = zip(
        *collect_tuples(
            with_leaf_numbers(df, "message", "b").select(
                leaf_values("message").alias("a"), "b"
            )
        )
    )
    assert dict(values[0]) == {
        "a.b": "1.50",
        "a.c": '{"x": 1}',
        "l": 'x\n1\ntrue\n{"y":1e2}',
    }
    assert dict(numbers[0]) == {"a.b": 2.0}
    assert numbers[1] == ((".".join("k" * 200), 1.0),)
    assert values[2:] == ((("half", "?"),), None)


def test_payload_fields_override_collector_metadata(spark):
    merged_df = merged_fields(
        lines(
            spark,
            ['{"host": {"name": "own", "zone": "z"}, "x": []}', "cut {"],
            dataset=None,
        )
    )
    assert set(collect_tuples(merged_df, "line_no", "field", "value")) == {
        *((1, "host.name", "own"), (1, "host.zone", "z"), (1, "x", "")),
        *(
            (2, "host.name", "h"),
            (2, "message", "cut {"),
            (2, "error.message", "Error while parsing JSON"),
        ),
    }


def test_field_census_counts_lines_and_flags_type_conflicts(spark):
    texts = [
        '{"a.b": 1, "a": {"b": 2}, "c": null}',
        '{"a": {"b": "x"}, "c": []}',
        "[1]",
    ]
    assert set(collect_multiset(field_census(lines(spark, texts, dataset=None)))) == {
        ("(none)", "a.b", "number", 1, True),
        ("(none)", "a.b", "string", 1, True),
        ("(none)", "c", "null", 1, False),
        ("(none)", "c", "array", 1, False),
    }


@pytest.mark.parametrize("depth", [1200, 30_000])
def test_handles_deeply_nested_objects(spark, depth):
    nested = (
        '{"k":' * depth + '{"n": [0], "l": [[1], {"a": "]"}], "n": 1}' + "}" * depth
    )
    df = with_leaf_numbers(
        lines(spark, [nested, nested[:-1], nested + "}", nested.replace("[1]", "[1}")]),
        "message",
        "numbers",
    )
    prefix = "k." * depth
    valid_row = (
        ((f"{prefix}l", '1\n{"a":"]"}'), (f"{prefix}n", "1")),
        ((f"{prefix}n", 1.0),),
    )
    assert collect_tuples(
        df.select(leaf_values("message").alias("values"), "numbers")
    ) == [valid_row, *[(None, None)] * 3]


def test_only_unsupported_payloads_fall_back_to_python(spark):
    supported = ['{"a": {"b": {"c": 1.5, "d": "{}"}}, "e": [1], "f": null}', "{}"]
    unsupported = [
        '{"a": 1, "a": 2}',
        '{"a.b": 1, "a": {"b": 2}}',
        '{"a": 1} x',
        '{"a": 1}]',
        "[1]",
        None,
    ]
    parsed_natively = collect_tuples(
        lines(spark, supported + unsupported).select(
            variant_leaves(col("message")).isNotNull()
        )
    )
    assert parsed_natively == [(True,)] * len(supported) + [(False,)] * len(unsupported)


def test_scalar_overrides_earlier_object_with_same_key(spark):
    texts = [
        '{"a": {"b": {"c": 1}}, "a": "x"}',
        '{"a": {"b": {"c": 1}, "b": 2}}',
        '{"a": "x", "a": {"b": {"c": 1}}}',
    ]
    assert decode_texts(spark, texts, {"a.b.c": TEXT}) == [(None,), (None,), ("1",)]


def test_lines_fields_preserve_nested_duplicate_keys(spark):
    expected = {
        '{"e": {"trace": ["top", {"k":1,"k":2}]}, "m": "after"}': (
            'top\n{"k":1,"k":2}',
            "after",
        ),
        '{"e.trace": {"k":1,"k":2}, "e": {"trace": "nested"}}': ('{"k":1,"k":2}', None),
        '{"e.trace": "first", "e.trace": [{"k":1,"k":2}, "last"]}': (
            '{"k":1,"k":2}\nlast',
            None,
        ),
        '{"e.trace": "[main] only text", "e": 5}': ("[main] only text", None),
    }
    assert decode_texts(spark, expected, {"e.trace": LINES, "m": TEXT}) == list(
        expected.values()
    )
