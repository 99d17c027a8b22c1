import pytest

from loglathe.operators.patterns import PatternError, PatternSet, extract
from tests.rows import lines
from tests.support import collect_tuples


def extract_fields(spark, patterns, messages):
    df = lines(spark, messages)
    return collect_tuples(
        extract(df, df["message"], patterns), "pattern_no", *patterns.field_types
    )


def test_pattern_order_takes_precedence_over_match_position(spark):
    patterns = PatternSet(
        ["b=%{INT:number:int}", "a=%{WORD:word} %{NUMBER:share:float}"]
    )
    messages = ["a=x 1.5 b=-2 b=3", "a=x 1.5", "b=99999999999", "neither", "", None]
    no_match = (None, None, None, None)
    matches = [(1, -2, None, None), (2, None, "x", 1.5), (1, None, None, None)]
    assert extract_fields(spark, patterns, messages) == matches + [no_match] * 3


def test_subpatterns_support_nesting_and_capture_groups(spark):
    patterns = PatternSet(
        ["(at|from) %{PEER:peer}"], {"PEER": "%{IPV4:ip}(:%{DIGITS:port:long})?"}
    )
    actual = extract_fields(spark, patterns, ["from 10.0.0.1:22", "at 10.0.0.2"])
    assert actual == [
        (1, "10.0.0.1:22", "10.0.0.1", 22),
        (1, "10.0.0.2", "10.0.0.2", None),
    ]


def test_field_can_be_captured_in_multiple_branches(spark):
    patterns = PatternSet([r"\[%{WORD:name}\]|<%{WORD:name}>"])
    assert extract_fields(spark, patterns, ["[a]", "<b>"]) == [(1, "a"), (1, "b")]


def test_empty_captures_are_null_unless_in_keep_empty(spark):
    patterns = PatternSet(
        [r"\A%{IN_BRACKETS:lost}\]?%{REST:kept}"], keep_empty=["kept"]
    )
    assert extract_fields(spark, patterns, ["]", ""]) == [(1, None, ""), (1, None, "")]


def test_adversarial_input_does_not_corrupt_captures(spark):
    # Synthetic adversarial input: the internal delimiter, regex replacement syntax and a very long value.
    values = ["a\x1fb", "\x1f1\x1f", "$1\\", "|", "x\n" * 100_000]
    patterns = PatternSet([r"\A<%{REST:value}> %{DIGITS:number:int}"])
    actual = extract_fields(
        spark, patterns, [*(f"<{value}> 7" for value in values), "\x1f1\x1fa\x1f2"]
    )
    assert actual == [*((1, value, 7) for value in values), (None, None, None)]


def test_many_captures_split_correctly_regardless_of_input_hash(spark):
    patterns = PatternSet([" ".join(f"%{{TOKEN:field{i}}}" for i in range(12))])
    rows = [[f"{row_index}\x1f{i}" for i in range(12)] for row_index in range(100)]
    assert extract_fields(spark, patterns, map(" ".join, rows)) == [
        (1, *row) for row in rows
    ]


@pytest.mark.parametrize(
    ("patterns", "parts"),
    [
        ([], {}),
        ("%{WORD}", {}),
        (["%{NOWHERE:a}"], {}),
        (["%{A}"], {"A": "%{B}", "B": "%{A}"}),
        (["%{WORD:a:date}"], {}),
        (["%{INT:a:int}", "%{WORD:a}"], {}),
        (["fine", "(%{WORD:a}"], {}),
    ],
)
def test_invalid_patterns_are_rejected_without_data(spark, patterns, parts):
    with pytest.raises(PatternError):
        PatternSet(patterns, parts).check(spark)
