import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import lit

from loglathe.functions import time
from loglathe.functions.geo import geohash, ipv4_number
from loglathe.functions.sql import string_literal
from loglathe.functions.tags import has_tag, with_tags
from loglathe.functions.text import (
    ascii_lower,
    pad_right,
    phrase_count,
    upper_case,
    without_carriage_return,
)
from tests.brute_force import geohash_by_bisection
from tests.support import collect_tuples, parse_utc


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_tuples(df.select(column_fn(df["value"])))]


def check(spark, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, apply_to_values(spark, column_fn, expected, data_type)))
        == expected
    )


def test_parses_iso8601_timestamps(spark):
    expected = {
        "2015-05-01T10:00:01": parse_utc("2015-05-01T10:00:01"),
        "2015-05-01T10:00:01,042Z": parse_utc("2015-05-01T10:00:01.042"),
        "2015-05-01T10:00:01.5+02:00": parse_utc("2015-05-01T08:00:01.500"),
        "2015-05-01T10:00:01.123456789-0500": parse_utc("2015-05-01T15:00:01.123456"),
        "2015-03-08T02:30:00": parse_utc("2015-03-08T02:30:00"),
        **dict.fromkeys(
            [
                "2015-04-31T10:00:01Z",
                "2015-05-01T24:00:00Z",
                "2015-05-01T10:00:60Z",
                "2015-05-01",
                None,
            ]
        ),
        **dict.fromkeys(
            [
                " 2015-05-01T10:00:01",
                "2015-05-01T10:00:01\n",
                "2015-05-01 10:00:01",
                "now",
                "",
            ]
        ),
    }
    check(spark, time.iso8601().parse, expected)


def test_parses_iso8601_with_default_timezone_and_fraction_limit(spark):
    expected = {
        "2015-01-01T10:00:00": parse_utc("2015-01-01T09:00:00"),
        "2015-07-01T10:00:00.123": parse_utc("2015-07-01T08:00:00.123"),
        "2015-07-01T10:00:00Z": parse_utc("2015-07-01T10:00:00"),
        "2015-07-01T10:00:00.1234": None,
    }
    check(spark, time.iso8601("Europe/Berlin", max_fraction_digits=3).parse, expected)


def test_parses_http_unix_and_local_timestamps(spark):
    invalid = [
        "31/Apr/2015:10:00:01 +0000",
        "01/MAY/2015:10:00:01 +0000",
        "1/May/2015:10:00:01 +0000",
    ]
    valid = {"01/May/2015:23:00:01 -0800": parse_utc("2015-05-02T07:00:01")}
    check(spark, time.http_time().parse, valid | dict.fromkeys(invalid))
    check(
        spark,
        time.unix_millis().parse,
        {"1500": parse_utc("1970-01-01T00:00:01.5"), "-1": None, "1" * 14: None},
    )
    berlin_format = time.local_time("dd.MM.yyyy HH:mm", "Europe/Berlin")
    check(
        spark,
        berlin_format.parse,
        {
            "01.07.2015 10:00": parse_utc("2015-07-01T08:00:00"),
            "32.07.2015 10:00": None,
        },
    )


def test_dates_buckets_and_formatting_use_utc(spark):
    dst_gap = parse_utc("2015-03-08T02:30:00.042999")
    before_epoch = parse_utc("1969-12-31T23:59:59.999")
    check(
        spark,
        time.utc_date,
        {dst_gap: date(2015, 3, 8), before_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    bucket_starts = {
        dst_gap: parse_utc("2015-03-08T02:00"),
        before_epoch: parse_utc("1969-12-31T22:00"),
        None: None,
    }
    check(
        spark,
        lambda ts: time.bucket_start(ts, 2 * time.HOUR),
        bucket_starts,
        "timestamp",
    )
    iso_strings = {
        dst_gap: "2015-03-08T02:30:00.042Z",
        before_epoch: "1969-12-31T23:59:59.999Z",
    }
    check(spark, time.iso_text, iso_strings, "timestamp")


def test_converts_ipv4_addresses_to_integers(spark):
    invalid = [
        "1.2.3",
        "1.2.3.4.5",
        "01.2.3.4",
        "1.2.3.256",
        "1.2.3.4\n",
        "::1",
        "\N{FULLWIDTH DIGIT ONE}.2.3.4",
        None,
    ]
    valid = {"0.0.0.0": 0, "1.2.3.4": 16909060, "255.255.255.255": 2**32 - 1}
    check(spark, ipv4_number, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize("precision", [1, 2, 5, 6, 11, 12])
def test_geohash_matches_bisection_reference(spark, precision):
    rng = random.Random(precision)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    boundary_points = [
        (45.0 * row, 45.0 * column) for row in range(-2, 3) for column in range(-4, 5)
    ]
    points += [
        *boundary_points,
        (-1e-300, -1e-300),
        (math.nextafter(45.0, 0), math.nextafter(-135.0, -180)),
    ]
    df = spark.createDataFrame(points, "lat double, lon double")
    actual = collect_tuples(df.select(geohash(df["lat"], df["lon"], precision)))
    assert actual == [
        (geohash_by_bisection(lat, lon, precision),) for lat, lon in points
    ]


def test_geohash_is_null_for_invalid_coordinates(spark):
    points = [
        (None, 0.0),
        (0.0, None),
        (math.nan, 0.0),
        (0.0, math.inf),
        (90.1, 0.0),
        (0.0, -180.1),
        (1e300, 0.0),
    ]
    df = spark.createDataFrame(
        [*points, (57.64911, 10.40744)], "lat double, lon double"
    )
    assert collect_tuples(df.select(geohash(df["lat"], df["lon"], 11))) == [
        (None,)
    ] * len(points) + [("u4pruydqqvj",)]


def test_phrase_count_matches_consecutive_whole_words(spark):
    expected = {
        "Connection-LOST": 1,
        "connection lost, CONNECTION _\n lost": 2,
        "reconnection lost": 0,
        "connection lost2": 0,
        "\N{LATIN SMALL LETTER E WITH ACUTE}connection lost": 0,
        "\N{MATHEMATICAL BOLD CAPITAL A}connection lost": 0,
        "connection lo\N{LATIN SMALL LETTER LONG S}t": 0,
        "connection was lost": 0,
        None: None,
    }
    check(spark, lambda text: phrase_count(text, "connection lost"), expected)
    check(spark, lambda text: phrase_count(text, "a, a"), {"a a a": 2})
    with pytest.raises(ValueError):
        phrase_count("message", " - ")


def test_text_helpers(spark):
    check(
        spark,
        without_carriage_return,
        {"a\r": "a", "a\r\r": "a\r", "\r": "", "a\rb": "a\rb", None: None},
    )
    emoji = "\N{GRINNING FACE}"
    check(
        spark,
        lambda text: pad_right(text, 3),
        {"": "   ", emoji: f"{emoji}  ", "long": "long"},
    )
    check(
        spark,
        upper_case,
        {"Warn": "WARN", "\N{LATIN SMALL LETTER SHARP S}e": "SSE", None: None},
    )
    check(spark, ascii_lower, {"WARN": "warn", "\N{KELVIN SIGN}": "\N{KELVIN SIGN}"})


def test_tags(spark):
    tags = [None, [], ["b", None, "b", "Z"]]
    merged_tags = apply_to_values(
        spark, lambda col: with_tags(col, lit("a"), lit(None)), tags, "array<string>"
    )
    assert merged_tags == [("a",), ("a",), ("Z", "a", "b")]
    assert apply_to_values(
        spark, lambda col: has_tag("z", col), tags, "array<string>"
    ) == [False, False, False]


def test_string_literal_preserves_special_characters(spark):
    texts = [
        "it's",
        "\\d+\\",
        "${spark.app.name}",
        "\\u0041 \\% \\_ \n \t",
        "''",
        "-- /*",
    ]
    assert collect_tuples(spark.range(1), *map(string_literal, texts)) == [tuple(texts)]
