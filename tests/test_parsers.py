"""All log lines in this file, including the malformed ones, are synthetic."""

import json
import random

import pytest
from loglathe.parsers.access import COMMON, EXTENDED, parse_access
from tests.rows import access_line, lines
from tests.support import records, collect_tuples, parse_utc


def test_parse_access_preserves_raw_field_values(spark):
    line = (
        r'::1 id bob [12/May/2015:10:00:01 +0200] "GET /a%20\"b HTTP/2" 304 - "" "say \"hi\" \\"'
        + "\r"
    )
    (hit,) = records(parse_access(lines(spark, [line]).select("message")))
    assert hit == {
        "original": line,
        "clientip": "::1",
        "ident": "id",
        "auth": "bob",
        "ts": parse_utc("2015-05-12T08:00:01"),
        "verb": "GET",
        "request": r"/a%20\"b",
        "httpversion": "2",
        "response": 304,
        "bytes": None,
        "referrer": "",
        "agent": r"say \"hi\" \\",
        "failure": None,
    }


def test_parse_access_flags_date_and_parse_failures(spark):
    expected = {
        access_line(tail=' "-" "' + '\\"x' * 50_000 + '"'): (None, 200),
        access_line(time="31/Apr/2015:10:00:01 +0000"): ("date_failure", 200),
        access_line(time=""): ("date_failure", 200),
    }
    malformed = [
        "",
        "junk",
        access_line(tail=""),
        *(access_line() + suffix for suffix in (" more", "\r\r", "\n")),
    ]
    malformed += [
        access_line(request="-"),
        access_line(request="GET /a b HTTP/1.1"),
        access_line(tail=' "-" "a"b"'),
    ]
    malformed += [
        access_line(result="20 1"),
        access_line(result="200 " + "9" * 19),
        access_line(client="a b"),
    ]
    expected |= dict.fromkeys(malformed, ("parse_failure", None))
    assert collect_tuples(
        parse_access(lines(spark, expected)), "failure", "response"
    ) == list(expected.values())


def test_parse_access_supports_common_and_extended_formats(spark):
    messages = [
        access_line(tail="\r"),
        access_line() + ' 8us "x"',
        access_line(tail=' "-"'),
    ]
    actual = collect_tuples(
        parse_access(lines(spark, messages), [COMMON, EXTENDED]),
        "failure",
        "bytes",
        "agent",
    )
    assert actual == [
        (None, 512, None),
        (None, 512, "Browser/5.0"),
        ("parse_failure", None, None),
    ]


def make_envelopes_df(spark, messages, shipped_at="2016-01-02T00:00:00"):
    return spark.createDataFrame(
        [(message, parse_utc(shipped_at)) for message in messages],
        "message string, shipped_at timestamp",
    )
