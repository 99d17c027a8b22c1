import math
import random
from ipaddress import IPv4Address

import pytest

from loglathe.operators.agents import add_useragent, invalid_rules
from loglathe.operators.geo_ranges import GeoLookup, audit_ranges
from loglathe.plans.joins import BROADCAST_LIMIT_SETTING
from loglathe.session import configured
from loglathe.sources import schemas
from tests.support import collect_multiset, records, collect_tuples

MAX_IPV4 = 2**32 - 1
NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_edge_case_ranges(seed):
    """Return nested, duplicate, adjacent, inverted and out-of-bounds ranges as (id, lo, hi) tuples."""
    rng = random.Random(seed)
    bounds = [
        (0, 0),
        (-5, 3),
        (MAX_IPV4, MAX_IPV4),
        (MAX_IPV4 - 9, MAX_IPV4 + 9),
        (9, 8),
        (2**31 - 5, 2**31 + 5),
        (50, 59),
        (60, 69),
    ]
    for _ in range(150):
        lo = rng.choice([100, 2**20 - 300, 2**24]) + rng.randrange(
            rng.choice([600, 600_000])
        )
        bounds.append((lo, lo + rng.randrange(rng.choice([3, 70, 9000]))))
    bounds += bounds[-5:]
    return [
        (range_id, *pair)
        for range_id, pair in zip(rng.sample(range(-50, 500), len(bounds)), bounds)
    ]


def make_ranges_df(spark, ranges):
    rows = [(*ip_range, f"land{ip_range[0]}", None, 1.0, 2.0) for ip_range in ranges]
    return spark.createDataFrame(rows, schemas.GEO_RANGES)


@pytest.mark.parametrize(
    ("everything", "settings"),
    [([], {}), ([(600, -(2**63), 2**63 - 1)], NO_BROADCASTS)],
)
def test_geo_lookup_selects_narrowest_matching_range(spark, everything, settings):
    ranges = make_edge_case_ranges(1 + len(everything)) + everything
    boundary_values = {
        bound + offset
        for _, *bounds in ranges
        for bound in bounds
        for offset in (-1, 0, 1)
    }
    expected = {"::1": None, "host.example": None, None: None}
    for address in (value for value in boundary_values if 0 <= value <= MAX_IPV4):
        matches = [
            (hi - lo, range_id) for range_id, lo, hi in ranges if lo <= address <= hi
        ]
        expected[str(IPv4Address(address))] = min(matches)[1] if matches else None
    events = spark.createDataFrame(
        [(address,) for address in expected] * 2, "clientip string"
    )
    with configured(spark, settings):
        actual = collect_multiset(
            GeoLookup(make_ranges_df(spark, ranges)).locate(events),
            "clientip",
            "range_id",
        )
    assert actual == dict.fromkeys(expected.items(), 2)


def test_adds_geoip_struct(spark):
    events = spark.createDataFrame([("0.0.0.5",), ("0.0.1.0",)], "clientip string")
    actual = records(
        GeoLookup(make_ranges_df(spark, [(1, 0, 9)]))
        .add_geoip(events)
        .orderBy("clientip")
    )
    expected_geoip = {
        "ip": "0.0.0.5",
        "country_name": "land1",
        "city_name": None,
        "location": {"lat": 1.0, "lon": 2.0},
    }
    assert actual == [
        {"clientip": "0.0.0.5", "geoip": expected_geoip},
        {"clientip": "0.0.1.0", "geoip": None},
    ]


@pytest.mark.parametrize("everything", [[], [(600, 0, MAX_IPV4)]])
def test_audit_matches_pairwise_comparison(spark, everything):
    ranges = make_edge_case_ranges(3) + everything
    valid_ranges = [
        ip_range for ip_range in ranges if 0 <= ip_range[1] <= ip_range[2] <= MAX_IPV4
    ]
    expected = [
        (ip_range[0], "bad_bounds", None)
        for ip_range in ranges
        if ip_range not in valid_ranges
    ]
    for range_id, lo, hi in valid_ranges:
        if overlaps := [
            other
            for other, start, end in valid_ranges
            if other != range_id and start <= hi and lo <= end
        ]:
            expected.append((range_id, "overlap", min(overlaps)))
    assert collect_multiset(
        audit_ranges(make_ranges_df(spark, ranges))
    ) == dict.fromkeys(expected, 1)


def test_audit_flags_invalid_coordinates(spark):
    points = [
        (None, None),
        (90.0, -180.0),
        (None, 1.0),
        (1.0, None),
        (math.nan, 0.0),
        (91.0, 0.0),
        (0.0, -181.0),
    ]
    rows = [(i, i, i, None, None, *point) for i, point in enumerate(points)]
    ranges_df = spark.createDataFrame(rows, schemas.GEO_RANGES)
    assert sorted(collect_tuples(audit_ranges(ranges_df))) == [
        (i, "bad_point", None) for i in range(2, 7)
    ]


RULES = [
    (9, "device", 20, "Fone", "Phone"),
    (8, "device", 10, r"(?i)bot/\d", "Spider"),
    (7, "os", 5, "(unclosed", "Broken"),
    (6, "os", 30, "Pomelo", "later id"),
    (5, "os", 30, r"Pomelo OS \d\.", "Pomelo's"),
    (4, "browser", 1, ".", "unused"),
]


@pytest.mark.parametrize(("max_inlined", "settings"), [(500, {}), (2, NO_BROADCASTS)])
def test_useragent_uses_highest_priority_match_per_attribute(
    spark, max_inlined, settings
):
    expected = {
        "Fone; Pomelo OS 8.1 BOT/2": ("Pomelo's", "Spider"),
        "Fone; Pomelo": ("later id", "Phone"),
        **dict.fromkeys(["fone (unclosed", "", None], ("Other", "Other")),
    }
    events = spark.createDataFrame([(agent,) for agent in expected] * 3, "agent string")
    rules = spark.createDataFrame(RULES, schemas.AGENT_RULES)
    with configured(spark, settings):
        actual = collect_multiset(add_useragent(events, rules, max_inlined=max_inlined))
    assert actual == dict.fromkeys(expected.items(), 3)


def test_invalid_rules_are_reported(spark):
    (rule,) = records(invalid_rules(spark.createDataFrame(RULES, schemas.AGENT_RULES)))
    assert rule["rule_id"] == 7 and "Unclosed group" in rule["problem"]
