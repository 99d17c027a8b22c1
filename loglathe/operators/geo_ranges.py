"""Geolocation lookups and data quality checks for an IPv4 range table.

The table has `range_id`, the inclusive bounds `lo` and `hi`, `country_name`, `city_name`, `lat`
and `lon`. Ranges may overlap arbitrarily, but are never compared pairwise. Each is split into at most
62 CIDR blocks, and an address belongs to 33 blocks, so containment becomes an equi-join on the block.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from loglathe.functions.geo import IPV4_BITS, IPV4_MAX, ipv4_number
from loglathe.operators.combine import union_all
from loglathe.operators.ranking import top_per_parent
from loglathe.plans.joins import broadcast_if_small
from loglathe.plans.lineage import materialize

LOCATION_COLUMNS = ("country_name", "city_name", "lat", "lon")

# Events are joined to ranges on their /20 network: there are at most 2^20 such join keys, and few
# ranges share one.
_NETWORK_BITS = 12
_REGION_BITS = 20
# Blocks are numbered like a binary heap: an address's block of 2^n addresses is (ROOT + address) >> n.
_ROOT = 2**IPV4_BITS
_BLOCK_SIZES = f"explode(sequence(0, {IPV4_BITS})) AS _bits"


class GeoLookup:
    """A range table prepared for joining. Build it once and reuse it across batches.

    Most of the cost is in `disjoint_segments`, whose result can be stored and passed as `segments`.
    """

    def __init__(self, ranges: DataFrame, segments: DataFrame | None = None):
        networks = f"explode(sequence(lo >> {_NETWORK_BITS}, hi >> {_NETWORK_BITS})) AS _network"
        self._segments = broadcast_if_small(
            (disjoint_segments(ranges) if segments is None else segments)
            .join(ranges.select("range_id", *LOCATION_COLUMNS), "range_id")
            .selectExpr(
                networks, "lo AS _lo", "hi AS _hi", "range_id", *LOCATION_COLUMNS
            )
        )

    def locate(self, events: DataFrame, ip_field: str = "clientip") -> DataFrame:
        """Add the `range_id` and location of the narrowest range that contains the address.

        Ties are broken by lowest id. Each event is returned exactly once; all added columns are null
        if its address matches no range or is not IPv4.
        """
        join_condition = expr(
            f"_network = _address >> {_NETWORK_BITS} AND _lo <= _address AND _address <= _hi"
        )
        return (
            events.withColumn("_address", ipv4_number(col(ip_field)))
            .join(self._segments, join_condition, "left")
            .drop("_address", "_network", "_lo", "_hi")
        )

    def add_geoip(self, events: DataFrame, ip_field: str = "clientip") -> DataFrame:
        """Add the `geoip` struct used by the hit table. It is null for unknown addresses."""
        point = expr(
            "if(coalesce(lat, lon) IS NULL, NULL, struct(lat, lon)) AS location"
        )
        record = struct(col(ip_field).alias("ip"), "country_name", "city_name", point)
        geoip = when(expr("range_id IS NOT NULL"), record)
        return (
            self.locate(events, ip_field)
            .withColumn("geoip", geoip)
            .drop("range_id", *LOCATION_COLUMNS)
        )


def disjoint_segments(ranges: DataFrame) -> DataFrame:
    """Split the covered addresses into disjoint `lo` to `hi` segments, each with its narrowest range's `range_id`."""
    clamped_ranges = ranges.selectExpr(
        "range_id",
        f"coalesce(try_subtract(hi, lo), {2**63 - 1}) AS width",
        "greatest(lo, 0) AS lo",
        f"least(hi, {IPV4_MAX}) AS hi",
    ).filter("lo <= hi")
    # Also split at the start of every region, so the window over the boundaries can be partitioned by region.
    region_starts = ranges.sparkSession.range(
        0, IPV4_MAX, 2**_REGION_BITS, numPartitions=1
    )
    next_boundary = f"lead(lo) OVER (PARTITION BY lo >> {_REGION_BITS} ORDER BY lo)"
    segments = (
        clamped_ranges.selectExpr("explode(array(lo, hi + 1)) AS lo")
        .filter(f"lo <= {IPV4_MAX}")
        .union(region_starts)
        .distinct()
        .selectExpr(
            "lo", f"coalesce({next_boundary} - 1, lo | {2**_REGION_BITS - 1}) AS hi"
        )
    )
    narrowest = (
        _explode_covered_blocks(clamped_ranges)
        .groupBy("block")
        .agg(expr("min(struct(width, range_id)) AS best"))
    )
    return (
        _explode_start_blocks(segments)
        .join(narrowest, "block")
        .groupBy("lo", "hi")
        .agg(expr("min(best).range_id AS range_id"))
    )


def audit_ranges(ranges: DataFrame) -> DataFrame:
    """Return one row per range and `problem`: `bad_bounds`, `bad_point` or `overlap`.

    For an overlap, `other_range_id` is the lowest id among the other ranges involved.
    """
    has_valid_bounds = f"0 <= lo AND lo <= hi AND hi <= {IPV4_MAX}"
    has_invalid_point = "coalesce(lat, lon) IS NOT NULL AND (abs(lat) <= 90 AND abs(lon) <= 180) IS NOT TRUE"
    return union_all(
        [
            _find_overlaps(
                ranges.filter(has_valid_bounds).select("range_id", "lo", "hi")
            ),
            ranges.filter(f"NOT ({has_valid_bounds})").selectExpr(
                "range_id", "'bad_bounds' AS problem"
            ),
            ranges.filter(has_invalid_point).selectExpr(
                "range_id", "'bad_point' AS problem"
            ),
        ]
    )


def _find_overlaps(ranges: DataFrame) -> DataFrame:
    """Find overlapping ranges, where one starts in a block that the other covers.

    A range only needs the lowest id other than its own, so it is joined to just the two lowest ids
    in each block, regardless of how many ranges share that block.
    """
    covered_blocks = _explode_covered_blocks(ranges).select("block", "range_id")
    start_matches = materialize(
        _explode_start_blocks(ranges)
        .join(_two_lowest_ids(covered_blocks), "block")
        .filter("range_id != other")
        .select("block", "range_id", "other")
    )
    cover_matches = covered_blocks.join(
        _two_lowest_ids(start_matches.select("block", "range_id").distinct()), "block"
    )
    return (
        start_matches.unionByName(cover_matches.filter("range_id != other"))
        .groupBy("range_id")
        .agg(expr("'overlap' AS problem"), expr("min(other) AS other_range_id"))
    )


def _two_lowest_ids(range_blocks: DataFrame) -> DataFrame:
    lowest_ids = top_per_parent(
        range_blocks, ["block"], "range_id", "range_id", 2, descending=False
    )
    return lowest_ids.selectExpr("block", "range_id AS other")


def _explode_covered_blocks(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per `block` that it fully covers without covering the block's parent.

    Among the covered blocks of a given size, only the outermost can have an uncovered sibling: the first
    if its number is odd, and the last if its number is even.
    """
    return (
        ranges.selectExpr("*", _BLOCK_SIZES)
        .selectExpr(
            "*",
            f"(({_ROOT} + lo - 1) >> _bits) + 1 AS _first",
            f"(({_ROOT} + hi + 1) >> _bits) - 1 AS _last",
        )
        .filter("_first <= _last")
        .selectExpr(
            "*",
            "explode(array(if(_first & 1 = 1, _first, NULL), if(_last & 1 = 0, _last, NULL))) AS block",
        )
        .filter("block IS NOT NULL")
    )


def _explode_start_blocks(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per `block` that contains its `lo`."""
    return ranges.selectExpr("*", _BLOCK_SIZES).withColumn(
        "block", expr(f"({_ROOT} + lo) >> _bits")
    )
