"""Column expressions for IPv4 addresses and geohashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    conv,
    floor,
    least,
    lit,
    lpad,
    regexp_extract_all,
    shiftright,
    struct,
    substring_index,
    translate,
    when,
)

IPV4_BITS = 32
IPV4_MAX = 2**IPV4_BITS - 1
MAX_GEOHASH_PRECISION = 12

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# The base-32 alphabets used by Spark's `conv` and by the geohash standard.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"


def ipv4_addresses(text: Column) -> Column:
    """Extract the distinct IPv4 addresses from a string, in order of appearance.

    An address must span an entire sequence of digits and dots, ignoring trailing dots.
    """
    pattern = rf"(?<![0-9.])({_OCTET}(?:\.{_OCTET}){{3}})\.*+(?![0-9])"
    return array_distinct(regexp_extract_all(text, lit(pattern), 1))


def ipv4_number(address: Column) -> Column:
    """Convert an IPv4 address to an integer. Return null unless it has four octets without leading zeros."""
    number = substring_index(address, ".", 1).try_cast("bigint")
    for position in (2, 3, 4):
        octet = substring_index(substring_index(address, ".", position), ".", -1)
        number = number * 256 + octet.try_cast("bigint")
    return when(address.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"), number)


def _axis_bits(precision: int) -> tuple[int, int]:
    """Return the number of longitude bits and latitude bits in a geohash of the given precision."""
    if not 1 <= precision <= MAX_GEOHASH_PRECISION:
        raise ValueError(f"geohash precision must be from 1 to {MAX_GEOHASH_PRECISION}")
    return (5 * precision + 1) // 2, 5 * precision // 2


def _axis_cell(degrees: Column, span: float, bits: int) -> Column:
    # Divide before shifting the origin so that rounding cannot move a point across a cell boundary.
    cell = floor(degrees / (span / 2**bits)) + 2 ** (bits - 1)
    return least(cell, lit(2**bits - 1))


def grid_cell(lat: Column, lon: Column, precision: int) -> Column:
    """Return a numeric ID for a point's geohash cell that is cheap to compute and group by.

    Points on a boundary belong to the cell to the north or east. Null or out-of-range coordinates return null.
    """
    lon_bits, lat_bits = _axis_bits(precision)
    return when(
        (F.abs(lat) <= 90) & (F.abs(lon) <= 180),
        _axis_cell(lon, 360.0, lon_bits) * 2**lat_bits
        + _axis_cell(lat, 180.0, lat_bits),
    )


def cell_corner(lat: Column, lon: Column, precision: int) -> Column:
    """Return the south-west corner of a point's cell as a (`lat`, `lon`) struct. The corner belongs to that cell."""
    lon_bits, lat_bits = _axis_bits(precision)
    corner = struct(
        (_axis_cell(lat, 180.0, lat_bits) * (180 / 2**lat_bits) - 90).alias("lat"),
        (_axis_cell(lon, 360.0, lon_bits) * (360 / 2**lon_bits) - 180).alias("lon"),
    )
    return when((F.abs(lat) <= 90) & (F.abs(lon) <= 180), corner)


def cell_geohash(cell_id: Column, precision: int) -> Column:
    """Convert a `grid_cell` ID of the same precision to its geohash."""
    lon_bits, lat_bits = _axis_bits(precision)
    # Parsing a binary string as base 4 inserts a zero between the bits so that the axes can be interleaved.
    lon, lat = (
        conv(F.bin(axis), 4, 10).cast("bigint")
        for axis in (shiftright(cell_id, lat_bits), cell_id.bitwiseAND(2**lat_bits - 1))
    )
    morton_code = lon * 2 + lat if lon_bits == lat_bits else lat * 2 + lon
    digits = lpad(conv(morton_code.cast("string"), 10, 32), precision, "0")
    return translate(digits, _CONV_DIGITS, _GEOHASH_DIGITS)


def geohash(lat: Column, lon: Column, precision: int) -> Column:
    """Encode a point as a standard geohash of `precision` characters."""
    return cell_geohash(grid_cell(lat, lon, precision), precision)
