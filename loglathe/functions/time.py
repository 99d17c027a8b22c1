"""Parsing, bucketing and formatting of event timestamps.

Dates and buckets are always computed in UTC, regardless of the session time zone.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    overlay,
    pmod,
    replace,
    right,
    timestamp_add,
    timestamp_millis,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_ISO_DATE_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_ISO_ZONE = r"(?:Z|[+-]\d\d:?\d\d)"


def bucket_number(ts: Column | str, seconds: int) -> Column:
    """Return the index of the `seconds`-wide bucket containing `ts`, counted from the Unix epoch."""
    return floor(unix_seconds(ts) / seconds)


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Return the start timestamp of the bucket containing `ts`."""
    return timestamp_seconds(bucket_number(ts, seconds) * seconds)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(bucket_number(ts, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in microseconds."""
    return unix_micros(end) - unix_micros(start)


def truncate_to_millis(ts: Column | str) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return timestamp_millis(F.unix_millis(ts))


def format_utc(ts: Column | str) -> Column:
    """Format an instant like `2015-05-01 10:00:01`."""
    epoch = expr("timestamp_ntz'1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(ts), epoch).cast("string")


def iso_text(ts: Column | str, decimal_mark: str = ".", zone: str = "Z") -> Column:
    """Format an instant like `2015-05-01T10:00:01.042Z`; `zone` is how to spell UTC."""
    millis = lpad(pmod(F.unix_millis(ts), 1000).cast("string"), 3, "0")
    return concat(
        overlay(format_utc(ts), lit("T"), 11), lit(decimal_mark), millis, lit(zone)
    )


@dataclass(frozen=True)
class TimeFormat:
    """A timestamp format: a regex the text must fully match (`shape`) and a parsing function (`convert`).

    Spark's built-in parsers are more lenient than log formats, so the text is validated against the regex first.
    """

    name: str
    shape: str
    convert: Callable[[Column], Column]

    def parse(self, text: Column) -> Column:
        """Parse `text` as a timestamp, returning null for a format mismatch or an invalid date."""
        return when(text.rlike(rf"\A(?:{self.shape})\z"), self.convert(text))


def iso8601(
    timezone: str = "UTC", max_fraction_digits: int | None = None
) -> TimeFormat:
    """`2015-05-01T10:00:01` with an optional dot or comma fraction and an optional zone.

    Text without a zone is read in `timezone`. Digits below a microsecond are dropped.
    """

    def convert(text: Column) -> Column:
        zone_suffix = when(right(text, lit(6)).rlike(rf"{_ISO_ZONE}\z"), "").otherwise(
            timezone
        )
        return concat(replace(text, lit(","), lit(".")), zone_suffix).try_cast(
            "timestamp"
        )

    fraction_regex = rf"[.,]\d{{1,{max_fraction_digits or ''}}}"
    return TimeFormat(
        "iso8601", f"{_ISO_DATE_TIME}(?:{fraction_regex})?{_ISO_ZONE}?", convert
    )


def server_time(timezone: str = "UTC") -> TimeFormat:
    """`2015-05-01T10:00:01,042`, the local time of bracketed server logs."""
    return TimeFormat("server", rf"{_ISO_DATE_TIME},\d{{3}}", iso8601(timezone).convert)


def http_time() -> TimeFormat:
    """`01/May/2015:10:00:01 +0000`, as in web access logs."""
    return TimeFormat(
        "http",
        rf"\d\d/(?:{'|'.join(MONTHS)})/\d{{4}}:\d\d:\d\d:\d\d [+-]\d{{4}}",
        lambda text: try_to_timestamp(text, lit("dd/MMM/yyyy:HH:mm:ss Z")),
    )


def unix_millis() -> TimeFormat:
    """Return the format for milliseconds since the Unix epoch."""
    return TimeFormat(
        "unix_ms", r"\d{1,13}", lambda text: timestamp_millis(text.try_cast("bigint"))
    )


def local_time(pattern: str, timezone: str = "UTC") -> TimeFormat:
    """A Spark datetime pattern without a zone, such as `dd.MM.yyyy HH:mm`, read in `timezone`."""
    return TimeFormat(
        pattern,
        ".+",
        lambda text: try_to_timestamp(
            concat(text, lit(f" {timezone}")), lit(f"{pattern} VV")
        ),
    )
