"""Event filters."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Match:
    """A filter that keeps events whose `field` equals `value` exactly.

    Null never matches, so a negated filter keeps events that lack the field. A disabled filter
    stays in a saved search without affecting its results.
    """

    field: str
    value: str | int | float | bool
    negate: bool = False
    disabled: bool = False

    def condition(self) -> Column:
        matches = col(self.field).eqNullSafe(self.value)
        return ~matches if self.negate else matches


@dataclass(frozen=True)
class TimeRange:
    """A time range with inclusive start and end bounds."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("both ends of a time range need a time zone")
        if self.start > self.end:
            raise ValueError("a time range cannot end before it starts")

    @property
    def seconds(self) -> float:
        return (self.end - self.start).total_seconds()


def apply_filters(events: DataFrame, filters: Iterable[Match]) -> DataFrame:
    """Keep the events that pass every enabled filter."""
    for match in filters:
        if not match.disabled:
            events = events.filter(match.condition())
    return events


def filter_time_range(
    events: DataFrame, time_range: TimeRange, field: str = "ts"
) -> DataFrame:
    """Keep the events within `time_range`. Filtering on `ts` also prunes `event_date` partitions, if present."""
    start, end = (
        bound.astimezone(timezone.utc) for bound in (time_range.start, time_range.end)
    )
    if field == "ts" and "event_date" in events.columns:
        events = events.filter(
            f"event_date BETWEEN date'{start.date()}' AND date'{end.date()}'"
        )
    return events.filter(col(field).between(start, end))


def drop_if(events: DataFrame, condition: Column) -> DataFrame:
    """Drop the events where `condition` is true, keeping those where it is false or null."""
    return events.filter(~condition.eqNullSafe(True))
