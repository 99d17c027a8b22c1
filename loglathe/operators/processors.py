"""Processing steps for `run_steps`. Fields are addressed by dotted paths.

A step fails on rows where its source is null, unless it is configured to ignore missing values.
A required source that is absent from the schema raises an error before any data is read.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    from_json,
    get,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from loglathe.functions.tags import with_tags
from loglathe.functions.text import null_if_empty
from loglathe.functions.time import TimeFormat
from loglathe.operators.fields import field, field_type
from loglathe.operators.json_fields import JsonKind, decode_json
from loglathe.operators.patterns import PatternSet
from loglathe.operators.steps import Effect, Step
from loglathe.plans.barrier import compute_once

_PLACEHOLDER = re.compile(r"\{\{\s*(.+?)\s*\}\}")


def _has_field(events: DataFrame, path: str) -> bool:
    return field_type(events.schema, path) is not None


def _required_field(events: DataFrame, path: str) -> Column:
    if not _has_field(events, path):
        raise ValueError(f"the events have no field {path}")
    return field(path)


def _optional_field(events: DataFrame, path: str) -> Column:
    return field(path) if _has_field(events, path) else lit(None)


def _any_of(conditions: Sequence[Column]) -> Column | None:
    return reduce(or_, conditions) if conditions else None


@dataclass(frozen=True, eq=False)
class Rename(Step):
    """Rename a field. Fails on rows where this would overwrite a non-null target."""

    source: str
    target: str
    ignore_missing: bool = False

    def effect(self, events: DataFrame, temp_col: str) -> Effect:
        if self.ignore_missing and not _has_field(events, self.source):
            return Effect(events)
        value = _required_field(events, self.source)
        failure_conditions = [] if self.ignore_missing else [value.isNull()]
        if _has_field(events, self.target) and not self.target.startswith(
            f"{self.source}."
        ):
            failure_conditions.append(
                value.isNotNull() & field(self.target).isNotNull()
            )
            value = coalesce(value, field(self.target))
        reason = f"{self.source} is missing or {self.target} is taken"
        return Effect(
            events,
            {self.target: value},
            [self.source],
            fails=_any_of(failure_conditions),
            reason=reason,
        )


@dataclass(frozen=True, eq=False)
class Set(Step):
    """Set a field to a constant or a Column. If `override` is false, only nulls are filled."""

    target: str
    value: Any
    override: bool = True

    def effect(self, events: DataFrame, temp_col: str) -> Effect:
        value = lit(self.value)
        if not self.override:
            value = coalesce(_optional_field(events, self.target), value)
        return Effect(events, {self.target: value})


@dataclass(frozen=True, eq=False)
class Copy(Step):
    """Copy a field. With `ignore_empty`, a null or empty source leaves the target unchanged."""

    source: str
    target: str
    ignore_empty: bool = False

    def effect(self, events: DataFrame, temp_col: str) -> Effect:
        if not self.ignore_empty:
            value = _required_field(events, self.source)
            return Effect(
                events,
                {self.target: value},
                fails=value.isNull(),
                reason=f"{self.source} is missing",
            )
        source_type = field_type(events.schema, self.source)
        if source_type is None:
            return Effect(events)
        value = (
            null_if_empty(field(self.source))
            if isinstance(source_type, StringType)
            else field(self.source)
        )
        return Effect(
            events, {self.target: coalesce(value, _optional_field(events, self.target))}
        )


@dataclass(frozen=True, eq=False)
class Template(Step):
    """Render a template with `{{path}}` placeholders into `target`. Nulls render as empty strings."""

    target: str
    template: str

    def effect(self, events: DataFrame, temp_col: str) -> Effect:
        tokens = _PLACEHOLDER.split(self.template)
        parts = [lit(tokens[0])]
        for path, text in zip(tokens[1::2], tokens[2::2]):
            parts += [_required_field(events, path).cast("string"), lit(text)]
        return Effect(events, {self.target: concat_ws("", *parts)})


@dataclass(frozen=True, eq=False)
class Remove(Step):
    """Remove fields or entire structs."""

    paths: Sequence[str]
    ignore_missing: bool = True

    def effect(self, events: DataFrame, temp_col: str) -> Effect:
        paths = [self.paths] if isinstance(self.paths, str) else self.paths
        if self.ignore_missing:
            return Effect(
                events, removes=[path for path in paths if _has_field(events, path)]
            )
        any_missing = _any_of(
            [_required_field(events, path).isNull() for path in paths]
        )
        return Effect(
            events,
            removes=paths,
            fails=any_missing,
            reason=f"{' or '.join(paths)} is missing",
        )


@dataclass(frozen=True, eq=False)
class DecodeJson(Step):
    """Parse a JSON object and merge its declared fields into the event, or into the `target` struct.

    Non-null parsed values overwrite existing ones, and dotted keys map to nested fields.
    Fails on rows where the source is not a JSON object.
    """

    source: str
    fields: Mapping[str, JsonKind]
    target: str | None = None
    dotted_keys: bool = True

    def effect(self, events: DataFrame, temp_col: str) -> Effect:
        decoded_df = decode_json(
            events,
            _required_field(events, self.source),
            temp_col,
            self.fields,
            self.dotted_keys,
        )
        document = decoded_df[temp_col]
        updates = {}
        for key in self.fields:
            path = f"{self.target}.{key}" if self.target else key
            updates[path] = (
                coalesce(document[key], field(path))
                if _has_field(events, path)
                else document[key]
            )
        return Effect(
            decoded_df,
            updates,
            fails=document.isNull(),
            reason=f"{self.source} is not a JSON object",
        )


@dataclass(frozen=True, eq=False)
class JoinArray(Step):
    """Join the elements of an array or a JSON array string. Other strings pass through unchanged."""

    source: str
    separator: str = "\n"
    target: str | None = None

    def effect(self, events: DataFrame, temp_col: str) -> Effect:
        value = _required_field(events, self.source)
        if isinstance(field_type(events.schema, self.source), ArrayType):
            joined = array_join(value.cast("array<string>"), self.separator)
        else:
            elements = from_json(
                when(value.rlike(r"(?s)\A\[.*\]\z"), value), "array<string>"
            )
            joined = coalesce(array_join(elements, self.separator), value)
        return Effect(events, {self.target or self.source: joined})


@dataclass(frozen=True, eq=False)
class Extract(Step):
    """Extract fields using the first matching pattern. Fails on rows where no pattern matches.

    A captured field may overwrite the source. `pattern_target` stores the matching pattern's number.
    """

    source: str
    patterns: PatternSet
    pattern_target: str | None = None

    def effect(self, events: DataFrame, temp_col: str) -> Effect:
        self.patterns.check(events.sparkSession)
        matched_df = compute_once(
            events, temp_col, self.patterns.match(_required_field(events, self.source))
        )
        updates = self.patterns.fields(temp_col)
        for path, data_type in self.patterns.field_types.items():
            if _has_field(events, path):
                updates[path] = coalesce(updates[path], field(path).try_cast(data_type))
        pattern_number = self.patterns.pattern_number(temp_col)
        if self.pattern_target:
            updates[self.pattern_target] = pattern_number
        return Effect(
            matched_df,
            updates,
            fails=pattern_number.isNull(),
            reason=f"{self.source} matches no pattern",
        )


@dataclass(frozen=True, eq=False)
class ParseDate(Step):
    """Parse a timestamp using the first matching format. `format_target` stores that format's name."""

    source: str
    formats: Sequence[TimeFormat]
    target: str = "ts"
    format_target: str | None = None

    def effect(self, events: DataFrame, temp_col: str) -> Effect:
        text = _required_field(events, self.source).cast("string")
        parsed_df = compute_once(
            events, temp_col, array(*(fmt.parse(text) for fmt in self.formats))
        )
        candidates = [get(temp_col, i) for i in range(len(self.formats))]
        updates = {self.target: coalesce(*candidates)}
        if self.format_target:
            format_names = (
                when(candidate.isNotNull(), fmt.name)
                for candidate, fmt in zip(candidates, self.formats)
            )
            updates[self.format_target] = coalesce(*format_names)
        return Effect(
            parsed_df,
            updates,
            fails=updates[self.target].isNull(),
            reason=f"{self.source} fits no time format",
        )


@dataclass(frozen=True, eq=False)
class AddTags(Step):
    """Add tags to the event. The resulting tags are deduplicated and sorted."""

    tags: Sequence[str]
    target: str = "tags"

    def effect(self, events: DataFrame, temp_col: str) -> Effect:
        tags = [self.tags] if isinstance(self.tags, str) else self.tags
        return Effect(
            events,
            {
                self.target: with_tags(
                    _optional_field(events, self.target), *map(lit, tags)
                )
            },
        )


@dataclass(frozen=True, eq=False)
class Drop(Step):
    """Drop events that match the `when` condition."""

    def effect(self, events: DataFrame, temp_col: str) -> Effect:
        return Effect(events, drops_row=True)
