"""Transformation steps for events whose schema is not known in advance.

Between steps, an event is flattened into the array `leaves`, with the `path` and `json` text of each non-object
value. This supports arbitrary fields and types, and the steps are array expressions that are O(n log n) for n fields.
When a value and an object are written to the same path, the last write wins.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    left,
    length,
    lit,
    overlay,
    regexp_substr,
    repeat,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)

from loglathe.functions.json_leaves import (
    KEY_END,
    has_path_prefix_conflict,
    with_leaf_json,
)
from loglathe.parsers.failures import JSON_FAILURE
from loglathe.plans.barrier import compute_once, let

_LEAVES = "array<struct<path: string, json: string>>"


@dataclass(frozen=True)
class _Decode:
    """A JSON merge step that expects the parsed leaves of `column` in the `_decoded` column."""

    column: str

    def __call__(self, leaves: Column) -> Column:
        error_leaves = _text_leaves(
            {"message": col(self.column), "error.message": lit(JSON_FAILURE)}
        )
        return _resolve_write_conflicts(
            concat(leaves, coalesce("_decoded", error_leaves))
        )


# Takes an event's leaves and returns the transformed leaves.
OpenStep = Callable[[Column], Column]


def decode(column: str) -> OpenStep:
    """Merge the JSON object in a column into the event. Other text becomes `message`, with an `error.message`."""
    return _Decode(column)


def expand_dots() -> OpenStep:
    """Expand dotted keys like `node.name` into objects. They override plain keys, and the least nested one wins."""

    def step(leaves: Column) -> Column:
        dotted = F.filter(leaves, lambda leaf: leaf.path.contains("."))
        ranked = transform(
            dotted,
            lambda leaf, index: struct(-size(_keys(leaf)), index, leaf.alias("leaf")),
        )
        ordered = sort_array(ranked).leaf
        expanded = transform(
            ordered,
            lambda leaf: _leaf(replace(leaf.path, lit("."), lit(KEY_END)), leaf.json),
        )
        plain = F.filter(leaves, lambda leaf: ~leaf.path.contains("."))
        return _resolve_write_conflicts(concat(plain, expanded))

    return step


def join_array(field: str, separator: str = "\n") -> OpenStep:
    """Join the elements of `field` into a string if it is an array."""

    def join_elements(leaf: Column) -> Column:
        text = _json_string(
            array_join(from_json(leaf.json, "array<string>"), separator)
        )
        is_array = (leaf.path == _encode_path(field)) & leaf.json.startswith("[")
        return _leaf(leaf.path, coalesce(when(is_array, text), leaf.json))

    return lambda leaves: transform(leaves, join_elements)


def copy(source: str, target: str) -> OpenStep:
    """Overwrite `target` with the value or object at `source`, unless the source is missing or an empty string."""

    def step(leaves: Column) -> Column:
        def should_copy(leaf: Column) -> Column:
            return leaf.path.startswith(_encode_path(source)) & (
                (leaf.path != _encode_path(source)) | (leaf.json != '""')
            )

        def rewrite_path(leaf: Column) -> Column:
            return _leaf(
                overlay(
                    leaf.path, lit(_encode_path(target)), 1, len(_encode_path(source))
                ),
                leaf.json,
            )

        def overwrite_target(copies: Column) -> Column:
            unaffected = F.filter(
                leaves,
                lambda leaf: ~_paths_conflict(leaf.path, lit(_encode_path(target))),
            )
            return when(size(copies) > 0, concat(unaffected, copies)).otherwise(leaves)

        return let(
            transform(F.filter(leaves, should_copy), rewrite_path), overwrite_target
        )

    return step


def remove(*fields: str) -> OpenStep:
    """Remove the given fields, including their nested fields."""

    def should_keep(leaf: Column) -> Column:
        return ~exists(
            lit(list(map(_encode_path, fields))),
            lambda prefix: leaf.path.startswith(prefix),
        )

    return lambda leaves: F.filter(leaves, should_keep)


def run_open_steps(
    df: DataFrame, initial_fields: Mapping[str, Column], steps: Sequence[OpenStep]
) -> DataFrame:
    """Add `event`, as nested JSON without nulls or empty objects, and `fields`, its sorted dotted field paths.

    Each event starts with the string fields in `initial_fields`, and `steps` are then applied in order.
    """
    df = df.withColumn("leaves", _text_leaves(initial_fields))
    for step in (*steps, sort_array):
        input_df = df.withColumnRenamed("leaves", "_before")
        if isinstance(step, _Decode):
            input_df = with_leaf_json(input_df, step.column, "_decoded")
        df = compute_once(input_df, "leaves", step(col("_before")).cast(_LEAVES)).drop(
            "_before", "_decoded"
        )
    quoted = transform(
        "leaves", lambda leaf: concat(lit('"'), array_join(_keys(leaf), "."), lit('"'))
    )
    fields = from_json(
        concat(lit("["), array_join(quoted, ","), lit("]")), "array<string>"
    )
    return df.withColumns(
        {"event": _nested_json(col("leaves")), "fields": sort_array(fields)}
    ).drop("leaves")


def _encode_path(field: str) -> str:
    return json.dumps(field, ensure_ascii=False)[1:-1].replace(".", KEY_END) + KEY_END


def _keys(leaf: Column) -> Column:
    return split(left(leaf.path, length(leaf.path) - 1), KEY_END)


def _leaf(path: Column, text: Column) -> Column:
    return struct(path.alias("path"), text.alias("json"))


def _json_string(text: Column) -> Column:
    return regexp_substr(to_json(array(text)), lit('(?s)".*"'))


def _text_leaves(fields: Mapping[str, Column]) -> Column:
    leaves = array(
        *(
            _leaf(lit(_encode_path(field)), _json_string(text))
            for field, text in fields.items()
        )
    )
    return F.filter(leaves.cast(_LEAVES), lambda leaf: leaf.json.isNotNull())


def _paths_conflict(path: Column, other: Column) -> Column:
    return path.startswith(other) | other.startswith(path)


def _resolve_write_conflicts(writes: Column) -> Column:
    """Drop any of the ordered `writes` followed by a write to the same path, an ancestor or a descendant."""

    def drop_overwritten(leaves: Column) -> Column:
        indices = array_except(
            sequence(lit(0), size(leaves) - 1),
            let(_sorted_path_writes(leaves), _overwritten_leaves),
        )
        resolved = transform(indices, lambda index: get(leaves, index))
        return when(has_path_prefix_conflict(leaves.path), resolved).otherwise(leaves)

    return let(writes, drop_overwritten)


def _sorted_path_writes(leaves: Column) -> Column:
    """Return writes sorted by path, latest first. A leaf writes a value to its `path` and objects to its ancestors."""

    def build_write(leaf: Column, index: Column, depth: Column) -> Column:
        path = concat(
            call_function("substring_index", leaf.path, lit(KEY_END), depth),
            lit(KEY_END),
        )
        write = struct(
            path.alias("path"), index.alias("at"), (path == leaf.path).alias("is_value")
        )
        return when(leaf.path.startswith(path), write)

    def collect_writes(depths: Column) -> Column:
        writes = transform(
            leaves,
            lambda leaf, index: transform(
                depths, lambda depth: build_write(leaf, index, depth)
            ),
        )
        return sort_array(array_compact(flatten(writes)), asc=False)

    # Conflicts can only occur at depths where some leaf ends.
    return let(
        array_distinct(transform(leaves, lambda leaf: size(_keys(leaf)))),
        collect_writes,
    )


def _overwritten_leaves(claims: Column) -> Column:
    """Return overwritten leaf indices: all older than a path's latest value, plus that value if an object follows."""

    def get_overwritten(writes: Column) -> Column:
        value_pos = array_position(writes.is_value, True)
        return F.slice(
            writes.at,
            greatest(value_pos, lit(2)),
            when(value_pos > 0, size(writes)).otherwise(0),
        )

    def collect_overwritten(starts: Column) -> Column:
        def slice_path_group(start: Column, group_index: Column) -> Column:
            return F.slice(
                claims,
                start + 1,
                coalesce(get(starts, group_index + 1), size(claims)) - start,
            )

        return flatten(transform(transform(starts, slice_path_group), get_overwritten))

    group_starts = transform(
        claims,
        lambda write, i: when(~write.path.eqNullSafe(get(claims, i - 1).path), i),
    )
    return let(array_compact(group_starts), collect_overwritten)


def _nested_json(leaves: Column) -> Column:
    """Serialize sorted leaves to JSON. Each closes the objects not shared with the previous leaf and opens its own."""

    def serialize_leaf(leaf: Column, index: Column) -> Column:
        keys = _keys(leaf)
        prev_keys = _keys(get(leaves, index - 1))
        first_diff = array_position(
            zip_with(keys, prev_keys, lambda key, other: key.eqNullSafe(other)), False
        ).cast("int")
        closing = concat(repeat(lit("}"), size(prev_keys) - first_diff), lit(","))
        opening = array_join(
            F.slice(keys, coalesce(first_diff, lit(1)), size(keys)), '":{"'
        )
        return concat_ws("", closing, lit('"'), opening, lit('":'), leaf.json)

    depth = greatest(size(_keys(try_element_at(leaves, lit(-1)))), lit(1))
    return concat(
        lit("{"),
        array_join(transform(leaves, serialize_leaf), ""),
        repeat(lit("}"), depth),
    )
