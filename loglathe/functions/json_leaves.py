"""Flatten schemaless JSON objects into their leaf values.

Each extractor produces an array of structs, or null if the input is not a JSON object. A leaf is any
non-object value at any depth, and its `field` is its dot-separated key path. For duplicate keys,
the last value is kept.

Most inputs are parsed as variants in the JVM. Only those that a variant cannot represent fall back to a Python UDF:
malformed or deeply nested JSON, duplicate keys or paths, and numbers that variant parsing would alter.
"""

import sys
import uuid
from collections.abc import Callable, Iterable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    exists,
    expr,
    flatten,
    forall,
    get,
    is_variant_null,
    lit,
    map_entries,
    replace,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)

from loglathe.functions.json_text import (
    RawNumber,
    decode_object,
    encode,
    iter_leaves,
    strict_decoder,
)
from loglathe.functions.sql import identifier
from loglathe.plans.barrier import compute_once, let

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Terminates each key in a `path`. JSON escapes this character, so it never appears in an escaped key.
KEY_END = "\x01"

_NATIVE_DEPTH = 5
_Leaves = Iterable[tuple[tuple[str, ...], Any]]
_TYPE_NAMES = {
    str: "string",
    RawNumber: "number",
    bool: "boolean",
    list: "array",
    type(None): "null",
}
_VARIANT_TYPE = """coalesce(try_element_at(map('STR', 'string', 'BOO', 'boolean', 'ARR', 'array', 'VOI', 'null'),
    left(schema_of_variant(leaf.value), 3)), 'number')"""


def leaf_values(text: Column | str) -> Column:
    """Extract the `field` and string `value` of every non-null leaf.

    A dotted key takes precedence over the equivalent nested path. Array elements are joined with newlines.
    """

    def to_pairs(leaves: _Leaves) -> Iterable[tuple[str, str]]:
        deepest_first = sorted(leaves, key=lambda leaf: -len(leaf[0]))
        return {
            ".".join(keys): _format_leaf_value(value)
            for keys, value in deepest_first
            if value is not None
        }.items()

    return _extract_leaves_with_udf(text, to_pairs, "field", "value", pa.string())


def leaf_json(text: Column | str) -> Column:
    """Extract the `path` and `json` of every non-null leaf, in document order.

    The `path` consists of the escaped keys, each followed by `KEY_END`.
    """

    def to_pairs(leaves: _Leaves) -> Iterable[tuple[str, str]]:
        non_null = ((keys, value) for keys, value in leaves if value is not None)
        return [
            ("".join(encode(key)[1:-1] + KEY_END for key in keys), encode(value))
            for keys, value in non_null
        ]

    return _extract_leaves_with_udf(text, to_pairs, "path", "json", pa.string())


def with_leaf_values(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Add `leaf_values` as `output_col`, computed in the JVM for rows where a variant preserves all values verbatim."""
    is_lossless = "schema_of_variant(leaf.value) IN ('STRING', 'BOOLEAN', 'BIGINT', 'VOID', 'ARRAY<STRING>')"
    value_sql = r"coalesce(array_join(try_cast(leaf.value AS array<string>), '\n'), string(leaf.value))"
    non_null_sql = "filter(_leaves, leaf -> NOT is_variant_null(leaf.value))"
    native_sql = rf"""CASE WHEN forall(_leaves, leaf -> {is_lossless}) AND {identifier(text)} NOT RLIKE r':\s*-0'
        THEN transform({non_null_sql}, leaf -> struct(leaf.field AS field, {value_sql} AS value)) END"""
    return _with_leaves(df, text, output_col, native_sql, leaf_values)


def with_leaf_json(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Add `leaf_json` as `output_col`. Document order is preserved only when two leaves have conflicting paths."""
    native_df = compute_once(df, "_native", variant_leaf_json(col(text)))
    return _apply_python_fallback(native_df, text, output_col, leaf_json)


def variant_leaf_json(text: Column) -> Column:
    """Compute `leaf_json` in the JVM, returning null for input that needs the Python fallback."""

    def serialize_leaf(leaf: Column) -> Column:
        return struct(
            concat(leaf.field, lit(KEY_END)).alias("path"),
            to_json(leaf.value).alias("json"),
        )

    def validate_paths(leaves: Column) -> Column:
        expanded_paths = transform(
            leaves.path, lambda path: replace(path, lit("."), lit(KEY_END))
        )
        needs_escaping = array_join(leaves.path, "").rlike(
            r'["\\\x00\x02-\x1f]'
        ) | text.contains(r"\u0001")
        return when(~needs_escaping & ~has_path_prefix_conflict(expanded_paths), leaves)

    def serialize_if_lossless(leaves: Column) -> Column:
        non_null = F.filter(leaves, lambda x: ~is_variant_null(x.value))
        return when(
            ~exists(leaves, lambda x: has_rounded_number(x.value)),
            transform(non_null, serialize_leaf),
        )

    return let(
        let(variant_leaves(text, KEY_END), serialize_if_lossless), validate_paths
    )


def has_rounded_number(variant: Column) -> Column:
    """Check whether a variant contains a number parsed as a double because it had an exponent or over 38 digits."""
    return schema_of_variant(variant).contains("DOUBLE")


def has_path_prefix_conflict(paths: Column) -> Column:
    """Check whether any path is a prefix of another. After sorting, only adjacent paths need to be compared."""

    def has_adjacent_conflict(sorted_paths: Column) -> Column:
        conflicts = F.filter(
            sorted_paths, lambda path, i: path.startswith(get(sorted_paths, i - 1))
        )
        return size(conflicts) > 0

    return let(sort_array(paths), has_adjacent_conflict)


def with_leaf_numbers(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Add `output_col` with the `field` and `value` of every number that is not inside an array.

    If a dotted key and a nested path resolve to the same field, the last one is used.
    """

    def to_pairs(leaves: _Leaves) -> Iterable[tuple[str, float]]:
        value_by_field = {".".join(keys): value for keys, value in leaves}
        return [
            (field, float(value))
            for field, value in value_by_field.items()
            if type(value) is RawNumber
        ]

    def extract_in_python(fallback_text: Column) -> Column:
        return _extract_leaves_with_udf(
            fallback_text, to_pairs, "field", "value", pa.float64()
        )

    numbers_sql = f"filter(_leaves, leaf -> {_VARIANT_TYPE} = 'number')"
    native_sql = f"transform({numbers_sql}, leaf -> struct(leaf.field AS field, double(leaf.value) AS value))"
    return _with_leaves(df, text, output_col, native_sql, extract_in_python)


def with_leaf_types(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Add `output_col` with the distinct (`field`, `json_type`) pairs."""

    def to_pairs(leaves: _Leaves) -> Iterable[tuple[str, str]]:
        return dict.fromkeys(
            (".".join(keys), _TYPE_NAMES[type(value)]) for keys, value in leaves
        )

    def extract_in_python(fallback_text: Column) -> Column:
        return _extract_leaves_with_udf(
            fallback_text, to_pairs, "field", "json_type", pa.string()
        )

    native_sql = f"transform(_leaves, leaf -> struct(leaf.field AS field, {_VARIANT_TYPE} AS json_type))"
    return _with_leaves(df, text, output_col, native_sql, extract_in_python)


def variant_leaves(text: Column, separator: str = ".") -> Column:
    """Extract the `field` and variant `value` of every leaf, or null for input that needs the Python fallback."""

    def build_nodes(prefix: Column, members: Column) -> Column:
        def build_node(entry: Column) -> Column:
            field = concat(prefix, entry.key)
            children = entry.value.try_cast("map<string, variant>")
            return struct(
                field.alias("field"),
                entry.value.alias("value"),
                children.alias("inner"),
            )

        return transform(map_entries(members), build_node)

    def expand_node(node: Column) -> Column:
        return coalesce(
            build_nodes(concat(node.field, lit(separator)), node.inner), array(node)
        )

    def flatten_one_level(nodes: Column) -> Column:
        has_objects = exists(nodes, lambda node: node.inner.isNotNull())
        return when(has_objects, flatten(transform(nodes, expand_node))).otherwise(
            nodes
        )

    def validate_leaves(nodes: Column) -> Column:
        has_unique_fields = size(array_distinct(nodes.field)) == size(nodes)
        return when(
            has_unique_fields & forall(nodes, lambda node: node.inner.isNull()), nodes
        )

    # The parser ignores anything after the first value, so append a sentinel to detect trailing content.
    sentinel = uuid.uuid4().hex
    parsed = try_parse_json(concat(lit("["), text, lit(f',"{sentinel}"]'))).try_cast(
        "array<variant>"
    )
    validated = F.filter(
        array(parsed), lambda pair: get(pair, 1).try_cast("string") == sentinel
    )
    nodes = build_nodes(lit(""), get(validated, 0)[0].try_cast("map<string, variant>"))
    for _ in range(_NATIVE_DEPTH - 1):
        nodes = let(nodes, flatten_one_level)
    return let(nodes, validate_leaves)


def _with_leaves(
    df: DataFrame,
    text: str,
    output_col: str,
    native_sql: str,
    fallback: Callable[[Column], Column],
) -> DataFrame:
    leaves_df = compute_once(df, "_leaves", variant_leaves(col(text)))
    return _apply_python_fallback(
        compute_once(leaves_df, "_native", expr(native_sql)).drop("_leaves"),
        text,
        output_col,
        fallback,
    )


def _apply_python_fallback(
    df: DataFrame, text: str, output_col: str, fallback: Callable[[Column], Column]
) -> DataFrame:
    """Use the Python fallback where `_native` is null. For all other rows, the UDF receives null."""
    fallback_text = when(col("_native").isNull(), col(text))
    return compute_once(
        df, output_col, coalesce("_native", fallback(fallback_text))
    ).drop("_native")


def _extract_leaves_with_udf(
    text: Column | str,
    to_pairs: Callable[[_Leaves], Iterable[tuple]],
    key_name: str,
    value_name: str,
    value_type: pa.DataType,
) -> Column:
    def json_leaves(texts: pa.Array) -> pa.Array:
        decoder = strict_decoder()
        pairs = []
        offsets = [0]
        null_mask = []
        for line in texts.to_numpy(zero_copy_only=False):
            document = decode_object(line, decoder)
            if document:
                pairs.extend(to_pairs(iter_leaves(document)))
            offsets.append(len(pairs))
            null_mask.append(document is None)
        columns = [
            _to_arrow_array([pair[0] for pair in pairs], pa.string()),
            _to_arrow_array([pair[1] for pair in pairs], value_type),
        ]
        entries = pa.StructArray.from_arrays(columns, names=[key_name, value_name])
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), entries, mask=pa.array(null_mask, pa.bool_())
        )

    return arrow_udf(
        json_leaves, f"array<struct<{key_name}: string, {value_name}: {value_type}>>"
    )(text)


def _format_leaf_value(value: Any) -> str:
    if isinstance(value, str):
        return value
    lines, stack = [], [value]
    while stack:
        value = stack.pop()
        if type(value) is list:
            stack += [
                element for element in reversed(value) if element is not None
            ] or [""]
        else:
            lines.append(value if isinstance(value, str) else encode(value))
    return "\n".join(lines)


def _to_arrow_array(values: list, value_type: pa.DataType) -> pa.Array:
    try:
        return pa.array(values, value_type)
    except UnicodeEncodeError:
        # JSON escapes can produce unpaired surrogates, which UTF-8 cannot encode. Replace them with '?', as Spark does.
        return pa.array(
            [value.encode(errors="replace").decode() for value in values], value_type
        )
