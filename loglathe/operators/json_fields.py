"""Extract declared fields from JSON text with nested or dotted keys."""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    lit,
    ltrim,
    regexp_replace,
    when,
)

from loglathe.functions.sql import field_path, identifier
from loglathe.plans.barrier import compute_once


@dataclass(frozen=True)
class JsonKind:
    """The type to decode a field as, and a SQL template that converts the decoded value, `{0}`, to the result.

    A variant cannot contain duplicate keys. `salvage` is fallback SQL that builds one from such a value's JSON, `{0}`.
    """

    decoded_as: str
    result: str
    salvage: str | None = None


# Any value, as a string.
TEXT = JsonKind("string", "{0}")
# A string, or the elements of an array joined with newlines.
LINES = JsonKind(
    "variant",
    r"coalesce(array_join(try_variant_get({0}, '$', 'array<string>'), '\n'), string({0}))",
    salvage=r"cast(if({0} LIKE '[%', array_join(from_json({0}, 'array<string>'), '\n'), {0}) AS variant)",
)
# Only a JSON number, or only a JSON string; values of other types are treated as missing.
NUMBER = JsonKind(
    "variant",
    "if(schema_of_variant({0}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({0} AS double))",
)
STRING = JsonKind("variant", "if(schema_of_variant({0}) = 'STRING', string({0}), NULL)")

# `from_json` ignores anything after the first value and returns partial results for truncated input.
# The text is therefore parsed as the first of two array elements: it is a single complete value if and
# only if the second element is the random sentinel, which the input cannot predict.
_ITEMS = "_loglathe_items"
_END = f"_end_{uuid.uuid4().hex}"
_MISFIT = "_misfit"
_BEFORE = f'{{"{_ITEMS}":['
_AFTER = f',{{"{_END}":true}}]}}'
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _MISFIT,
}

_UP_TO_NEXT_NUMBER = r'\G((?:"[^"\\]*(?:\\.[^"\\]*)*+"|[^"\d-]+)*+)'
_JSON_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,\]}])"


def decode_json(
    df: DataFrame,
    text: Column,
    target: str,
    fields: Mapping[str, JsonKind],
    dotted_keys: bool = True,
    verbatim_numbers: bool = False,
) -> DataFrame:
    """Add the struct column `target`, with one field per dotted path in `fields`.

    It is null where `text` is not exactly one JSON object. For duplicate keys the last value wins, and
    null is treated as missing. With `dotted_keys`, `{"a.b": 1}` also populates `a.b` and takes precedence
    over `{"a": {"b": 2}}`. `verbatim_numbers` reads every number as a string, so that `1.50` does not
    become `1.5`, at the cost of an extra pass over the text.
    """
    key_paths = {
        path: _spellings(path) if dotted_keys else [tuple(path.split("."))]
        for path in fields
    }
    decoded_types = {
        keys: fields[path].decoded_as for path in fields for keys in key_paths[path]
    }
    body = (
        regexp_replace(text, _UP_TO_NEXT_NUMBER + _JSON_NUMBER, '$1"$2"')
        if verbatim_numbers
        else text
    )
    wrapped = when(
        ltrim(text, lit(" \t\r\n")).startswith("{"),
        concat(lit(_BEFORE), body, lit(_AFTER)),
    )

    # A corrupt record has either a syntax error or a scalar where the schema expects an object. Only these
    # rare rows are reparsed, reading the objects at each depth as strings. This distinguishes the two cases
    # and shows where a scalar has overwritten an earlier object with the same key.
    matches_schema = f"_parsed.{_MISFIT} IS NULL"
    reparsed_columns = {}
    for depth in range(1, max([2, *map(len, decoded_types)])):
        object_types = {
            keys[:depth]: "string" for keys in decoded_types if len(keys) > depth
        }
        reparsed_columns[f"_depth{depth}"] = when(
            ~expr(matches_schema), _parse(wrapped, object_types)
        )
    fallbacks = {
        keys: kind.salvage
        for path, kind in fields.items()
        if kind.salvage
        for keys in key_paths[path]
    }
    if fallbacks:
        reparsed_columns["_as_text"] = when(
            ~expr(matches_schema), _parse(wrapped, dict.fromkeys(fallbacks, "string"))
        )
    parsed_df = df.withColumn("_parsed", _parse(wrapped, decoded_types)).withColumns(
        reparsed_columns
    )

    def build_value_sql(keys: tuple[str, ...]) -> str:
        value = f"get(_parsed.{_ITEMS}, 0).{field_path(keys)}"
        if keys in fallbacks:
            raw = f"get(_as_text.{_ITEMS}, 0).{field_path(keys)}"
            needs_fallback = f"{raw} IS NOT NULL AND try_parse_json({raw}) IS NULL AND NOT {raw} <=> string({value})"
            value = f"if({needs_fallback}, {fallbacks[keys].format(raw)}, {value})"
        parents = (
            f"get(_depth{depth}.{_ITEMS}, 0).{field_path(keys[:depth])}"
            for depth in range(1, len(keys))
        )
        is_overwritten = " OR ".join(
            f"NOT startswith({parent}, '{{')" for parent in parents
        )
        return f"if({is_overwritten}, NULL, {value})" if is_overwritten else value

    struct_fields = []
    for path, kind in fields.items():
        candidates = ", ".join(map(build_value_sql, key_paths[path]))
        struct_fields.append(
            f"{kind.result.format(f'coalesce({candidates})')} AS {identifier(path)}"
        )
    is_complete = f"size(_parsed.{_ITEMS}) = 2 AND get(_parsed.{_ITEMS}, 1).{_END}"
    value = expr(
        f"if({is_complete} AND _depth1.{_MISFIT} IS NULL, struct({', '.join(struct_fields)}), NULL)"
    )
    return compute_once(parsed_df, target, value).drop("_parsed", *reparsed_columns)


def _spellings(path: str) -> list[tuple[str, ...]]:
    """Return every sequence of nested keys that flattens to `path`, least nested first."""

    def iter_splits(names: list[str]) -> Iterator[tuple[str, ...]]:
        yield (".".join(names),)
        for index in range(len(names) - 1, 0, -1):
            yield from (
                (".".join(names[:index]), *rest) for rest in iter_splits(names[index:])
            )

    return sorted(iter_splits(path.split(".")), key=len)


def _parse(wrapped: Column, types: Mapping[tuple[str, ...], str]) -> Column:
    element_type = _struct_type({**types, (_END,): "boolean"})
    return from_json(
        wrapped, f"struct<{_ITEMS}: array<{element_type}>, {_MISFIT}: string>", _STRICT
    )


def _struct_type(types: Mapping[tuple[str, ...], str]) -> str:
    struct_fields = []
    for key in dict.fromkeys(keys[0] for keys in types):
        child_types = {
            keys[1:]: data_type for keys, data_type in types.items() if keys[0] == key
        }
        if () in child_types and len(child_types) > 1:
            raise ValueError(f"{key} is declared both as a value and as an object")
        struct_fields.append(
            f"{identifier(key)}: {child_types.get(()) or _struct_type(child_types)}"
        )
    return f"struct<{', '.join(struct_fields)}>"
