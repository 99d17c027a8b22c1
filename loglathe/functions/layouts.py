"""Layouts that format log records for export.

A record has the columns `record_id`, `ts`, `log_level`, `logger`, `cluster_name`, `node_name`, `marker`,
`message`, `opaque_id` and `stack_trace` (an array of lines).
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    from_json,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    when,
)

from loglathe.functions.sql import identifier
from loglathe.functions.text import pad_right, upper_case
from loglathe.functions.time import iso_text
from loglathe.plans.barrier import compute_once

Layout = Callable[[], Column]

LEVEL_WIDTH = 5
LOGGER_WIDTH = 25

# Maps each column to its key and data type in the JSON layout.
JSON_KEYS = {
    "record_id": ("record_id", "bigint"),
    "ts": ("@timestamp", "timestamp"),
    "log_level": ("level", "string"),
    "logger": ("component", "string"),
    "cluster_name": ("cluster.name", "string"),
    "node_name": ("node.name", "string"),
    "message": ("message", "string"),
    "opaque_id": ("x-opaque-id", "string"),
    "stack_trace": ("error.stack_trace", "array<string>"),
}

# JSON allows these characters unescaped, but some readers treat them as line terminators.
_UNICODE_LINE_BREAKS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


def abbreviate_logger(logger: Column | str) -> Column:
    """Abbreviate every segment of a dotted logger name except the last to its first character, e.g. `o.e.Node`."""
    return regexp_replace(logger, r"\G([^.]?+)[^.]*+\.", "$1.")


def server_text() -> Column:
    """`[2015-05-01T10:00:01,042][INFO ][o.e.Node                 ] [node] message`"""
    logger = pad_right(abbreviate_logger(expr("coalesce(logger, '')")), LOGGER_WIDTH)
    return _format_bracketed_line(
        iso_text("ts", ",", ""),
        logger,
        expr("concat_ws('', ' [', node_name, ']', marker)"),
    )


def app_text() -> Column:
    """`[2015-05-01T10:00:01.042+00:00][INFO ][plugins.reports] message`"""
    return _format_bracketed_line(iso_text("ts", ".", "+00:00"), col("logger"))


def _format_bracketed_line(
    timestamp: Column, logger: Column, *extra_fields: Column
) -> Column:
    """Build the line format shared by both text layouts.

    Nulls render as empty strings, and the stack trace follows on separate lines.
    """
    level = pad_right(upper_case("log_level"), LEVEL_WIDTH)
    separator = lit("][")
    prefix_parts = [lit("["), timestamp, separator, level, separator, logger, lit("]")]
    header = concat_ws("", *prefix_parts, *extra_fields, lit(" "), "message")
    return concat_ws("\n", header, "stack_trace")


def json_line() -> Column:
    """Format a record as a single-line JSON object, omitting null fields."""
    fields = (
        (iso_text(column) if column == "ts" else expr(column)).alias(key)
        for column, (key, _) in JSON_KEYS.items()
    )
    line = to_json(struct(*fields), {"ignoreNullFields": "true"})
    for character in _UNICODE_LINE_BREAKS:
        line = replace(line, lit(character), lit(f"\\u{ord(character):04x}"))
    return line


def layout_by(field: str, layouts: Mapping[str, Layout], default: Layout) -> Column:
    """Format each record with the layout mapped to its `field` value, falling back to `default`."""
    line = default()
    for layout in dict.fromkeys(layouts.values()):
        if layout is not default:
            values = [
                value
                for value, mapped_layout in layouts.items()
                if mapped_layout is layout
            ]
            line = when(col(field).isin(values), layout()).otherwise(line)
    return line


def parse_json_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the `json_line` output in the `line` column and add the record's fields as columns."""
    schema = ", ".join(
        f"{identifier(key)} {data_type}" for key, data_type in JSON_KEYS.values()
    )
    columns = (
        f"_record.{identifier(key)} AS {column}"
        for column, (key, _) in JSON_KEYS.items()
    )
    return (
        compute_once(lines_df, "_record", from_json("line", schema))
        .selectExpr("*", *columns)
        .drop("_record")
    )
