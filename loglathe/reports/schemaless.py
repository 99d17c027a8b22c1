"""Flatten and profile JSON log lines without a predefined schema."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, inline

from loglathe.functions.json_leaves import with_leaf_types, with_leaf_values
from loglathe.parsers.failures import JSON_FAILURE


def merged_fields(lines: DataFrame) -> DataFrame:
    """Flatten each line's event to one row per `field`, with its `value` as a string.

    The event merges the collector's `event.dataset` and `host.name` with the line's JSON object, which takes
    precedence at any depth. A line that is not a JSON object yields `message` and `error.message` instead.
    """
    fallback_sql = _leaves_sql(
        {"message": "message", "error.message": f"'{JSON_FAILURE}'"}
    )
    metadata_sql = _leaves_sql({"event.dataset": "dataset", "host.name": "host"})
    return (
        with_leaf_values(lines, "message", "leaves")
        .withColumns(
            {
                "leaves": expr(f"coalesce(leaves, {fallback_sql})"),
                "stamps": expr(metadata_sql),
            }
        )
        .selectExpr(
            "file_id",
            "line_no",
            "inline(leaves || filter(stamps, s -> s.value IS NOT NULL AND NOT array_contains(leaves.field, s.field)))",
        )
    )


def _leaves_sql(field_exprs: dict[str, str]) -> str:
    leaves = (
        f"struct('{field}' AS field, {sql} AS value)"
        for field, sql in field_exprs.items()
    )
    return f"array({', '.join(leaves)})"


def field_census(lines: DataFrame) -> DataFrame:
    """Count lines per dataset, field and JSON type.

    `conflict` is true when a field has more than one non-null type.
    """
    field_window = Window.partitionBy("dataset", "field")
    return (
        with_leaf_types(lines, "message", "types")
        .select(expr("coalesce(dataset, '(none)') AS dataset"), inline("types"))
        .groupBy("dataset", "field", "json_type")
        .agg(expr("count(*) AS lines"))
        .withColumn(
            "conflict", expr("count_if(json_type != 'null')").over(field_window) > 1
        )
    )
