"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, transform

from loglathe.functions.sql import identifier


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the new column `name`, evaluating `value` exactly once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression, which
    repeats a JSON parse or regex match for every field the filter reads. Generator output is
    not inlined, so the value is passed through a single-element `explode`.
    This adds no shuffle and works on streams; filters on other columns are still pushed down.
    """
    # Compute the value in a separate projection, where subexpression elimination applies.
    return df.withColumn("_once", value).selectExpr(
        "* EXCEPT (_once)", f"explode(array(_once)) AS {identifier(name)}"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if `body` uses it repeatedly or in a loop."""
    return transform(array(value), body)[0]
