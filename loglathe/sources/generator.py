"""Synthetic data for load testing a write path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loglathe.plans.parallelism import spread

RUN_LENGTH = 10_000


def create_lines_df(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """Create a DataFrame from `lines` with the columns `line_no` (1-based) and `message`."""
    return spark.createDataFrame(
        list(enumerate(lines, start=1)), "line_no bigint, message string"
    )


def generate_lines(
    spark: SparkSession, lines: DataFrame | Sequence[str], count: int
) -> DataFrame:
    """Repeat each line of a DataFrame or list `count` times, adding a 0-based `sequence` column.

    Large counts are split into chunks and distributed across the cluster, even for a single input line.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    lines_df = lines if isinstance(lines, DataFrame) else create_lines_df(spark, lines)
    chunks_df = lines_df.selectExpr(
        "*", f"explode(sequence(0L, {count - 1:d}L, {RUN_LENGTH}L)) AS _first"
    )
    if count > RUN_LENGTH:
        chunks_df = spread(chunks_df)
    sequence_expr = f"explode(sequence(_first, least(_first + {RUN_LENGTH}, {count:d}L) - 1)) AS sequence"
    return chunks_df.selectExpr("*", sequence_expr).drop("_first")
