"""Helpers shared by the tests."""

import math
import os
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loglathe import build_session


def local_session() -> SparkSession:
    """Create a local session in a time zone with daylight saving time to expose code that assumes UTC."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("loglathe-tests", "local[8]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps independent of the local time zone."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, optionally selecting the given SQL expressions."""
    return _table_to_tuples((df.selectExpr(*exprs) if exprs else df).toArrow())


def collect_multiset(df: DataFrame, *exprs: str) -> Counter:
    """Collect rows into a Counter, ignoring order but preserving duplicate counts."""
    return Counter(collect_tuples(df, *exprs))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-process DuckDB, with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        # Caching operators intermittently fail an internal assertion after a join on dictionary-encoded strings.
        connection.execute("SET enable_caching_operators = false")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats with a relative tolerance."""
    assert actual.column_names == expected.column_names
    actual_counts = Counter(_table_to_tuples(actual))
    expected_counts = Counter(_table_to_tuples(expected))
    extra_rows, missing_rows = (
        sorted(rows.elements(), key=_exact_match_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus {_summarize_rows(extra_rows)}, missing {_summarize_rows(missing_rows)}"
    mismatches = [
        (left, right)
        for left, right in zip(extra_rows, missing_rows)
        if not all(map(_is_close, left, right))
    ]
    assert not mismatches, f"found and expected: {_summarize_rows(mismatches)}"


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(*(map(_to_hashable, column.to_pylist()) for column in table.columns))
    )


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _exact_match_key(row: tuple) -> str:
    return repr(
        [value for value in row if not isinstance(value, (float, datetime))]
    ) + repr([value.timestamp() for value in row if isinstance(value, datetime)])


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _summarize_rows(rows: list) -> str:
    return f"{len(rows)} like {str(rows[:2])[:1200]}"
