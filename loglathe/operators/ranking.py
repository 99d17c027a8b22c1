"""Top-k ranking and pagination. Ties are broken by ascending key for deterministic results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc, row_number


def _rank_order(metric: str, key: str, descending: bool) -> list[Column | str]:
    return [desc(metric) if descending else asc_nulls_last(metric), key]


def top_k(
    df: DataFrame, key: str, metric: str, k: int, descending: bool = True
) -> DataFrame:
    """Return the top `k` rows by `metric`."""
    return df.orderBy(*_rank_order(metric, key, descending)).limit(k)


def top_per_parent(
    df: DataFrame,
    parent_keys: Sequence[str],
    key: str,
    metric: str,
    k: int,
    descending: bool = True,
) -> DataFrame:
    """Return the top `k` rows per `parent_keys` group, with a 1-based `position`.

    Spark applies the limit within each task before the shuffle, so even a heavily skewed
    group sends few rows to the task that ranks it.
    """
    window = Window.partitionBy(*parent_keys).orderBy(
        *_rank_order(metric, key, descending)
    )
    return df.withColumn("position", row_number().over(window)).filter(
        f"position <= {k:d}"
    )


def paginate(
    df: DataFrame, order: Sequence[Column | str], page: int, page_size: int = 10
) -> DataFrame:
    """Return the given 0-based page of the sorted rows, with each row's 1-based overall `position`."""
    if page < 0 or page_size < 1:
        raise ValueError("pages are numbered from 0 and hold at least one row")
    offset = page * page_size
    page_df = df.orderBy(*order).offset(offset).limit(page_size)
    # A sorted limit produces a single partition, so row IDs are consecutive from 0.
    return page_df.selectExpr(
        f"monotonically_increasing_id() + {offset + 1:d} AS position", "*"
    )
