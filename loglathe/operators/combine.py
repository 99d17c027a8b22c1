"""Helpers for unioning multiple DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_all`, but prepend `label_column` with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
