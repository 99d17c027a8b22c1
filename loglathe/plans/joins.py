"""Size-aware broadcast join helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType, BinaryType, StringType

from loglathe.functions.sql import identifier
from loglathe.plans.lineage import materialize

BROADCAST_LIMIT_SETTING = "spark.loglathe.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20

_BYTES_PER_ROW = 48
_BYTES_PER_FIELD = 8


def row_bytes(df: DataFrame) -> Column:
    """Estimate the memory each row of `df` uses in a hash table or sort, in bytes."""
    size_exprs = [str(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.schema))]
    for field in df.schema:
        is_nested = not isinstance(field.dataType, AtomicType)
        if is_nested or isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(
                f"coalesce(octet_length(string({identifier(field.name)})), 0)"
            )
    return expr(" + ".join(size_exprs))


def measure_bytes(df: DataFrame) -> int:
    """Return the sum of `row_bytes` over all rows."""
    return df.select(F.sum(row_bytes(df))).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and mark it for broadcast if its measured size is within the limit.

    By default, Spark learns the size of a derived table only after it has also shuffled the other
    side. Above the limit, a sort-merge join is used and adaptive execution splits skewed partitions.
    That also needs a hint, since Spark can severely underestimate the size of a derived table.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if measure_bytes(materialized_df) <= limit
        else materialized_df.hint("merge")
    )
