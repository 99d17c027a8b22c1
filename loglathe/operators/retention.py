"""Archive retention policies. These only flag expired rows in a file listing; nothing is deleted.

A listing has `file_name`, `modified` and `bytes`. Files are ordered newest first, then by name descending.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from loglathe.functions.time import HOUR, bucket_number
from loglathe.plans.windows import with_running_aggregate


def retain_by_size(files: DataFrame, keys: Sequence[str], max_bytes: int) -> DataFrame:
    """Add `running_bytes` per group and flag files as `expired` once it exceeds `max_bytes`."""
    totals_df = _running_total_newest_first(
        files, keys, "running_bytes", expr("coalesce(bytes, 0L)")
    )
    return totals_df.withColumn("expired", col("running_bytes") > max_bytes)


def retain_newest(files: DataFrame, keys: Sequence[str], max_files: int) -> DataFrame:
    """Add a 1-based `recency` rank per group and flag all but the newest `max_files` as `expired`."""
    ranked_df = _running_total_newest_first(files, keys, "recency", expr("1L"))
    return ranked_df.withColumns(
        {"recency": expr("int(recency)"), "expired": col("recency") > max_files}
    )


def _running_total_newest_first(
    files: DataFrame, keys: Sequence[str], target: str, value: Column
) -> DataFrame:
    order = [desc("modified"), desc("file_name")]
    return with_running_aggregate(
        files,
        target,
        F.sum,
        value,
        keys=keys,
        order=order,
        slice_by=-bucket_number("modified", HOUR),
    )
