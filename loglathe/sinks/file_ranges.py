"""Min/max statistics on the search field of each rewritten file, used to skip files during lookups.

The ranges are stored as a small Parquet table inside the folder they describe, so both are committed together.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import DataType, StructType

from loglathe.plans.joins import row_bytes
from loglathe.session import configured
from loglathe.storage import Location

_RANGES_FOLDER = "_ranges"
# Spark returns paths as URIs, where a plus sign is literal and must not be decoded as a space.
_PATH_SEGMENTS_SQL = "split(url_decode(replace(_metadata.file_path, '+', '%2B')), '/')"


def write_ranges(
    spark: SparkSession, folder: Location, schema: StructType, field: str, depth: int
) -> None:
    """Write statistics for the files `depth` partition levels below `folder`."""
    df = spark.read.schema(schema).parquet(folder.path)
    values_df = df.select(struct("_metadata.file_path"), field, row_bytes(df)).toDF(
        "_metadata", "value", "memory"
    )
    agg_exprs = (
        "count(*) AS rows",
        "sum(memory) AS memory",
        "min(value) AS least",
        "max(value) AS greatest",
    )
    ranges_df = values_df.groupBy("_metadata").agg(*map(expr, agg_exprs))
    partition = f"array_join(slice({_PATH_SEGMENTS_SQL}, {-depth - 1}, {depth}), '/') AS partition"
    stats_df = ranges_df.selectExpr(
        partition,
        f"element_at({_PATH_SEGMENTS_SQL}, -1) AS name",
        "* EXCEPT (_metadata)",
    )
    # Spark uses sort-based aggregation for the minimum of a string column, so limit each task to one file.
    with configured(spark, {"spark.sql.files.openCostInBytes": "1t"}):
        stats_df.write.parquet((folder / _RANGES_FOLDER).path)


def has_ranges(folder: Location) -> bool:
    return (folder / _RANGES_FOLDER).exists()


def read_ranges(
    spark: SparkSession, folders: Sequence[Location], data_type: DataType
) -> DataFrame:
    """Read per-file statistics: `folder_name`, `partition`, `name`, `rows`, and the `least` and `greatest` values.

    `memory` is the sum of the file's `row_bytes`, or null if it was not recorded.
    """
    schema = StructType.fromDDL(
        "partition string, name string, rows bigint, memory bigint"
    )
    schema = schema.add("least", data_type).add("greatest", data_type)
    paths = [(folder / _RANGES_FOLDER).path for folder in folders]
    ranges_df = spark.read.load(paths, "parquet", schema, recursiveFileLookup=True)
    return ranges_df.selectExpr(
        f"element_at({_PATH_SEGMENTS_SQL}, -3) AS folder_name", "*"
    )
