"""Batch and streaming readers for Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loglathe.sources import schemas
from loglathe.sources.landing import LandingSource


@dataclass(frozen=True)
class ParquetRecords(LandingSource):
    """Streaming source for Parquet files. If `schema` is omitted, it is inferred from the existing files."""

    schema: str | None = None

    def record_schema(self, spark: SparkSession) -> str:
        return (
            self.schema
            or spark.read.parquet(self.path, recursiveFileLookup=True).schema.toDDL()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._reader(spark).schema(self.record_schema(spark)).parquet(self.path)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`, either a single Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` in batch mode."""
    return spark.read.load(
        table_path(data_dir, name), "parquet", schemas.TABLES.get(name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` as a stream, which also picks up files added later."""
    # A streaming source requires a directory or a glob. The braces make a glob, which can match a single file.
    return ParquetRecords(
        table_path(data_dir, f"{{{name}}}"), schemas.TABLES.get(name)
    ).stream(spark)
