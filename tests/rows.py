"""Builders for small input DataFrames. All names, addresses and text in the tests are synthetic."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loglathe.sources import schemas
from tests.support import parse_utc

NOON = parse_utc("2015-05-12T12:00:00")


def _numbered(
    spark: SparkSession, schema: str, id_col: str, defaults: dict, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        [
            {id_col: row_id, **defaults, **row}
            for row_id, row in enumerate(rows, start=1)
        ],
        schema,
    )


def hits(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return _numbered(
        spark, schemas.HITS, "hit_id", {"ts": NOON, "ingested_at": NOON}, rows
    )


def log_records(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    defaults = {
        "ts": NOON,
        "service": "search",
        "host": "h",
        "cluster_name": "c",
        "log_level": "INFO",
    }
    return _numbered(spark, schemas.LOG_RECORDS, "record_id", defaults, rows)


def snapshots(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    defaults = {"host": "h", "dataset": "search.node_stats", "polled_at": NOON}
    return _numbered(spark, schemas.METRIC_SNAPSHOTS, "snapshot_id", defaults, rows)


def lines(
    spark: SparkSession, messages: Iterable[str | None], **overrides
) -> DataFrame:
    defaults = {
        "file_id": 1,
        "host": "h",
        "path": "/logs/a.log",
        "dataset": "search.server",
        "read_at": NOON,
    }
    rows = ({"message": text} for text in messages)
    return _numbered(
        spark, schemas.STAMPED_LINES, "line_no", defaults | overrides, rows
    )


def access_line(
    client: str = "10.0.0.1",
    time: str = "12/May/2015:10:00:01 +0200",
    request: str = "GET /a?x=1 HTTP/1.1",
    result: str = "200 512",
    tail: str = ' "-" "Browser/5.0"',
) -> str:
    return f'{client} - - [{time}] "{request}" {result}{tail}'
