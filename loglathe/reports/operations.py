"""Operational reports for monitoring log collection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, floor, lit, regexp_extract

from loglathe.functions.text import phrase_count
from loglathe.functions.time import MICROS_PER_SECOND, micros_between, utc_date
from loglathe.operators.combine import union_labelled
from loglathe.operators.percentiles import exact_percentiles
from loglathe.operators.ranking import top_per_parent
from loglathe.plans.barrier import compute_once


def ingest_accounting(parsed_by_family: Mapping[str, DataFrame]) -> DataFrame:
    """Count received, parsed, failed and dropped lines per log family and host.

    Each input DataFrame is parser output with `host`, `failure` and, if the parser drops lines, `dropped`.
    """
    outcomes = {
        family: lines.selectExpr(
            "host",
            "failure",
            "dropped" if "dropped" in lines.columns else "false AS dropped",
        )
        for family, lines in parsed_by_family.items()
    }
    return (
        union_labelled("family", outcomes)
        .groupBy("family", "host")
        .agg(
            expr("count(*) AS received"),
            expr("count(failure) AS failed"),
            expr("count_if(dropped) AS dropped"),
        )
        .selectExpr(
            "family",
            "host",
            "received",
            "received - failed - dropped AS parsed",
            "failed",
            "dropped",
            "failed / received AS failure_rate",
        )
    )


def policy_audit(arrivals: DataFrame, policy: DataFrame) -> DataFrame:
    """Audit received rows, with `dataset`, `host` and `seen_at` columns, against the collection policy.

    Reports each dataset as enabled, disabled or unknown, including enabled datasets with no received rows.
    """
    dataset_stats = arrivals.groupBy(
        expr("coalesce(dataset, '(none)') AS dataset")
    ).agg(
        expr("count(*) AS received"),
        expr("count(DISTINCT host) AS hosts"),
        expr("max(seen_at) AS last_seen"),
    )
    return (
        dataset_stats.join(policy, "dataset", "full")
        .fillna(0, ["received", "hosts"])
        .selectExpr(
            "dataset",
            "CASE WHEN enabled THEN 'enabled' WHEN NOT enabled THEN 'disabled' ELSE 'unknown' END AS state",
            "received",
            "if(enabled, received, 0) AS kept",
            "hosts",
            "last_seen",
        )
    )


def arrival_lag(events: DataFrame, arrival_field: str = "ingested_at") -> DataFrame:
    """Compute daily arrival lag percentiles in whole seconds, as a basis for choosing a late-data threshold."""
    lag_seconds = floor(micros_between("ts", arrival_field) / MICROS_PER_SECOND)
    lags = events.select(utc_date("ts").alias("day"), lag_seconds.alias("lag"))
    return exact_percentiles(lags, ["day"], "lag", [50, 99, 100]).selectExpr(
        "day",
        "count AS events",
        "p50 AS p50_seconds",
        "p99 AS p99_seconds",
        "p100 AS max_seconds",
    )


def delivery_completeness(envelopes: DataFrame) -> DataFrame:
    """Count distinct lines, duplicate deliveries and missing bytes per shipped file.

    Line byte ranges should be contiguous, so `missing_bytes` detects gaps before the last delivered line.
    """
    line_bytes = expr("coalesce(octet_length(message), 0) + 1 AS size")
    return (
        envelopes.groupBy("host", "file_id", "log_offset", line_bytes)
        .count()
        .groupBy("host", "file_id")
        .agg(
            expr("count(*) AS lines"),
            expr("sum(count - 1) AS redelivered"),
            expr("max(log_offset + size) - sum(size) AS missing_bytes"),
        )
    )


def search_phrase(lines: DataFrame, phrase: str) -> DataFrame:
    """Return lines whose `message` contains the words of `phrase` consecutively, with an `occurrences` count."""
    return compute_once(lines, "occurrences", phrase_count("message", phrase)).filter(
        "occurrences > 0"
    )


def top_programs_by_messages(syslog: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each host's `top_n` programs by message count from parsed syslog lines.

    A line whose message starts with `message repeated N times:` counts as N messages.
    """
    repeat_count = regexp_extract(
        "message", r"\Amessage repeated (\d{1,9}) times:", 1
    ).try_cast("bigint")
    program_stats = (
        syslog.filter("failure IS NULL")
        .groupBy("logsource", "program")
        .agg(
            expr("count(*) AS lines"),
            F.sum(coalesce(repeat_count, lit(1))).alias("messages"),
            expr("count(DISTINCT pid) AS pids"),
            expr("max(ts) AS last_ts"),
        )
    )
    return top_per_parent(
        program_stats, ["logsource"], "program", "messages", top_n
    ).drop("position")
