"""Log collection monitoring queries: ingest volumes, parse failures and inactive sources."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, map_from_arrays

from loglathe.ingest.addresses import AddressStore
from loglathe.ingest.review import MessageReview
from loglathe.operators import inactivity
from loglathe.operators.catalogue import rules_from_messages
from loglathe.operators.combine import union_all, union_labelled
from loglathe.operators.patterns import extract
from loglathe.parsers.access import parse_access
from loglathe.parsers.app import parse_app
from loglathe.parsers.server_json import triage_server_json
from loglathe.parsers.syslog import parse_syslog
from loglathe.plans.lineage import scratch_folder
from loglathe.queries.processing import LOGINS_AND_JOBS
from loglathe.reports import operations
from loglathe.sinks.dead_letters import DeadLetterQueue, dead_letters
from loglathe.sources.tables import read_table

SAVED_PHRASE = "connection lost"
TOP_FAILED_LOGIN_ADDRESSES = 10

# Arrival timestamp column for each table.
ARRIVAL_TIME_COLUMNS = {
    "syslog_envelopes": "shipped_at",
    "server_json_lines": "read_at",
    "metric_snapshots": "polled_at",
}

_log = logging.getLogger(__name__)


def _read_raw_lines(spark: SparkSession, data_dir: str, *families: str) -> DataFrame:
    tables = {
        family: read_table(spark, data_dir, f"{family}_lines") for family in families
    }
    return union_labelled("family", tables).select(
        "family", "file_id", "line_no", "host", "message"
    )


def _read_arrivals(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    return union_all(
        read_table(spark, data_dir, name).withColumnRenamed(
            ARRIVAL_TIME_COLUMNS[name], "seen_at"
        )
        for name in tables
    )


def _parse_log_families(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "access": parse_access(read_table(spark, data_dir, "access_lines"), fields=()),
        "syslog": parse_syslog(read_table(spark, data_dir, "syslog_envelopes")),
        "app": parse_app(read_table(spark, data_dir, "app_lines")),
        "server_json": triage_server_json(
            read_table(spark, data_dir, "server_json_lines")
        ),
    }


def ingest_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, parsed, failed and dropped lines per log family and host."""
    return operations.ingest_accounting(_parse_log_families(spark, data_dir))


def dead_letter_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failed lines from all log families to one dead-letter queue and return them with the failure reason."""
    failed_lines = union_all(
        dead_letters(
            parsed, family, position="log_offset" if family == "syslog" else "line_no"
        )
        for family, parsed in _parse_log_families(spark, data_dir).items()
    )
    queue = DeadLetterQueue(spark, scratch_folder(spark, "dead-letters"))
    queue.add(failed_lines, "all")
    return queue.read().select(
        "family", "file_id", "position", "host", "reason", "original"
    )


def policy_stream_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the rows received for each dataset against the collection policy."""
    arrivals = _read_arrivals(spark, data_dir, "server_json_lines", "metric_snapshots")
    return operations.policy_audit(
        arrivals, read_table(spark, data_dir, "stream_policy")
    )


def silent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's last-seen time and flag hosts inactive for more than 14 days."""
    return inactivity.silent_sources(
        _read_arrivals(spark, data_dir, *ARRIVAL_TIME_COLUMNS)
    )


def arrival_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 99th percentile and maximum arrival lag of each day's hits."""
    return operations.arrival_lag(read_table(spark, data_dir, "web_hits"))


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps and duplicate deliveries for each shipped syslog file."""
    return operations.delivery_completeness(
        read_table(spark, data_dir, "syslog_envelopes")
    )


def message_phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search raw syslog, server and application lines for `SAVED_PHRASE`."""

    def search_table(table_name: str) -> DataFrame:
        return operations.search_phrase(
            read_table(spark, data_dir, table_name), SAVED_PHRASE
        )

    matches_by_family = {
        "syslog": search_table("syslog_envelopes")
        .drop("tags", "shipped_at")
        .distinct(),
        "server_text": search_table("server_text_lines"),
        "app": search_table("app_lines"),
    }
    return union_labelled("family", matches_by_family).selectExpr(
        "family",
        "file_id",
        "coalesce(log_offset, line_no) AS position",
        "host",
        "occurrences",
        "message",
    )


def address_trace_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all logs for lines containing one of the ten IP addresses with the most failed logins."""
    syslog = (
        read_table(spark, data_dir, "syslog_envelopes")
        .selectExpr(
            "'syslog' AS family", "file_id", "log_offset AS position", "host", "message"
        )
        .distinct()
    )
    other_logs = _read_raw_lines(
        spark, data_dir, "access", "server_json", "server_text", "app"
    )
    store = AddressStore(spark, scratch_folder(spark, "addresses"))
    store.add(syslog.union(other_logs), "all")
    failed_logins = extract(syslog, syslog["message"], LOGINS_AND_JOBS).filter(
        "outcome = 'failed' AND source_ip IS NOT NULL"
    )
    top_ip_counts = dict(
        failed_logins.groupBy("source_ip")
        .count()
        .orderBy(desc("count"), "source_ip")
        .take(TOP_FAILED_LOGIN_ADDRESSES)
    )
    result = store.search(list(top_ip_counts))
    _log.info(
        "the search read %d of %d lines (%.1f%%)",
        result.rows_read,
        result.rows_stored,
        100 * result.share_read,
    )
    failures_by_ip = map_from_arrays(
        lit(list(top_ip_counts)), lit(list(top_ip_counts.values()))
    ).cast("map<string, bigint>")
    return result.rows.withColumn(
        "failed_logins", failures_by_ip[col("address")]
    ).select(
        "address", "family", "file_id", "position", "failed_logins", "host", "message"
    )


def known_message_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches against known service log messages in each raw server and application line."""
    keys = ["family", "file_id", "line_no"]
    review = MessageReview(spark, scratch_folder(spark, "review"))
    rules = rules_from_messages(read_table(spark, data_dir, "log_records"))
    review.scan(
        _read_raw_lines(spark, data_dir, "server_text", "app"), rules, "all", keys
    )
    return review.verdicts().select(*keys, "matches", "rule_id")
