"""Queries that transform events with pipelines of processing steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loglathe.functions.tags import has_tag
from loglathe.functions.time import http_time, iso8601, unix_millis, utc_date
from loglathe.operators.json_fields import NUMBER, STRING, TEXT, decode_json
from loglathe.operators.patterns import PatternSet
from loglathe.operators.processors import (
    AddTags,
    Copy,
    DecodeJson,
    Drop,
    Extract,
    ParseDate,
    Remove,
    Rename,
    Set,
    Template,
)
from loglathe.operators.routing import Routes
from loglathe.operators.steps import run_steps
from loglathe.plans.lineage import scratch_folder
from loglathe.sinks.event_table import EventTable
from loglathe.sinks.warehouse import Warehouse
from loglathe.sources.tables import read_table

LOGINS_AND_JOBS = PatternSet(
    [
        "%{LOGIN} for unknown user %{PEER}",
        "%{LOGIN} for %{PEER}",
        "job %{TOKEN:subject} finished in %{NUMBER:seconds:double} s",
        "%{LOGIN}",
    ],
    parts={
        "LOGIN": "login %{LETTERS:outcome}",
        "PEER": "%{TOKEN:subject} from %{TOKEN:source_ip} port %{DIGITS:port:int}",
    },
)

NESTED_FIELD_RENAMES = (
    Rename("clientip", "client.ip", ignore_missing=True),
    Rename("response", "http.status", ignore_missing=True),
    Rename("useragent.os", "client.os", ignore_missing=True),
    Copy("geoip.country_name", "client.place", ignore_empty=True),
    Copy("geoip.city_name", "client.place", ignore_empty=True),
    Set("auth", "anonymous", override=False),
    Set("service.type", "web"),
    Template("summary", "{{verb}} {{request}} -> {{http.status}}"),
    Remove(["geoip", "useragent"]),
)

_NODE_STATS = "dataset = 'search.node_stats'"
SNAPSHOT_STEPS = (
    DecodeJson(
        "payload",
        {"jvm.heap_used_pct": NUMBER, "indexing.total": NUMBER, "status": STRING},
        target="answer",
        dotted_keys=False,
        name="decode",
    ),
    Copy(
        "answer.jvm.heap_used_pct",
        "heap_pct",
        name="heap",
        when=_NODE_STATS,
        on_failure=[Set("tag", "no_heap")],
    ),
    Copy("answer.indexing.total", "indexed", name="count", when=_NODE_STATS),
    Copy("answer.status", "status", name="status", ignore_failure=True),
    Set("completed", True, name="finish"),
)
ON_SNAPSHOT_FAILURE = (
    Set("completed", False),
    Template("error_message", "step {{_failure.step}} failed"),
)


def pattern_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract login and job completion fields from raw syslog messages."""
    step = Extract(
        "message", LOGINS_AND_JOBS, pattern_target="pattern_no", ignore_failure=True
    )
    events = run_steps(read_table(spark, data_dir, "syslog_envelopes"), [step])
    return events.select(
        "file_id",
        "log_offset",
        "pattern_no",
        "outcome",
        "subject",
        "source_ip",
        "port",
        "seconds",
    )


def date_parse_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp of each JSON server line and report which of three formats matched."""
    lines = read_table(spark, data_dir, "server_json_lines")
    raw_timestamps = (
        decode_json(
            lines,
            lines["message"],
            "payload",
            {"@timestamp": TEXT},
            verbatim_numbers=True,
        )
        .filter("payload IS NOT NULL")
        .selectExpr("file_id", "line_no", "payload.`@timestamp` AS raw_time")
    )
    formats = [iso8601(max_fraction_digits=6), unix_millis(), http_time()]
    step = ParseDate(
        "raw_time", formats, format_target="time_format", ignore_failure=True
    )
    return run_steps(raw_timestamps, [step]).select(
        *raw_timestamps.columns, "time_format", "ts"
    )


def field_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the hits table to a nested schema and return the modified fields from the new table."""
    migrated_table = EventTable(
        spark, scratch_folder(spark, "migrated-hits"), partition_by=()
    )
    migrated_table.append(
        run_steps(read_table(spark, data_dir, "web_hits"), NESTED_FIELD_RENAMES),
        "migration",
    )
    modified_fields = (
        "client.ip",
        "client.os",
        "client.place",
        "http.status",
        "auth",
        "service.type",
        "summary",
    )
    return migrated_table.read().selectExpr(
        "hit_id", *(f"{path} AS {path.replace('.', '_')}" for path in modified_fields)
    )


def step_failure_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract key metrics from snapshots, handling, ignoring or recording failures as configured per step."""
    events = run_steps(
        read_table(spark, data_dir, "metric_snapshots"),
        SNAPSHOT_STEPS,
        ON_SNAPSHOT_FAILURE,
    )
    return events.select(
        "snapshot_id",
        "heap_pct",
        "tag",
        "indexed",
        "status",
        "completed",
        "error_message",
    )


def tag_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag syslog lines and route them to the `alerts`, `security` and `general` tables."""
    envelopes = read_table(spark, data_dir, "syslog_envelopes")
    steps = [
        Drop(when=has_tag("debug")),
        AddTags(["monitoring"]),
        AddTags(["auth"], when="contains(message, 'login')"),
        AddTags(
            ["alert"],
            when=has_tag("auth") & has_tag("prod") & col("message").contains("failed"),
        ),
    ]
    routes = Routes(
        "general",
        {"alerts": has_tag("alert"), "security": has_tag("auth") | has_tag("audit")},
    )
    events = routes.assign(run_steps(envelopes, steps)).withColumn(
        "event_date", utc_date("shipped_at")
    )
    warehouse = Warehouse(spark, scratch_folder(spark, "routes"))
    warehouse.append_routed(events, routes.names, "all")
    return warehouse.scan(label="route").select(
        "file_id", "log_offset", "tags", "route"
    )
