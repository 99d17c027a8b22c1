"""Ingestion of JSON logs without a declared schema, preserving all fields."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_json, try_parse_json, when

from loglathe.functions.json_leaves import has_rounded_number
from loglathe.functions.time import utc_date
from loglathe.ingest.job import TableIngest
from loglathe.operators.open_events import (
    OpenStep,
    copy,
    decode,
    expand_dots,
    join_array,
    remove,
    run_open_steps,
)
from loglathe.parsers.server_json import DEFAULT_SERVICE, ORIGIN_KEYS
from loglathe.plans.barrier import compute_once
from loglathe.sources.log_files import LINE_COLUMNS

# Normalize keys from older server versions to the field paths used by newer ones.
SERVER_STEPS = (
    decode("original"),
    expand_dots(),
    join_array("error.stack_trace"),
    copy("level", "log.level"),
    *(copy(key, f"{DEFAULT_SERVICE}.{key}") for key in ORIGIN_KEYS.values()),
    remove("cluster", "node", "level", "component"),
)


def parse_events(
    lines: DataFrame, steps: Sequence[OpenStep] = SERVER_STEPS
) -> DataFrame:
    """Apply `steps` to each line, returning the raw `original`, the parsed `event`, its `fields` and `event_date`.

    Each event is initialized with the collector's `event.dataset` and `host.name`. The output schema is independent
    of the payloads, so later loads can add fields or change the types of existing ones.
    """
    raw = lines.select(*LINE_COLUMNS, "dataset", "read_at").withColumnRenamed(
        "message", "original"
    )
    metadata = {"event.dataset": col("dataset"), "host.name": col("host")}
    return run_open_steps(raw, metadata, steps).withColumn(
        "event_date", utc_date("read_at")
    )


def convert_events_to_variant(events: DataFrame) -> DataFrame:
    """Convert `event` from `parse_events` to a variant, so `variant_get` can extract fields without reparsing.

    The rare events that a variant cannot represent, or only with numeric rounding, keep their text in `exact_json`.
    """
    parsed = compute_once(
        events.withColumnRenamed("event", "exact_json"),
        "event",
        try_parse_json("exact_json"),
    )
    is_inexact = coalesce(has_rounded_number(col("event")), lit(True))
    return parsed.withColumn("exact_json", when(is_inexact, col("exact_json")))


def event_json() -> Column:
    """Return the full event as a JSON string for rows produced by `convert_events_to_variant`."""
    return coalesce("exact_json", to_json("event"))


@dataclass(frozen=True)
class SchemalessIngest(TableIngest):
    """Ingests JSON lines as nested events in a variant column, preserving every field the steps do not modify."""

    table_name = "json_events"

    steps: Sequence[OpenStep] = SERVER_STEPS

    def transform(self, records: DataFrame) -> DataFrame:
        return convert_events_to_variant(parse_events(records, self.steps))
