"""Event storage that keeps raw lines and step versions, so history can be backfilled with a newer step list."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, struct, when

from loglathe.functions.time import utc_date
from loglathe.operators.combine import union_all
from loglathe.operators.steps import Steps, run_steps
from loglathe.sinks.event_table import BY_DAY, EventTable, rebalance
from loglathe.sources.log_files import LINE_COLUMNS
from loglathe.storage import LOAD_COLUMN

PARTS_PER_COMMIT = 2000


@dataclass(frozen=True)
class StepList:
    """Steps that transform raw lines into events with a `ts` column. A higher `version` supersedes a lower one."""

    version: int
    steps: Steps


class ReprocessableEvents:
    """A date-partitioned `table` that stores each event with its `raw` line, ingest metadata and `steps_version`.

    As with any load, a new version may add columns and widen numeric types.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = EventTable(spark, path)

    def load(self, lines: DataFrame, step_list: StepList, load_id: str) -> None:
        """Append events built from raw lines with ingest metadata, unless the load already exists under any version."""
        events = _apply_step_list(
            lines.select(struct(*LINE_COLUMNS, "dataset", "read_at").alias("raw")),
            step_list,
        )
        audit_cols = {
            "reprocessed": lit(False),
            "changed": array().cast("array<string>"),
        }
        self.table.append(events.withColumns(audit_cols), load_id)

    def backfill(
        self,
        step_list: StepList,
        tracked_cols: Sequence[str] = (),
        parts_per_commit: int = PARTS_PER_COMMIT,
    ) -> int:
        """Reprocess events of older versions from their raw lines and return the number of parts replaced.

        These events are flagged as `reprocessed`, and `changed` lists the `tracked_cols` whose values differ.
        Only the date partitions of loads with outdated events are rewritten. Each job rewrites `parts_per_commit`
        parts and commits them atomically, so an interrupted backfill resumes where it left off.
        """
        is_outdated = col("steps_version") < step_list.version
        outdated_parts = sorted(
            self.table.parts_holding(is_outdated), key=lambda part: part.partition
        )
        changed_names = (
            when(~col(name).eqNullSafe(col("_before")[name]), name)
            for name in sorted(tracked_cols)
        )
        audit_cols = {
            "reprocessed": lit(True),
            "changed": array_compact(array(*changed_names)).cast("array<string>"),
        }
        for start in range(0, len(outdated_parts), parts_per_commit):
            parts = outdated_parts[start : start + parts_per_commit]
            stored = self.table.read_parts(parts)
            old_values = struct(
                *(
                    name if name in stored.columns else lit(None).alias(name)
                    for name in tracked_cols
                )
            )
            outdated_events = stored.filter(is_outdated).select(
                "raw", LOAD_COLUMN, old_values.alias("_before")
            )
            reprocessed = (
                _apply_step_list(outdated_events, step_list)
                .withColumns(audit_cols)
                .drop("_before")
            )
            self.table.check(reprocessed.drop(LOAD_COLUMN).schema)
            events = union_all([stored.filter(~is_outdated), reprocessed])
            self.table.swap_in(self.table.rewrite(parts, rebalance(events, BY_DAY)))
        return len(outdated_parts)

    def read(self) -> DataFrame:
        """Return the current events."""
        return self.table.read().drop(LOAD_COLUMN)


def _apply_step_list(df: DataFrame, step_list: StepList) -> DataFrame:
    events = run_steps(df.select("*", "raw.*"), step_list.steps).drop("original")
    event_date = utc_date(coalesce("ts", "raw.read_at"))
    return events.withColumns(
        {"steps_version": lit(step_list.version), "event_date": event_date}
    )
