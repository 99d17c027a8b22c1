"""Logical deletes for event tables, which take effect for all readers at once.

No files are physically deleted. Old folders are listed by `EventTable.replaced_paths` and stay readable through
earlier commits until a cleanup job deletes them. Load IDs stay recorded, so retrying a load does not restore events.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from loglathe.sinks.event_table import BY_DAY, EventTable, StagedRewrite, rebalance
from loglathe.sinks.manifest import Part

PARTS_PER_COMMIT = 2000


def expire_days(table: EventTable, cutoff: date) -> int:
    """Drop date partitions before `cutoff` without opening data files; return the number of parts removed.

    Events with a null date are kept. Late-arriving events are stored as usual and removed by the next expiry.
    """
    schema = table.schema()
    if BY_DAY[0] not in table.manifest.head().partition_by:
        raise ValueError(f"{table.folder.path} is not split by {BY_DAY[0]}")
    expired = [
        part
        for part in table.parts()
        if (day := _parse_partition_date(part)) and day < cutoff
    ]
    if expired:
        table.swap_in(StagedRewrite(schema, (), expired))
    return len(expired)


def remove_events(
    table: EventTable, condition: Column, parts_per_commit: int = PARTS_PER_COMMIT
) -> int:
    """Delete the events matching `condition`, such as those of one client; return the number of parts rewritten.

    Events where the condition is null are kept. Only parts with a match are rewritten, `parts_per_commit` at a time,
    so an interrupted delete resumes where it left off. Concurrently appended loads are not covered.
    """
    affected = sorted(table.parts_holding(condition), key=lambda part: part.partition)
    for start in range(0, len(affected), parts_per_commit):
        parts = affected[start : start + parts_per_commit]
        remaining_df = table.read_parts(parts).filter(~coalesce(condition, lit(False)))
        table.swap_in(
            table.rewrite(
                parts, rebalance(remaining_df, table.manifest.head().partition_by)
            )
        )
    return len(affected)


def _parse_partition_date(part: Part) -> date | None:
    """Parse a part's date, or None if null. Clamp years outside Python's range, which Spark writes signed or as 0."""
    value = dict(segment.split("=", 1) for segment in part.partition.split("/"))[
        BY_DAY[0]
    ]
    if value.startswith(("-", "0000")):
        return date.min
    if value.startswith("+"):
        return date.max
    return date.fromisoformat(value) if value[0].isdigit() else None
