"""Time travel and change feed queries for event tables.

Both are derived from the commit records and the folders they reference, so history is only available until a
cleanup job deletes the folders listed by `EventTable.replaced_paths`.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from loglathe.operators.combine import union_labelled
from loglathe.sinks.event_table import EventTable
from loglathe.sinks.manifest import Commit, Part

SIGN_COLUMN = "_sign"

_COMMITS_SCHEMA = "commit bigint, made_at timestamp, kind string, load string, parts_added int, parts_removed int"


class HistoryUnavailableError(FileNotFoundError):
    """Raised when files referenced by an earlier commit have been deleted."""


def recent_commits(table: EventTable, count: int = 50) -> DataFrame:
    """Return the last `count` commits, newest first. Their `kind` is create, load, compact, rewrite or remove."""
    head_number = table.manifest.head().number
    rows = []
    for commit, added in _iter_commits_with_added_parts(
        table, max(0, head_number - count), head_number
    ):
        made_at = datetime.fromtimestamp(commit.made_at, UTC)
        rows.append(
            (
                commit.number,
                made_at,
                _classify_commit(commit, added),
                commit.load_id,
                len(added),
                len(commit.replaced),
            )
        )
    return table.spark.createDataFrame(rows[::-1], _COMMITS_SCHEMA)


def commit_at(table: EventTable, as_of: datetime) -> int:
    """Return the commit number current at `as_of` by the writers' clocks, or 0 if the table did not exist yet."""
    commit_numbers = range(1, table.manifest.head().number + 1)
    return bisect_right(
        commit_numbers,
        as_of.timestamp(),
        key=lambda number: table.manifest.at(number).made_at,
    )


def read_at(table: EventTable, commit_number: int) -> DataFrame:
    """Read the table as of `commit_number`, using the latest schema."""
    return _read(table, table.manifest.live_parts(table.manifest.at(commit_number)))


def read_changes(table: EventTable, since: int, until: int) -> DataFrame:
    """Return the events inserted (`_sign` 1) and deleted (-1) between commit `since` and commit `until`.

    Only added or removed folders are read, with no shuffle. Compactions are skipped, as are parts both added and
    removed within the range. An event that a rewrite copied unchanged appears with both signs.
    """
    if since > until:
        raise ValueError(f"commit {since} comes after commit {until}")
    net_changes = Counter()
    for commit, added in _iter_commits_with_added_parts(table, since, until):
        if not commit.keeps_events:
            net_changes.update(added)
            net_changes.subtract(commit.replaced)
    return union_labelled(
        SIGN_COLUMN,
        {1: _read(table, list(+net_changes)), -1: _read(table, list(-net_changes))},
    )


def _iter_commits_with_added_parts(
    table: EventTable, since: int, until: int
) -> Iterator[tuple[Commit, list[Part]]]:
    """Yield each commit after `since`, up to and including `until`, with the parts it added."""
    live_parts = set(table.manifest.live_parts(table.manifest.at(since)))
    for commit in map(table.manifest.at, range(since + 1, until + 1)):
        added = [part for part in commit.parts if part not in live_parts]
        live_parts.difference_update(commit.replaced)
        live_parts.update(added)
        yield commit, added


def _classify_commit(commit: Commit, added: Sequence[Part]) -> str:
    if commit.keeps_events:
        return "compact"
    if commit.replaced:
        return "rewrite" if added else "remove"
    return "load" if commit.load_id else "create"


def _read(table: EventTable, parts: Sequence[Part]) -> DataFrame:
    for part in set(parts) - set(table.parts()):
        if not (table.folder / part.path).exists():
            raise HistoryUnavailableError(
                f"{table.folder.path}/{part.path} was replaced and has been deleted"
            )
    return table.read_parts(parts)
