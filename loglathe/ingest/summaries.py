"""Incrementally maintained counts and sums over an event table, across loads, compactions, backfills and deletes."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exists, lit, struct
from pyspark.sql.types import IntegralType

from loglathe.plans.lineage import materialize
from loglathe.sinks.event_table import EventTable
from loglathe.sinks.history import (
    SIGN_COLUMN,
    HistoryUnavailableError,
    read_changes,
    read_at,
)
from loglathe.sinks.keyed_table import KeyedTable

_log = logging.getLogger(__name__)


class IncrementalSummary:
    """An aggregate table at `path` holding the `events` count and `sums` of `source`, grouped by `keys`.

    A refresh reads only the changes since the previous one and gives the same result as a full aggregation.
    Null is a valid grouping key, null values count as zero, and a group is deleted when its event count reaches zero.
    Only integers can be summed, because retracting a float would leave a rounding error. Only one job may refresh at
    a time, and the keys and sums must not change between refreshes.
    """

    def __init__(
        self,
        source: EventTable,
        path: str,
        keys: Mapping[str, Column],
        sums: Mapping[str, Column] | None = None,
    ):
        self.source = source
        self._keys = dict(keys)
        self._sums = {"events": lit(1), **(sums or {})}
        if (
            not keys
            or "events" in (sums or {})
            or self._keys.keys() & self._sums.keys()
        ):
            raise ValueError(
                "give at least one key, and keys and sums whose names differ from each other and 'events'"
            )
        self._totals = KeyedTable(source.spark, path, list(keys))

    def position(self) -> int:
        """Return the last source commit applied. It is stored with the totals, so no change is applied twice."""
        return int(self._totals.last_load() or 0)

    def refresh(self) -> int:
        """Apply new source commits to the totals and return the new position.

        Falls back to a full recompute if table maintenance has already deleted files whose events must be retracted.
        """
        last_commit = self.position()
        head_commit = self.source.manifest.head().number
        if last_commit == head_commit:
            return head_commit
        try:
            updates_df = self._summed(
                self._shares(read_changes(self.source, last_commit, head_commit))
            )
        except HistoryUnavailableError as error:
            _log.warning("counting the whole table again, as %s", error)
            updates_df = self._gains_by_recount(head_commit)
        updates_df = materialize(
            updates_df.filter(exists(array(*self._sums), lambda delta: delta != 0))
        )
        if last_commit:
            key = struct(*self._keys)
            affected_df = self.read().join(
                updates_df.select(key.alias("_key")), key == col("_key"), "left_semi"
            )
            updates_df = self._summed(updates_df.unionByName(affected_df))
        self._totals.upsert(updates_df, str(head_commit), remove_if=col("events") == 0)
        return head_commit

    def read(self) -> DataFrame:
        """Return the keys, `events` count and sums as of the last refresh."""
        return self._totals.read()

    def _gains_by_recount(self, commit: int) -> DataFrame:
        deltas_df = self._shares(
            read_at(self.source, commit).withColumn(SIGN_COLUMN, lit(1))
        )
        if self.position():
            deltas_df = deltas_df.unionByName(
                self.read().withColumns({name: -col(name) for name in self._sums})
            )
        return self._summed(deltas_df)

    def _shares(self, changes_df: DataFrame) -> DataFrame:
        """Return each event's signed contribution to its group's totals."""
        df = changes_df.select(
            SIGN_COLUMN,
            *(expr.alias(name) for name, expr in (self._keys | self._sums).items()),
        )
        if non_integral := [
            name
            for name in self._sums
            if not isinstance(df.schema[name].dataType, IntegralType)
        ]:
            raise ValueError(
                f"only integers can be summed, not {', '.join(non_integral)}"
            )
        deltas = {
            name: coalesce(col(name).cast("long"), lit(0)) * col(SIGN_COLUMN)
            for name in self._sums
        }
        return df.withColumns(deltas).drop(SIGN_COLUMN)

    def _summed(self, deltas_df: DataFrame) -> DataFrame:
        return deltas_df.groupBy(*self._keys).agg(
            *(F.sum(name).alias(name) for name in self._sums)
        )
