"""Tables with one current row per key, for running totals and statuses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from loglathe.sinks.event_table import EventTable
from loglathe.sinks.search import read_matching_events
from loglathe.storage import LOAD_COLUMN

SNAPSHOT_EVERY = 25

_VERSION = "_version"
_REMOVED = "_removed"


class KeyedTable:
    """A merge-on-read table: upserts append changed rows as a numbered version, and reads return the latest per key.

    After `snapshot_every` upserts, a snapshot of the current rows replaces all versions, so reads and writes do not
    slow down over time. Only one job may write at a time. If `search_by` names one of the keys, rows are stored
    sorted by that key, so a lookup of a few values skips the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_EVERY,
        search_by: str | None = None,
    ):
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._versions = EventTable(
            spark, path, partition_by=(), search_by=[search_by] if search_by else ()
        )

    def exists(self) -> bool:
        return self._versions.exists()

    def has_load(self, load_id: str) -> bool:
        return self._versions.has_load(load_id)

    def last_load(self) -> str | None:
        return self._versions.manifest.last_load()

    def upsert(
        self, df: DataFrame, load_id: str, remove_if: Column | None = None
    ) -> bool:
        """Upsert `df`, which must have at most one row per key. A row matching `remove_if` deletes its key instead.

        A load that was already applied is skipped.
        """
        head = self._versions.manifest.head()
        meta_cols = {_VERSION: lit(head.number).cast("bigint")} | (
            {} if remove_if is None else {_REMOVED: remove_if}
        )
        if not self._versions.append(df.withColumns(meta_cols), load_id):
            return False
        if len(parts := self._versions.parts()) > self.snapshot_every:
            snapshot_df = _drop_tombstones(
                self._newest(self._versions.read_parts(parts))
            )
            if head.search_by:
                snapshot_df = snapshot_df.repartitionByRange(
                    *dict.fromkeys([*head.search_by, *self.keys])
                )
            self._versions.swap_in(self._versions.rewrite(parts, snapshot_df))
        return True

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those whose `search_by` value is in the single column of `among`."""
        if among is not None:
            df = self._newest(read_matching_events(self._versions, among))
        elif (
            len(parts := self._versions.parts()) > 1
            or self._versions.manifest.head().keeps_events
        ):
            # Compaction also leaves a single part, but it contains every version and still needs deduplication.
            df = self._newest(self._versions.read_parts(parts))
        else:
            df = self._versions.read_parts(parts)
        return _drop_tombstones(df).drop(_VERSION, _REMOVED, LOAD_COLUMN)

    def superseded_paths(self) -> list[str]:
        """Return the folders that new readers no longer use, for a cleanup job to delete."""
        return self._versions.replaced_paths()

    def _newest(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in self.keys))
        latest_df = df.groupBy(*self.keys).agg(max_by(values, _VERSION).alias("newest"))
        return latest_df.select(*self.keys, "newest.*").select(*df.columns)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(f"{_REMOVED} IS NOT TRUE") if _REMOVED in df.columns else df
