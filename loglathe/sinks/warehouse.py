"""A collection of named event tables under one root folder."""

from collections.abc import Sequence
from fnmatch import fnmatchcase
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from loglathe.operators.combine import union_labelled
from loglathe.sinks.compaction import keep_compact
from loglathe.sinks.event_table import BY_DAY, EventTable, rebalance, write_files
from loglathe.storage import Location, is_hidden

ROUTE_COLUMN = "route"


class Warehouse:
    """The event tables stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = BY_DAY,
        search_by: Sequence[str] = (),
    ) -> EventTable:
        folder = quote(name, safe="")
        if not name or is_hidden(folder):
            raise ValueError(
                f"a table name must not be empty or start with '.' or '_': {name!r}"
            )
        return EventTable(
            self.spark, (self.folder / folder).path, partition_by, search_by
        )

    def names(self, pattern: str = "*") -> list[str]:
        """List the table names that match a glob pattern such as `logs-*`."""
        visible = (unquote(name) for name in self.folder.names() if not is_hidden(name))
        return [
            name
            for name in visible
            if fnmatchcase(name, pattern) and self.table(name).exists()
        ]

    def scan(self, pattern: str = "*", label: str = "table_name") -> DataFrame:
        """Union all matching tables, filling missing columns and nested fields with nulls."""
        names = self.names(pattern)
        if not names:
            raise FileNotFoundError(
                f"no table in {self.folder.path} matches {pattern!r}"
            )
        return union_labelled(label, {name: self.table(name).read() for name in names})

    def keep_compact(self, load_id: str, merge_at: int) -> None:
        """Compact partitions with at least `merge_at` uncompacted parts in every table that received this load."""
        for table in map(self.table, self.names()):
            if table.has_load(load_id):
                keep_compact(table, merge_at)

    def append_routed(
        self,
        events: DataFrame,
        routes: Sequence[str],
        load_id: str,
        partition_by: Sequence[str] = BY_DAY,
    ) -> None:
        """Append each event to the table named by its `route` column, in a single pass.

        A retry after an interruption appends only to the tables that have not committed the load.
        """
        tables = {route: self.table(route, partition_by) for route in routes}
        if all(table.has_load(load_id) for table in tables.values()):
            return
        schema = events.drop(ROUTE_COLUMN).schema
        for route, table in tables.items():
            table.declare(schema)
            if table.manifest.head().partition_by != list(partition_by):
                raise ValueError(
                    f"the table {route} is not split by {list(partition_by)}"
                )
        with self.folder.staging() as staged:
            partition_cols = (ROUTE_COLUMN, *partition_by)
            write_files(
                rebalance(events, partition_cols), staged, partition_cols, search_by=()
            )
            route_dirs = {
                unquote(name.partition("=")[2]): staged / name
                for name in staged.names()
                if "=" in name
            }
            if unknown_routes := route_dirs.keys() - tables.keys():
                raise ValueError(
                    f"events have undeclared routes: {', '.join(sorted(unknown_routes))}"
                )
            for route, route_dir in route_dirs.items():
                if not tables[route].has_load(load_id):
                    tables[route].publish(route_dir, load_id, schema)
