"""Storage for log lines of any family, indexed by IP address so that searches avoid a full scan."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, arrays_overlap, explode, get, lit

from loglathe.functions.geo import ipv4_addresses
from loglathe.sinks.compaction import TARGET_BYTES, compact
from loglathe.sinks.search import SearchResult, collect_pushdown_values, search
from loglathe.sinks.warehouse import Warehouse


class AddressStore:
    """Stores each line once in `lines`, sorted by `filed_under`, the first IPv4 address in its `message`.

    The `mentions` table is a secondary index that maps every other address in a line to its `filed_under` key.
    """

    def __init__(self, spark: SparkSession, path: str):
        warehouse = Warehouse(spark, path)
        self.lines = warehouse.table(
            "lines", partition_by=(), search_by=["filed_under"]
        )
        self.mentions = warehouse.table(
            "mentions", partition_by=(), search_by=["address"]
        )

    def add(self, lines: DataFrame, load_id: str) -> None:
        """Append lines with all their columns as one load. Sorting within partitions avoids shuffling the text."""
        with_addresses = lines.withColumn("addresses", ipv4_addresses(lines["message"]))
        self.lines.append(
            with_addresses.withColumn("filed_under", get("addresses", 0)), load_id
        )
        index_entries = self.lines.read([load_id]).select(
            explode("addresses").alias("address"), "filed_under"
        )
        self.mentions.append(
            index_entries.filter("address != filed_under").distinct(), load_id
        )

    def compact(self, target_bytes: int = TARGET_BYTES) -> None:
        """Compact existing loads into files clustered by address range, so that searches can skip most files."""
        for table in self.lines, self.mentions:
            compact(table, target_bytes)

    def search(self, addresses: Sequence[str]) -> SearchResult:
        """Return one row per matching line and `address`, even if it repeats. Scan counts cover only `lines`."""
        targets = lit(list(addresses)).cast("array<string>")
        index_keys = search(self.mentions, lit(True), among=addresses).rows.select(
            "filed_under"
        )
        result = search(
            self.lines,
            arrays_overlap("addresses", targets),
            among=collect_pushdown_values(index_keys, addresses),
        )
        rows = result.rows.withColumn(
            "address", explode(array_intersect("addresses", targets))
        )
        return replace(result, rows=rows.drop("addresses", "filed_under"))
