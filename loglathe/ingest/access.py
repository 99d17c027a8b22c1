"""Ingestion of raw web access logs into the hits table that feeds the dashboard."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loglathe.functions.time import utc_date
from loglathe.ingest.job import IngestJob
from loglathe.ingest.text_files import extract_non_blank_lines
from loglathe.operators.agents import add_useragent, invalid_rules
from loglathe.operators.filters import Match, TimeRange
from loglathe.operators.geo_ranges import GeoLookup, audit_ranges, disjoint_segments
from loglathe.parsers.access import COMMON, EXTENDED, parse_access
from loglathe.parsers.failures import keep_original_on_failure
from loglathe.plans.lineage import cached
from loglathe.reports.panels import dashboard
from loglathe.sinks.dead_letters import DeadLetterQueue, dead_letters, offset_column
from loglathe.sinks.warehouse import Warehouse
from loglathe.sources import schemas
from loglathe.sources.landing import LandingSource
from loglathe.sources.log_files import LINE_COLUMNS
from loglathe.streaming.runner import BatchWriter

FAMILY = "access"

_log = logging.getLogger(__name__)


class HitStore:
    """Manages the `hits` table and the `dead_letters` queue for unparseable lines in the `output` directory.

    `geoip` is null if no `geo` lookup is given, and `useragent` is null without `agent_rules`. With `keep_lines`,
    each hit keeps its raw line in `original`. Both tables include `log_offset` if the input has it.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        geo: GeoLookup | None = None,
        agent_rules: DataFrame | None = None,
        keep_lines: bool = False,
    ):
        self.hits = Warehouse(spark, output).table("hits")
        self.dead_letters = DeadLetterQueue(spark, f"{output}/dead_letters")
        self._geo = geo
        self._agent_rules = agent_rules
        self._keep_lines = keep_lines

    def load(self, lines: DataFrame, load_id: str) -> None:
        """Write each line exactly once, either as a hit or as a dead letter with its raw text and failure reason."""
        parsed = parse_access(lines.select(*LINE_COLUMNS, *offset_column(lines)))
        with cached(
            parsed if self._keep_lines else keep_original_on_failure(parsed)
        ) as parsed:
            self.hits.append(self._enriched(parsed), load_id)
            self.dead_letters.add(dead_letters(parsed, FAMILY), load_id)

    def replay(self, log_formats: Sequence[str] = (COMMON, EXTENDED)) -> None:
        """Reparse the dead letters with `log_formats` and move those that match to the hits table."""
        self.dead_letters.replay(
            FAMILY,
            lambda lines: self._enriched(parse_access(lines, log_formats)),
            self.hits,
        )

    def failures(self) -> DataFrame:
        """Return the unresolved dead letters with their `failure` and any fields that can be parsed."""
        return parse_access(self.dead_letters.lines(FAMILY))

    def _enriched(self, parsed: DataFrame) -> DataFrame:
        hits = parsed.filter("failure IS NULL").drop(
            "failure", "reason", *(() if self._keep_lines else ["original"])
        )
        if self._agent_rules is None:
            hits = hits.withColumn("useragent", lit(None).cast(schemas.USERAGENT))
        else:
            hits = add_useragent(hits, self._agent_rules)
        if self._geo is None:
            hits = hits.withColumn("geoip", lit(None).cast(schemas.GEOIP))
        else:
            hits = self._geo.add_geoip(hits)
        return hits.withColumn("event_date", utc_date("ts"))


@dataclass(frozen=True)
class AccessLogIngest(IngestJob):
    """Ingests access log files into a `HitStore`.

    `geo_ranges` and `agent_rules` are paths to Parquet lookup tables. Invalid lookup entries never
    fail a run: with `audit`, they are logged and written to the `range_problems` and `rule_problems`
    tables, once per lookup table version. The ranges are also split into disjoint segments for the
    join once per version, and stored in the `geo_segments` table.

    With `keep_lines`, the tables can replace the source files: every row includes its raw line (without the
    line ending) and its byte offset. Blank lines then count towards line numbers but are not stored.
    """

    geo_ranges: str | None = None
    agent_rules: str | None = None
    audit: bool = True
    keep_lines: bool = False

    @property
    def input(self) -> LandingSource:
        return (
            replace(super().input, offsets=True) if self.keep_lines else super().input
        )

    def prepare(self, spark: SparkSession) -> BatchWriter:
        store = self._enriching_store(spark)
        return lambda lines, load_id: store.load(
            extract_non_blank_lines(lines) if self.keep_lines else lines, load_id
        )

    def replay(
        self, spark: SparkSession, log_formats: Sequence[str] = (COMMON, EXTENDED)
    ) -> None:
        """Recover the dead letters that match one of `log_formats`, enriching them like any other hit."""
        self._enriching_store(spark).replay(log_formats)

    def stored(self, spark: SparkSession) -> HitStore:
        """Return a `HitStore` for reading the job's output tables."""
        return HitStore(spark, self.output)

    def run_to_dashboard(
        self, spark: SparkSession, period: TimeRange, filters: Iterable[Match] = ()
    ) -> DataFrame:
        """Ingest new log files, then compute all dashboard panels from the stored hits."""
        self.run(spark)
        return dashboard(self.stored(spark).hits.read(), period, filters)

    def _enriching_store(self, spark: SparkSession) -> HitStore:
        ranges = (
            spark.read.schema(schemas.GEO_RANGES).parquet(self.geo_ranges)
            if self.geo_ranges
            else None
        )
        rules = (
            spark.read.schema(schemas.AGENT_RULES).parquet(self.agent_rules)
            if self.agent_rules
            else None
        )
        if self.audit and ranges is not None:
            self._report("range_problems", ranges, audit_ranges)
        if self.audit and rules is not None:
            self._report("rule_problems", rules, invalid_rules)
        geo = None if ranges is None else self._geo_lookup(ranges)
        return HitStore(spark, self.output, geo, rules, self.keep_lines)

    def _geo_lookup(self, ranges: DataFrame) -> GeoLookup:
        segments = self.tables(ranges.sparkSession).table(
            "geo_segments", partition_by=()
        )
        version = _compute_lookup_version(ranges)
        if not segments.has_load(version):
            segments.append(disjoint_segments(ranges), version)
        return GeoLookup(ranges, segments.read([version]))

    def _report(
        self,
        table_name: str,
        lookup: DataFrame,
        audit_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        audit_table = self.tables(lookup.sparkSession).table(
            table_name, partition_by=()
        )
        version = _compute_lookup_version(lookup)
        if not audit_table.has_load(version):
            audit_table.append(audit_fn(lookup), version)
        if problem_count := audit_table.read([version]).count():
            _log.warning(
                "%d lookup problems are listed in %s",
                problem_count,
                audit_table.folder.load(version).path,
            )


def _compute_lookup_version(lookup: DataFrame) -> str:
    return (
        "version-"
        + lookup.selectExpr("hex(coalesce(bit_xor(xxhash64(*)), 0))").first()[0]
    )
