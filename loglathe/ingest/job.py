"""Base classes and helpers shared by all ingest jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglathe.operators.combine import union_labelled
from loglathe.operators.routing import Routes
from loglathe.session import configured
from loglathe.sinks.event_table import BY_DAY
from loglathe.sinks.warehouse import ROUTE_COLUMN, Warehouse
from loglathe.sources.landing import LandingSource
from loglathe.sources.log_files import LogFiles
from loglathe.storage import listing_settings
from loglathe.streaming.runner import (
    BatchWriter,
    await_streams,
    start_all,
    start_stream,
)

UNREADABLE_TABLE = "unreadable"


@dataclass(frozen=True)
class IngestJob(ABC):
    """Ingests each file from `source` exactly once into tables in the `output` directory.

    Progress is checkpointed in the `state` directory. Later runs process only new files, and a restart
    after a crash completes the interrupted batch without data loss or duplicates. Records that the
    source cannot read are quarantined in the `unreadable` table. The job fails if a log file changes after
    it was read; use `collect_rotating` for such files.
    """

    source: LandingSource | str
    output: str
    state: str

    @abstractmethod
    def prepare(self, spark: SparkSession) -> BatchWriter:
        """Perform per-run setup and return a function that writes a batch of records under a load id."""

    @property
    def label(self) -> str:
        """The name that identifies the job's streaming query in the session."""
        return type(self).__name__

    @property
    def event_start(self) -> str | None:
        """The pattern that marks the start of a multiline event, or None for single-line events."""
        return None

    @property
    def input(self) -> LandingSource:
        return (
            self.source
            if isinstance(self.source, LandingSource)
            else self.source_at(str(self.source))
        )

    def source_at(self, path: str) -> LandingSource:
        """Build the landing source to use when `source` is a plain path or glob."""
        return LogFiles(path)

    def tables(self, spark: SparkSession) -> Warehouse:
        return Warehouse(spark, self.output)

    def start(
        self, spark: SparkSession, every: str | None = None, merge_at: int | None = None
    ) -> StreamingQuery:
        """Start ingesting the available data. With a trigger interval `every`, e.g. "10 seconds", keep polling.

        Each batch adds a part to every date partition it writes. If set, `merge_at` parts trigger its compaction.
        """
        source = self.input
        read_records = source.resume(spark, self.state, watching=bool(every))
        write_records = self.prepare(spark)

        def process_batch(batch: DataFrame, load_id: str) -> None:
            unreadable = source.unreadable(batch)
            if unreadable is not None and unreadable.count():
                self.tables(spark).table(UNREADABLE_TABLE, partition_by=()).append(
                    unreadable, load_id
                )
            write_records(read_records(batch, load_id), load_id)
            if merge_at:
                self.tables(spark).keep_compact(load_id, merge_at)

        return start_stream(
            source.stream(spark), self.label, self.state, process_batch, every
        )

    def run(
        self, spark: SparkSession, every: str | None = None, merge_at: int | None = None
    ) -> None:
        """Start the job and block until it terminates."""
        run_jobs(spark, [self], every, merge_at)


class TableIngest(IngestJob):
    """A job that appends the transformed records to one table."""

    table_name: ClassVar[str]
    partition_by: ClassVar[Sequence[str]] = BY_DAY

    @abstractmethod
    def transform(self, records: DataFrame) -> DataFrame:
        """Transform a batch of records into output rows."""

    def prepare(self, spark: SparkSession) -> BatchWriter:
        table = self.tables(spark).table(self.table_name, self.partition_by)
        return lambda records, load_id: table.append(self.transform(records), load_id)

    def events(self, spark: SparkSession) -> DataFrame:
        """Return all rows written by the job."""
        return self.tables(spark).table(self.table_name).read()


class RoutedIngest(IngestJob):
    """A job that appends each transformed record to exactly one table, selected by `routes`."""

    routes: Routes

    @abstractmethod
    def transform(self, records: DataFrame) -> DataFrame:
        """Transform a batch of records into output rows. Tables are partitioned by `event_date`, if present."""

    def prepare(self, spark: SparkSession) -> BatchWriter:
        def write_batch(records: DataFrame, load_id: str) -> None:
            events = self.routes.assign(self.transform(records))
            partition_by = [name for name in BY_DAY if name in events.columns]
            self.tables(spark).append_routed(
                events, self.routes.names, load_id, partition_by
            )

        return write_batch

    def events(self, spark: SparkSession) -> DataFrame:
        """Return all rows written by the job, with each row's table name in `route`."""
        warehouse = self.tables(spark)
        return union_labelled(
            ROUTE_COLUMN,
            {name: warehouse.table(name).read() for name in self.routes.names},
        )


def run_jobs(
    spark: SparkSession,
    jobs: Iterable[IngestJob],
    every: str | None = None,
    merge_at: int | None = None,
) -> None:
    """Run jobs concurrently until all finish or one fails."""
    jobs = validate_unique_state_dirs(jobs)
    with configured(spark, get_file_read_config(spark), override=False):
        await_streams(start_all(job.start(spark, every, merge_at) for job in jobs))


def validate_unique_state_dirs(jobs: Iterable[IngestJob]) -> list[IngestJob]:
    """Return the jobs as a list, raising `ValueError` if any two share a state directory."""
    jobs = list(jobs)
    if len({str(job.state) for job in jobs}) < len(jobs):
        raise ValueError("each job needs a state folder of its own")
    return jobs


def get_file_read_config(spark: SparkSession) -> dict[str, str]:
    """Return settings for many small log files that are costly to decode. Spark's defaults assume the opposite."""
    return {
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.files.maxPartitionBytes": "64m",
        **listing_settings(spark),
    }
