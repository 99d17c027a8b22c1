"""User-defined jobs built from a named source, processing steps and routes to output tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loglathe.functions.time import utc_date
from loglathe.ingest.job import RoutedIngest
from loglathe.operators.routing import Routes
from loglathe.operators.steps import Step, Steps, run_steps
from loglathe.sinks.warehouse import ROUTE_COLUMN
from loglathe.streaming.runner import BatchWriter


class JobConfigError(ValueError):
    """Raised when a job's configuration is invalid."""


@dataclass(frozen=True, kw_only=True)
class CustomJob(RoutedIngest):
    """Applies `steps` to the source records. Events with a `ts` timestamp column are partitioned by date."""

    name: str
    steps: Steps = ()
    on_failure: Sequence[Step] | None = None
    routes: Routes = Routes("events")

    @property
    def label(self) -> str:
        return self.name

    def transform(self, records: DataFrame) -> DataFrame:
        events = run_steps(records, self.steps, self.on_failure)
        return (
            events.withColumn("event_date", utc_date("ts"))
            if ("ts", "timestamp") in events.dtypes
            else events
        )

    def check(self, spark: SparkSession) -> StructType:
        """Validate the job and return its output schema, or raise `JobConfigError`. Nothing is started or written."""
        try:
            empty_df = spark.createDataFrame([], self.input.record_schema(spark))
            schema = (
                self.routes.assign(self.transform(empty_df)).drop(ROUTE_COLUMN).schema
            )
            for name in self.routes.names:
                self.tables(spark).table(name).check(schema)
        except (AnalysisException, ValueError) as error:
            raise JobConfigError(
                f"job {self.name}: {str(error).splitlines()[0]}"
            ) from error
        return schema

    def prepare(self, spark: SparkSession) -> BatchWriter:
        self.check(spark)
        return super().prepare(spark)
