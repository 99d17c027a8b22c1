"""Line-by-line ingestion of plain text files."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, when
from pyspark.sql.streaming import StreamingQuery

from loglathe.functions.text import without_carriage_return
from loglathe.functions.time import utc_date
from loglathe.ingest.job import TableIngest, get_file_read_config
from loglathe.session import configured
from loglathe.sources.landing import LandingSource
from loglathe.sources.log_files import BYTE_ORDER_MARK, FileChangedError


@dataclass(frozen=True)
class TextFileShipping(TableIngest):
    """Ingests each non-blank line verbatim, with its source file, `line_no` and `log_offset` in bytes."""

    table_name = "text_events"

    @property
    def input(self) -> LandingSource:
        return replace(super().input, offsets=True)

    def transform(self, records: DataFrame) -> DataFrame:
        lines_df = extract_non_blank_lines(records).withColumn(
            "event_date", utc_date("read_at")
        )
        return lines_df.select(
            "file_id", "host", "path", "line_no", "log_offset", "message", "event_date"
        )

    def start(
        self, spark: SparkSession, every: str | None = None, merge_at: int | None = None
    ) -> StreamingQuery:
        self._finish_interrupted(spark, merge_at)
        return super().start(spark, every, merge_at)

    def run(
        self, spark: SparkSession, every: str | None = None, merge_at: int | None = None
    ) -> None:
        """Run the ingestion job.

        A one-off run over a directory uses batch reads instead of streaming, so it scales to millions of files.
        Both modes share the same state.
        """
        if every or not self.input.can_sweep(spark):
            return super().run(spark, every, merge_at)
        try:
            with configured(spark, get_file_read_config(spark), override=False):
                self._finish_interrupted(spark, merge_at)
                self._store_all(spark, self.input.sweep(spark, self.state), merge_at)
        except FileChangedError:
            raise
        except Exception as error:
            # Let callers catch one exception type for any job's failed batch, in both batch and streaming mode.
            raise StreamingQueryException(f"{self.label} failed: {error!r}") from error

    def _finish_interrupted(self, spark: SparkSession, merge_at: int | None) -> None:
        committed_load_ids = self.tables(spark).table(self.table_name).load_ids()
        self._store_all(
            spark,
            self.input.unfinished(spark, self.state, committed_load_ids),
            merge_at,
        )

    def _store_all(
        self,
        spark: SparkSession,
        batches: Iterable[tuple[DataFrame, str]],
        merge_at: int | None,
    ) -> None:
        write_batch = self.prepare(spark)
        for batch_df, load_id in batches:
            write_batch(batch_df, load_id)
            if merge_at:
                self.tables(spark).keep_compact(load_id, merge_at)


def extract_non_blank_lines(records: DataFrame) -> DataFrame:
    """Return the non-blank lines verbatim, without line endings. `records` must have been read with offsets."""
    # A carriage return is part of the line ending only if a line feed follows it.
    text = when(
        records["terminated"], without_carriage_return(records["message"])
    ).otherwise(records["message"])
    bom = when(expr("line_no = 1 AND log_offset > 0"), BYTE_ORDER_MARK)
    verbatim_columns = {
        "log_offset": expr("if(line_no = 1, 0, log_offset)"),
        "message": concat_ws("", bom, text),
    }
    return records.withColumns(verbatim_columns).filter(col("message").rlike(r"[^ \t]"))
