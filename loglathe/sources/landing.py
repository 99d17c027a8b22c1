"""Base class for streaming sources that watch a landing folder for new files."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark skips files that are a week older than the newest it has seen. A log file that
# is copied late keeps its old modification time and must still be read.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class LandingSource(ABC):
    """A streaming source for files that land under `path`, a folder or a glob.

    Each file is read once, so it must be complete when it appears: write it elsewhere, or under
    a name that starts with a dot, and then move it into place. A micro-batch reads whole files,
    up to `max_files` if set and otherwise up to `max_bytes`, so a large backlog is processed
    and committed incrementally.
    """

    path: str
    _: KW_ONLY
    max_files: int | None = None
    max_bytes: int = 64 * 2**30

    @abstractmethod
    def record_schema(self, spark: SparkSession) -> str:
        """Return the schema of `records` without starting a stream."""

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with the contents of each new file."""

    def records(self, batch: DataFrame) -> DataFrame:
        """Return the readable records in one micro-batch of `stream`."""
        return batch

    def unreadable(self, batch: DataFrame) -> DataFrame | None:
        """Return the unreadable records in the batch, or None if the source accepts any input."""
        return None

    def resume(
        self, spark: SparkSession, state_path: str, watching: bool
    ) -> Callable[[DataFrame, str], DataFrame]:
        """Resume from the progress in `state_path`; return a function mapping a batch and load ID to its `records`.

        A source that cannot continue without losing or duplicating records raises an error, either here or, while
        `watching`, when it processes a batch.
        """
        return lambda batch, load_id: self.records(batch)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        limit = (
            {"maxFilesPerTrigger": self.max_files}
            if self.max_files
            else {"maxBytesPerTrigger": self.max_bytes}
        )
        return spark.readStream.options(
            maxFileAge=_UNLIMITED_FILE_AGE, recursiveFileLookup=True, **limit
        )
