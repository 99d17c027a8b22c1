"""File system helpers for committing loads atomically and exactly once.

A load is written to a hidden staging directory and then renamed to `load=<id>`. Readers never see
a partial load, retrying a committed load is a no-op, and stored data is never overwritten.
Like streaming checkpoints, this requires a file system with atomic directory renames.
"""

import copy
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

LOAD_COLUMN = "load"

# Opening a small file costs more than writing it, so keep even small loads spread across all cores.
# Microsecond timestamps, unlike Spark's default type, carry statistics that enable predicate pushdown.
WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


class Location:
    """A file or directory on any file system that Spark is configured to access."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def _hadoop_path(self):
        return self._path_class(self.path)

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def has_matches(self) -> bool:
        """Return whether this path, interpreted as a glob, matches anything."""
        return bool(self._fs.globStatus(self._hadoop_path))

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM, since a Py4J call costs more than listing a directory entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._hadoop_path)
        )
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path).toUri().toString()

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_as(self, target: "Location") -> bool:
        """Rename to `target`, unless another attempt has already published it."""
        if target.exists():
            return False
        if (
            not self._fs.rename(self._hadoop_path, target._hadoop_path)
            and not target.exists()
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")
        return True

    @contextmanager
    def staging(self) -> Iterator["Location"]:
        """Yield a new hidden staging path in this directory, and delete it on exit unless it was published."""
        staged = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staged
        finally:
            staged.remove()

    def remove(self) -> None:
        """Delete this file or directory recursively. Use only on paths the caller created in the current run."""
        self._fs.delete(self._hadoop_path, True)

    def numbered(self, number: int) -> "Location":
        """Return the entry with this sequence number, in a directory numbered consecutively from 1."""
        return self / f"{number:012d}"

    def last_number(self, low: int = 0) -> int:
        """Return the highest `numbered` sequence number, at least `low`, using binary search instead of a listing."""
        step = 1
        while self.numbered(low + step).exists():
            low, step = low + step, 2 * step
        return low + bisect_left(
            range(1, step),
            True,
            key=lambda offset: not self.numbered(low + offset).exists(),
        )

    def load(self, load_id: str) -> "Location":
        """Return the location of the load with this id, which may not exist yet."""
        if not re.fullmatch(r"[A-Za-z0-9._-]+", load_id):
            raise ValueError(
                f"a load id may hold only letters, digits, '.', '_' and '-': {load_id!r}"
            )
        return self / f"{LOAD_COLUMN}={load_id}"

    def load_ids(self) -> list[str]:
        """Return the sorted ids of the published loads."""
        prefix = f"{LOAD_COLUMN}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or directory with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap partition discovery parallelism. By default, Spark runs one task per directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def is_valid_glob(spark: SparkSession, glob: str) -> bool:
    """Return whether a glob is well formed and its file system is reachable. It need not match anything yet."""
    try:
        Location(spark, glob).has_matches()
    except (Py4JJavaError, PySparkException):
        return False
    return True
