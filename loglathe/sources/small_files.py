"""List and read large numbers of small files on executors.

Spark's built-in file sources keep an entry for every file on the driver and take milliseconds to open each one.
"""

import re
import sys
import unicodedata
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from loglathe.operators.combine import union_all
from loglathe.plans.lineage import materialize
from loglathe.plans.parallelism import spread
from loglathe.sources.byte_ranges import resolve_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task buffers this much text at a time, plus at most one more file.
SMALL_BYTES = 4 * 2**20

# Names that Spark's readers ignore.
_HIDDEN_NAME_PATTERN = r"(?s)[.].*|_[^=]*|.*[.]_COPYING_"


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """Recursively list the non-empty files in a directory, with `path`, `size` and `modified` as Spark reports them.

    The directories at each level are distributed across tasks.
    """
    levels = []
    dirs = spark.range(1, numPartitions=1).select(
        lit(uri.replace(":///", ":/")).alias("path")
    )
    while True:
        levels.append(
            materialize(
                dirs.mapInArrow(
                    _list_folder_entries, "path string, size bigint, modified bigint"
                )
            )
        )
        subdirs = levels[-1].filter("size IS NULL").select("path")
        if subdirs.isEmpty():
            return (
                union_all(levels)
                .filter("size > 0")
                .withColumn("modified", timestamp_millis("modified"))
            )
        dirs = spread(subdirs, "path")


def read_files(files: DataFrame) -> DataFrame:
    """Read each listed plain text file whole and return its lines. All files must be on the same file system.

    Each row has the file's `path` and `modified`, plus `line_no`, `log_offset`, `terminated` and `message`.
    """
    schema = "path string, modified timestamp, line_no bigint, log_offset bigint, terminated boolean, message binary"
    lines = spread(files.select("path", "modified"), "path").mapInArrow(_lines, schema)
    return lines.withColumn("message", col("message").cast("string"))


def _list_folder_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the non-hidden entries of each directory. Subdirectories have a null size."""
    for directory, filesystem, fs_path in _resolve_paths(batches):
        entries = [
            entry
            for entry in filesystem.get_file_info(
                fs.FileSelector(fs_path, allow_not_found=True)
            )
            if entry.type in (fs.FileType.File, fs.FileType.Directory)
            and not re.fullmatch(_HIDDEN_NAME_PATTERN, entry.base_name)
        ]
        yield pa.record_batch(
            {
                "path": pa.array(
                    [
                        f"{directory['path']}/{_quote_uri_name(entry.base_name)}"
                        for entry in entries
                    ],
                    pa.string(),
                ),
                "size": pa.array([entry.size for entry in entries], pa.int64()),
                "modified": pa.array(
                    [(entry.mtime_ns or 0) // 10**6 for entry in entries], pa.int64()
                ),
            }
        )


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files, contents, buffered_bytes = [], [], 0
    for file, filesystem, fs_path in _resolve_paths(batches):
        with filesystem.open_input_file(fs_path) as stream:
            contents.append(stream.read())
        files.append(file)
        buffered_bytes += len(contents[-1]) + len(fs_path) * (
            contents[-1].count(b"\n") + 1
        )
        if buffered_bytes >= SMALL_BYTES:
            yield from _numbered(files, contents)
            files, contents, buffered_bytes = [], [], 0
    yield from _numbered(files, contents)


def _numbered(files: list[dict], contents: list[bytes]) -> Iterator[pa.RecordBatch]:
    file_indices, line_numbers, offsets, messages = [], [], [], []
    for index, content in enumerate(contents):
        if body := content.removeprefix(BOM_UTF8):
            lines = body.removesuffix(b"\n").split(b"\n")
            file_indices += [index] * len(lines)
            line_numbers += range(1, len(lines) + 1)
            offsets += accumulate(
                (len(line) + 1 for line in lines[:-1]), initial=len(content) - len(body)
            )
            messages += lines
    metadata = pa.RecordBatch.from_pylist(files)
    sizes = pa.array(map(len, contents), pa.int64())
    # The path is repeated on every line, so emit a file with many short lines in several batches.
    for start in range(0, len(file_indices), 10_000):
        file_index, line_no, offset, message = (
            pa.array(column[start : start + 10_000])
            for column in (file_indices, line_numbers, offsets, messages)
        )
        terminated = pc.less(
            pc.add(offset, pc.binary_length(message)), sizes.take(file_index)
        )
        names = [
            *metadata.column_names,
            "line_no",
            "log_offset",
            "terminated",
            "message",
        ]
        yield pa.record_batch(
            [*metadata.take(file_index).columns, line_no, offset, terminated, message],
            names,
        )


def _resolve_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, fs.FileSystem, str]]:
    """Yield each row with its file system and its path within that file system, connecting once per task."""
    filesystem, prefix = None, ""
    for row in (row for batch in batches for row in batch.to_pylist()):
        if filesystem is None:
            filesystem, fs_path = resolve_path(row["path"])
            prefix = unquote(row["path"]).removesuffix(fs_path)
        yield row, filesystem, unquote(row["path"]).removeprefix(prefix)


def _quote_uri_name(name: str) -> str:
    """Percent-encode a name as in Spark's URIs. Outside ASCII, only spaces and control characters are encoded."""

    def escape(match: re.Match) -> str:
        if match[0].isascii() or unicodedata.category(match[0]) in (
            "Cc",
            "Zs",
            "Zl",
            "Zp",
        ):
            return quote(unicodedata.normalize("NFC", match[0]))
        return match[0]

    return re.sub(r"[^\w!$&'()*+,.:;=@~-]", escape, name)
