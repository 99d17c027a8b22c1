"""Write one gzip file per partition folder, and record its size, directly from the task that holds its lines.

Spark's built-in writer takes milliseconds per file, after which the driver moves and lists the files sequentially.
"""

import gzip
import re
import sys
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from loglathe.sources.byte_ranges import resolve_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE_NAME = "part-00000.txt.gz"
# Characters that Spark's readers expect to be escaped in partition folder names, and the placeholder for empty values.
_CHARS_TO_ESCAPE = r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_gzip_files(
    lines: DataFrame, partition_by: Sequence[str], uri: str
) -> DataFrame:
    """Write each `line` under `uri`; return each file's `partition_by` values as strings, relative `name` and `bytes`.

    A file's lines must be contiguous within one Spark partition. Files are written when the result is evaluated, and
    are renamed into place only once complete, so task retries are idempotent.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_path(uri)
        written_files = []
        for values, blocks in groupby(
            _iter_partition_blocks(batches, partition_by), itemgetter(0)
        ):
            folder = "/".join(
                f"{_escape_partition_value(key)}={_escape_partition_value(value or _HIVE_DEFAULT_PARTITION)}"
                for key, value in values.items()
            )
            temp_path = f"{root}/{folder}/.{uuid.uuid4().hex}"
            relative_path = f"{folder}/{_FILE_NAME}"
            filesystem.create_dir(f"{root}/{folder}")
            with filesystem.open_output_stream(temp_path) as stream:
                with gzip.GzipFile(
                    "", "wb", compresslevel=6, fileobj=stream, mtime=0
                ) as gzip_file:
                    gzip_file.writelines(text for _, text in blocks)
                written_files.append(
                    values | {"name": relative_path, "bytes": stream.tell()}
                )
            filesystem.move(temp_path, f"{root}/{relative_path}")
        if written_files:
            yield pa.RecordBatch.from_pylist(written_files)

    text_col = concat_ws("", "line", lit("\n")).cast("binary").alias("text")
    text_df = lines.select(
        *(col(name).cast("string") for name in partition_by), text_col
    )
    return text_df.mapInArrow(
        write_batches,
        f"{text_df.drop('text').schema.toDDL()}, name string, bytes bigint",
    )


def _iter_partition_blocks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[dict, bytes]]:
    """Yield the partition values and concatenated text for each run of rows with equal `keys` within a batch."""
    for batch in batches:
        boundaries = sorted(
            {
                0,
                *(
                    end
                    for name in keys
                    for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
                ),
            }
        )
        lines = batch["text"].to_pylist()
        for start, end in pairwise(boundaries):
            yield {name: batch[name][start].as_py() for name in keys}, b"".join(
                lines[start:end]
            )


def _escape_partition_value(value: str) -> str:
    return re.sub(_CHARS_TO_ESCAPE, lambda match: f"%{ord(match[0]):02X}", value)
