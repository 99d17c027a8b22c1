"""Helpers for running Python functions on executors over size-bounded Arrow batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loglathe.plans.lineage import scratch_folder
from loglathe.storage import Location

# Intermediate arrays use tens of bytes per byte of text, so this limit bounds task memory.
BATCH_TEXT_BYTES = 2 * 2**20

Columns = Mapping[str, object]

_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    # A package imported from an archive has already been distributed with --py-files.
    if package_dir.is_dir():
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        target = (
            Location(spark, scratch_folder(spark, "code"))
            / f"{package_dir.name}-modules.zip"
        )
        target.write_bytes(buffer.getvalue())
        context.addPyFile(target.uri())
    _contexts_with_package.add(context)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield column mappings that match `schema`.

    Batches with a `text` column, which must not contain nulls, are split into chunks of about `BATCH_TEXT_BYTES`.
    """
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch)
        ):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(run, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a stateless function to each Arrow batch. See `map_partitions`."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_texts(
    spark: SparkSession, text: Column, func: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """Apply `func` to size-bounded batches of `text`, which must be non-null, returning a `schema` struct per row."""
    ship_package(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def run(texts: pa.Array) -> pa.Array:
        chunks = _split_batch(pa.record_batch({"text": texts}))
        output = [
            pa.RecordBatch.from_pydict(dict(func(chunk["text"])), arrow_schema)
            for chunk in chunks
        ]
        return pa.chunked_array(
            [batch.to_struct_array() for batch in output], pa.struct(arrow_schema)
        ).combine_chunks()

    return run(text)


def to_column_batches(
    rows: Iterable[tuple],
    names: Sequence[str],
    batch_size: int,
    size_of: Callable[[tuple], int] = lambda row: 1,
) -> Iterator[Columns]:
    """Group rows into columnar batches for `map_partitions`, flushing each batch once it reaches `batch_size`."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += size_of(row)
        if size >= batch_size:
            yield dict(zip(names, map(list, zip(*buffer))))
            buffer, size = [], 0
    if buffer:
        yield dict(zip(names, map(list, zip(*buffer))))


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield `(start, stop)` ranges with a total size of at most `limit`. An oversized item gets its own range."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + limit, "right"
                )
            ),
        )
        yield start, stop
        start = stop


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    has_text = "text" in batch.schema.names
    sizes = (
        pc.binary_length(batch["text"]).to_numpy()
        if has_text
        else np.zeros(len(batch), np.int64)
    )
    return (
        batch.slice(start, stop - start)
        for start, stop in split_by_size(sizes, BATCH_TEXT_BYTES)
    )
