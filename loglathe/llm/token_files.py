"""Store a corpus as a single stream of token ids, in binary files that support random access to any token.

The file layout is little-endian: the 8-byte magic `TOKDAC01`; a 64-bit document count; a document table with each
document's id (64 bits), token count (32 bits) and null-id flag (8 bits); then all token ids as directly addressable
codes. A Parquet table, `manifest`, stored alongside the files records their order and start offsets.

Each task attempt writes to unique file names, and only files from the attempt that Spark commits are added to the
manifest. A lost executor can leave orphaned files, but cannot corrupt the stream.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from loglathe.llm.addressable_codes import CodeReader, encode
from loglathe.llm.corpus import whole_text, working_tables
from loglathe.llm.tokenizer import ID_TYPE, SharedTokenizer
from loglathe.llm.words import as_numpy, from_byte_buffers, sizes_to_offsets
from loglathe.llm.workers import (
    to_column_batches,
    map_batches,
    map_partitions,
    split_by_size,
)
from loglathe.plans.parallelism import spread
from loglathe.plans.windows import with_running_aggregate
from loglathe.storage import Location

MAGIC = b"TOKDAC01"
FILE_TOKENS = 2**22

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("unnamed", "?")])
_HEADER_BYTES = len(MAGIC) + 8
_TOKENS_PER_READ = 2**19
_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_docs long"


class TokenFile:
    """Reader for an open token file. `codes[i]` returns the i-th token id."""

    def __init__(self, file: pa.NativeFile):
        header = file.read_at(_HEADER_BYTES, 0)
        if not header.startswith(MAGIC):
            raise ValueError("not a token file")
        self._file = file
        self._table_bytes = (
            int.from_bytes(header[len(MAGIC) :], "little") * _DOCUMENT_DTYPE.itemsize
        )
        self.codes = CodeReader(file.read_at, _HEADER_BYTES + self._table_bytes)

    def documents(self) -> np.ndarray:
        """Return `doc_id`, `n_tokens` and `unnamed` (the null-id flag) for each document, in file order."""
        return np.frombuffer(
            self._file.read_at(self._table_bytes, _HEADER_BYTES), _DOCUMENT_DTYPE
        )


@contextmanager
def open_token_file(uri: str) -> Iterator[TokenFile]:
    """Open a token file without Spark, for example from a training job's data loader."""
    filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        yield TokenFile(file)


@dataclass(frozen=True)
class TokenCorpus:
    """A corpus of token files in `folder`, which must be accessible to executors through an Arrow filesystem."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer: SharedTokenizer,
        end_id: int,
        tokens_per_file: int = FILE_TOKENS,
    ) -> None:
        """Tokenize each `text` without truncation, append `end_id`, and write the ids in ascending `doc_id` order.

        A null or empty text produces only `end_id`. Rows with duplicate `doc_id`s are all written, ordered by text
        hash, and null `doc_id`s sort last. A file is closed once it has at least `tokens_per_file` tokens; documents
        are never split across files. Other columns are ignored, and empty input produces an empty manifest. Raises
        `FileExistsError` if the folder already has a manifest.
        """
        if self._manifest.exists():
            raise FileExistsError(f"{self.folder} holds a token corpus already")
        (self._root / "files").make_folder()
        files_uri = self._files_uri

        def write_file(
            file_index: int, partition_id: int, doc_table: np.ndarray, ids: np.ndarray
        ) -> tuple:
            name = f"tokens-{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.dac"
            _write_file(f"{files_uri}/{name}", doc_table, ids)
            return partition_id, file_index, name, len(doc_table), len(ids)

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            file_contents = enumerate(
                _iter_file_contents(batches, tokenizer, end_id, tokens_per_file)
            )
            entries = (
                write_file(file_index, *content)
                for file_index, content in file_contents
            )
            return to_column_batches(
                entries, ("part", "number", "file", "n_docs", "n_tokens"), 1024
            )

        sort_keys = col("doc_id").asc_nulls_last(), col("text_hash")
        sorted_docs = (
            docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
            .withColumn("text_hash", xxhash64("text"))
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "text", spark_partition_id().alias("part"))
        )
        schema = "part int, number int, file string, n_docs long, n_tokens long"
        with working_tables(self.spark) as store, self._root.staging() as staged:
            file_offsets = with_running_aggregate(
                store(map_partitions(sorted_docs, write_partition, schema)),
                "start",
                F.sum,
                col("n_tokens"),
                keys=[],
                order=["part", "number"],
                slice_by=expr("part div 1024"),
                include_current=False,
            )
            file_offsets.selectExpr(
                "file", "coalesce(start, 0) AS start", "n_tokens", "n_docs"
            ).write.parquet(staged.path)
            staged.publish_as(self._manifest)

    def manifest(self) -> DataFrame:
        """Return one row per file: its name (`file`), first token offset (`start`), `n_tokens` and `n_docs`."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest.path)

    def documents(self) -> DataFrame:
        """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (packed as little-endian uint32)."""
        files_uri = self._files_uri

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_token_file(f"{files_uri}/{entry['file']}") as file:
                    yield from _read_documents(file, entry["start"])

        files = spread(self.manifest().select("file", "start"), "file")
        return map_partitions(
            files, read_files, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return each row's `position` in the stream and its `token_id`, which is null if out of range."""
        files_uri = self._files_uri

        def fetch_tokens(batch: pa.RecordBatch) -> dict:
            token_ids = [None] * len(batch)
            offsets = batch["place"].to_pylist()
            files = batch["file"].dictionary_encode()
            file_indices = files.indices.fill_null(-1).to_numpy()
            for file_index, name in enumerate(files.dictionary.to_pylist()):
                with open_token_file(f"{files_uri}/{name}") as file:
                    for row in np.flatnonzero(file_indices == file_index):
                        token_ids[row] = file.codes[offsets[row]]
            return {"position": batch["position"], "token_id": token_ids}

        blocks_expr = f"explode(sequence(start div {FILE_TOKENS}, (start + n_tokens - 1) div {FILE_TOKENS})) AS block"
        join_condition = expr(
            f"position div {FILE_TOKENS} = block AND position >= start AND position < start + n_tokens"
        )
        requested = positions.select(col("position").cast("long"))
        joined = requested.join(
            self.manifest().selectExpr("*", blocks_expr), join_condition, "left"
        )
        lookups = joined.selectExpr(
            "position", "file", "position - start AS place"
        ).sortWithinPartitions("file")
        return map_batches(lookups, fetch_tokens, "position long, token_id long")

    @property
    def _root(self) -> Location:
        return Location(self.spark, self.folder)

    @property
    def _manifest(self) -> Location:
        return self._root / "manifest"

    @property
    def _files_uri(self) -> str:
        return (self._root / "files").uri()


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch],
    tokenizer: SharedTokenizer,
    end_id: int,
    tokens_per_file: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Tokenize `batches` and yield the partition id, document table and token ids for each output file."""
    doc_tables, ids = [], []
    for batch in batches:
        batch_ids, offsets = tokenizer.encode_documents(batch["text"], end_id)
        columns = (
            batch["doc_id"].fill_null(0).to_numpy(),
            np.diff(offsets),
            as_numpy(batch["doc_id"].is_null()),
        )
        partition_id = batch["part"][0].as_py()
        doc_tables.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
        ids.append(batch_ids)
        if sum(map(len, ids)) >= tokens_per_file:
            yield partition_id, np.concatenate(doc_tables), np.concatenate(ids)
            doc_tables, ids = [], []
    if doc_tables:
        yield partition_id, np.concatenate(doc_tables), np.concatenate(ids)


def _write_file(uri: str, doc_table: np.ndarray, ids: np.ndarray) -> None:
    filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
    with filesystem.open_output_stream(path) as file:
        for section in (
            MAGIC,
            len(doc_table).to_bytes(8, "little"),
            doc_table.tobytes(),
            encode(ids),
        ):
            file.write(section)


def _read_documents(file: TokenFile, file_start: int) -> Iterator[dict]:
    doc_table = file.documents()
    sizes = doc_table["n_tokens"].astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    for start, stop in split_by_size(sizes, _TOKENS_PER_READ):
        ids = file.codes.read(int(offsets[start]), int(offsets[stop]))
        yield {
            "doc_id": pa.array(
                doc_table["doc_id"][start:stop].copy(),
                mask=doc_table["unnamed"][start:stop].copy(),
            ),
            "start": file_start + offsets[start:stop],
            "n_tokens": sizes[start:stop],
            "ids": from_byte_buffers(
                ids,
                (offsets[start : stop + 1] - offsets[start]) * ID_TYPE.itemsize,
                pa.binary(),
            ),
        }
