"""Pack documents into training sequences using sum-of-squares online bin packing.

Each document is assigned on arrival to the window (bin) that minimises the sum of squared counts of partially
filled windows per fill level (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006). This keeps
gaps of all sizes available, so later documents can find an exact fit. A document longer than a window must be
split anyway, so the same rule also picks the split points, which fall on window boundaries.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from loglathe.llm.corpus import whole_text
from loglathe.llm.tokenizer import ID_TYPE, SharedTokenizer
from loglathe.llm.workers import to_column_batches, map_partitions

MIN_SPLIT_TOKENS = 16

_WINDOW_NUMBER_BITS = 36
_INFEASIBLE_COST = np.iinfo(np.int64).max
_PIECE_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)


class SumOfSquaresPacker:
    """Assigns items to windows of size `capacity`, based only on the number of windows at each fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.windows = 0
        self._counts = np.zeros(capacity + 1, np.int64)
        self._open: dict[int, list[int]] = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item without splitting it and return (window number, offset). Ties go to the fuller window."""
        costs = self._changes(size)[: self.capacity - size + 1]
        return self._put(len(costs) - 1 - int(costs[::-1].argmin()), size)

    def place_piece(self, size: int, min_split_tokens: int) -> tuple[int, int, int]:
        """Place as much of an item as fits in the lowest-cost window and return (length, window number, offset).

        Items are never split to fill a gap smaller than `min_split_tokens`. Ties go to the emptier window to
        minimise splitting.
        """
        costs = self._changes(size)[
            : max(1, self.capacity - min(size, min_split_tokens) + 1)
        ]
        fill_level = int(costs.argmin())
        length = min(size, self.capacity - fill_level)
        return length, *self._put(fill_level, length)

    def _put(self, fill_level: int, size: int) -> tuple[int, int]:
        if fill_level:
            window = self._open[fill_level].pop()
            self._counts[fill_level] -= 1
        else:
            window = self.windows
            self.windows += 1
        if fill_level + size < self.capacity:
            self._open[fill_level + size].append(window)
            self._counts[fill_level + size] += 1
        return window, fill_level

    def _changes(self, size: int) -> np.ndarray:
        """Return, per fill level, the change in the sum of squares from placing as much of the item as fits."""
        # Incrementing a count n adds 2n + 1; decrementing it subtracts 2n - 1. Empty and full windows are excluded.
        counts = self._counts[: self.capacity]
        costs = 1 - 2 * counts
        costs[0] = 0
        costs[: max(0, self.capacity - size)] += 2 * counts[size:] + 1
        costs[1:][counts[1:] == 0] = _INFEASIBLE_COST
        return costs


def pack_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    end_id: int,
    capacity: int = 2048,
    min_split_tokens: int = MIN_SPLIT_TOKENS,
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and pack the ids into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` (in the document), `length`, `doc_tokens`, `sequence_id`, `offset`
    (in the sequence, contiguous from 0) and `ids` (little-endian unsigned 32-bit integers). Only documents longer
    than `capacity` are split, and never to fill a gap smaller than `min_split_tokens`.

    Each partition is packed independently, ordered by `doc_id` and text hash, so there is no shuffle and task
    retries are deterministic. Sequence ids are unique but not consecutive. A null or empty text encodes to just
    `end_id`. Duplicate rows and null ids are packed like any others, other columns are ignored, and empty input
    produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pieces = _iter_packed_pieces(
            batches, tokenizer, end_id, SumOfSquaresPacker(capacity), min_split_tokens
        )
        return to_column_batches(pieces, (*_PIECE_NUMERIC_COLUMNS, "ids"), 1024)

    sorted_docs = (
        docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
        .sortWithinPartitions("doc_id", xxhash64("text"))
        .withColumn("part", spark_partition_id())
    )
    return map_partitions(
        sorted_docs,
        pack_partition,
        "".join(f"{name} long, " for name in _PIECE_NUMERIC_COLUMNS) + "ids binary",
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into sequences.

    Returns `sequence_id`, `n_tokens`, `piece_offsets` and `ids`, right-padded to `capacity` tokens.
    """
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.offset").alias("piece_offsets"),
            rpad(ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        )
    )


def _iter_packed_pieces(
    batches: Iterator[pa.RecordBatch],
    tokenizer: SharedTokenizer,
    end_id: int,
    packer: SumOfSquaresPacker,
    min_split_tokens: int,
) -> Iterator[tuple]:
    for batch in batches:
        batch_ids, doc_offsets = tokenizer.encode_documents(batch["text"], end_id)
        base_sequence_id = batch["part"][0].as_py() << _WINDOW_NUMBER_BITS
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), np.split(batch_ids, doc_offsets[1:-1])
        ):
            start, n_tokens = 0, len(ids)
            while start < n_tokens:
                if n_tokens <= packer.capacity:
                    length, window, offset = n_tokens, *packer.place(n_tokens)
                else:
                    length, window, offset = packer.place_piece(
                        n_tokens - start, min_split_tokens
                    )
                yield doc_id, start, length, n_tokens, base_sequence_id + window, offset, ids[
                    start : start + length
                ].tobytes()
                start += length
