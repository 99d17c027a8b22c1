"""Exact size-based rollover of ordered records into archives.

A record starts a new archive if the current one already exceeds the size limit. Each split point
depends on the previous one, which would turn a high-volume log into one long sequential task.
Instead, the log is divided into chunks of bounded size. A `_Transition` maps each possible entry
state of a chunk to its exit state, and a parallel prefix scan over the transitions resolves each
chunk's actual entry state.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, pandas_udf

from loglathe.functions.time import MINUTE, bucket_number
from loglathe.plans.lineage import materialize
from loglathe.plans.windows import with_running_aggregate

# Pickle the UDF helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 16 * 2**20
_FAN_IN = 8
_TRANSITION_TYPE = (
    "struct<first: array<bigint>, last: array<bigint>, opened: array<bigint>>"
)
# The segment of an archive within one chunk: the records from split point `at` up to the next one.
_ARCHIVE_SEGMENT_SQL = """struct(
    int(opened + at) AS archive_no,
    cuts[at + 1] - cuts[at] AS records,
    coalesce(get(offsets, cuts[at + 1]), stop) - offsets[cuts[at]] AS bytes,
    ids[cuts[at]] AS first_id,
    get(ids, cuts[at + 1] - 1) AS last_id
)"""


def with_byte_offsets(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `offset`: the total `size` of the group's preceding records, ordered by `ts` and `record_id`."""
    return with_running_aggregate(
        records,
        "offset",
        F.sum,
        expr("bigint(size)"),
        keys=keys,
        order=["ts", "record_id"],
        slice_by=bucket_number("ts", 10 * MINUTE),
        include_current=False,
    ).fillna(0, ["offset"])


def plan_rollover(
    records: DataFrame,
    keys: Sequence[str],
    limits: Sequence[int],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Split each group of records into archives, once per size limit.

    Records must have `ts`, `record_id`, a positive `size` and non-null `keys`.
    Returns `max_bytes`, the `keys`, a 1-based `archive_no`, and each archive's `records`,
    `bytes`, `first_record_id` and `last_record_id`.
    """
    chunks = materialize(
        with_byte_offsets(
            materialize(records.select(*keys, "ts", "record_id", "size")), keys
        )
        .groupBy(*keys, expr(f"offset DIV {chunk_bytes:d} AS chunk"))
        .agg(
            expr("sort_array(collect_list(struct(offset, record_id))) AS records"),
            expr("max(offset + size) AS stop"),
        )
    ).selectExpr(
        f"explode(array({', '.join(f'{limit:d}L' for limit in limits)})) AS max_bytes",
        *keys,
        "chunk",
        "records.offset AS offsets",
        "records.record_id AS ids",
        "stop",
    )
    group_keys = ["max_bytes", *keys]
    transitions_df = chunks.select(
        *group_keys,
        "chunk",
        _build_transition_udf("offsets", "max_bytes").alias("passage"),
    )
    segments_df = (
        _with_entry_state(chunks, transitions_df, group_keys)
        .withColumn("cuts", _cut_positions_udf("offsets", "opened_at", "max_bytes"))
        .selectExpr(
            *group_keys,
            "chunk",
            f"inline(transform(sequence(0, size(cuts) - 2), at -> {_ARCHIVE_SEGMENT_SQL}))",
        )
        .where("records > 0")
    )
    return segments_df.groupBy(*group_keys, "archive_no").agg(
        expr("sum(records) AS records"),
        expr("sum(bytes) AS bytes"),
        expr("min_by(first_id, chunk) AS first_record_id"),
        expr("max_by(last_id, chunk) AS last_record_id"),
    )


def _with_entry_state(
    chunks: DataFrame, passages: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add each chunk's entry state using a recursive prefix scan over the transitions in `passages`.

    `opened` is the number of archives so far, and `opened_at` is the current archive's start offset.
    """
    multi_chunk_keys_df = passages.where("chunk > 0").select(*group_keys)
    if multi_chunk_keys_df.isEmpty():
        return chunks.selectExpr("*", "0L AS opened_at", "1L AS opened")
    parent_chunks_df = materialize(
        passages.join(multi_chunk_keys_df, group_keys, "left_semi")
        .groupBy(*group_keys, expr(f"chunk DIV {_FAN_IN} AS family"))
        .agg(expr("sort_array(collect_list(struct(chunk, passage))) AS members"))
        .selectExpr(
            *group_keys,
            "family AS chunk",
            "members.chunk AS numbers",
            "members.passage AS passages",
        )
    )
    composed_df = parent_chunks_df.select(
        *group_keys,
        "chunk",
        _compose_transitions_udf("passages", "max_bytes").alias("passage"),
    )
    entry_states_df = _with_entry_state(
        parent_chunks_df, composed_df, group_keys
    ).select(
        *group_keys,
        inline(
            _entry_states_udf("numbers", "passages", "opened_at", "opened", "max_bytes")
        ),
    )
    return chunks.join(entry_states_df, [*group_keys, "chunk"], "left").fillna(
        {"opened_at": 0, "opened": 1}
    )


class _Transition(NamedTuple):
    """The rollover state transition of a chunk, for each candidate first split point.

    If the first split is at offset `first[i]`, the chunk opens `opened[i]` archives, the last at
    offset `last[i]`. Only about one archive's worth of records are candidates, regardless of chunk size.
    """

    first: np.ndarray
    last: np.ndarray
    opened: np.ndarray


def _apply_transition(
    transition: _Transition, opened_at: np.ndarray, opened: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the current archive's start offset and the archive count after applying `transition`."""
    idx = np.searchsorted(transition.first, opened_at + limit, side="right")
    has_rollover = idx < len(transition.first)
    idx = np.where(has_rollover, idx, 0)
    return (
        np.where(has_rollover, transition.last[idx], opened_at),
        opened + has_rollover * transition.opened[idx],
    )


def _first_cut_candidates(offsets: np.ndarray, limit: int) -> slice:
    return slice(np.searchsorted(offsets, offsets[0] + limit, side="right") + 1)


def _build_transition(offsets: np.ndarray, limit: int) -> _Transition:
    """Build a chunk's transition, using pointer jumping to find the last split point for each candidate."""
    positions = np.arange(len(offsets))
    next_cut = np.searchsorted(offsets, offsets + limit, side="right")
    cut_counts = (next_cut < len(offsets)).astype(np.int64)
    last_cut = np.where(cut_counts, next_cut, positions)
    while cut_counts[last_cut].any():
        cut_counts = cut_counts + cut_counts[last_cut]
        last_cut = last_cut[last_cut]
    candidates = _first_cut_candidates(offsets, limit)
    return _Transition(
        offsets[candidates], offsets[last_cut[candidates]], cut_counts[candidates] + 1
    )


def _compose_transitions(passages: Sequence[dict], limit: int) -> _Transition:
    """Compose the transitions of consecutive chunks into a single transition."""
    composed, *rest = (_Transition(**transition) for transition in passages)
    for transition in rest:
        extended = (
            composed.first,
            *_apply_transition(transition, composed.last, composed.opened, limit),
        )
        columns = [np.concatenate(pair) for pair in zip(extended, transition)]
        composed = _Transition(
            *(column[_first_cut_candidates(columns[0], limit)] for column in columns)
        )
    return composed


def _scan_entry_states(
    numbers: np.ndarray,
    passages: Sequence[dict],
    opened_at: int,
    opened: int,
    limit: int,
) -> Iterator[dict]:
    """Yield the entry state of each consecutive chunk, given the entry state of the first."""
    for chunk_number, transition in zip(numbers, passages):
        yield {
            "chunk": int(chunk_number),
            "opened_at": int(opened_at),
            "opened": int(opened),
        }
        opened_at, opened = _apply_transition(
            _Transition(**transition), opened_at, opened, limit
        )


def _cut_positions(offsets: np.ndarray, opened_at: int, limit: int) -> list[int]:
    """Return the indices of records that start an archive, preceded by 0 and followed by the record count."""
    next_cut = np.searchsorted(offsets, offsets + limit, side="right").tolist()
    cuts = [0, int(np.searchsorted(offsets, opened_at + limit, side="right"))]
    while cuts[-1] < len(offsets):
        cuts.append(next_cut[cuts[-1]])
    return cuts


def _build_transition_udf(*columns: str) -> Column:
    return pandas_udf(
        lambda *batch: pd.DataFrame(map(_build_transition, *batch)), _TRANSITION_TYPE
    )(*columns)


def _compose_transitions_udf(*columns: str) -> Column:
    return pandas_udf(
        lambda *batch: pd.DataFrame(map(_compose_transitions, *batch)), _TRANSITION_TYPE
    )(*columns)


def _entry_states_udf(*columns: str) -> Column:
    return_type = "array<struct<chunk: bigint, opened_at: bigint, opened: bigint>>"
    return pandas_udf(
        lambda *batch: pd.Series(map(list, map(_scan_entry_states, *batch))),
        return_type,
    )(*columns)


def _cut_positions_udf(*columns: str) -> Column:
    return pandas_udf(
        lambda *batch: pd.Series(map(_cut_positions, *batch)), "array<int>"
    )(*columns)
