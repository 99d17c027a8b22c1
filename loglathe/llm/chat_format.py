"""Format conversations as token ids with a loss mask.

Each conversation is rendered in full and tokenized once, keeping the character offsets of its tokens. The spans
that contribute to the loss are then mapped to tokens by binary search, so the mask aligns exactly with the ids
used in training.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loglathe.llm.corpus import whole_text
from loglathe.llm.tokenizer import SharedTokenizer
from loglathe.llm.words import to_list_array, as_numpy, sizes_to_offsets
from loglathe.llm.workers import to_column_batches, map_batches, map_partitions
from loglathe.plans.parallelism import spread

START, SEPARATOR, END = MARKERS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")

_CHARS_PER_BATCH = 2**20


def escape_special_tokens(text: str) -> str:
    r"""Add a backslash to each `<|`, `<\|`, `<\\|` and so on, so input text is never parsed as a special token."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text) if "<" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text) if "<" in text else text


def render_turns(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Render `(role, text)` turns as one string and return it with the character span of each turn's body."""
    parts, spans, offset = [], [], 0
    for role, text in turns:
        header = f"{START}{escape_special_tokens(role)}{SEPARATOR}"
        body = escape_special_tokens(text)
        spans.append((offset + len(header), offset + len(header) + len(body)))
        parts.append(f"{header}{body}{END}\n")
        offset += len(parts[-1])
    return "".join(parts), spans


def parse(rendered: str) -> list[tuple[str, str]]:
    """Parse text produced by `render_turns` back into `(role, text)` turns."""
    turns = (
        turn.removeprefix(START).partition(SEPARATOR)
        for turn in rendered.split(f"{END}\n")[:-1]
    )
    return [(unescape(role), unescape(text)) for role, _, text in turns]


def mask_spans(token_spans: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Return a mask of the tokens that overlap any of `spans`. Both inputs are sorted, half-open character ranges."""
    starts, stops = np.array(spans, np.int64).reshape(-1, 2).T
    lows = np.searchsorted(token_spans[:, 1], starts, "right")
    highs = np.searchsorted(token_spans[:, 0], stops)
    mask = np.zeros(len(token_spans), bool)
    for low, high in zip(lows[starts < stops], highs[starts < stops]):
        mask[low:high] = True
    return mask


def format_conversations(
    turns_df: DataFrame,
    tokenizer: SharedTokenizer,
    loss_roles: Collection[str] = ("assistant",),
    learn_end_marker: bool = False,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into `formatted` text, `input_ids` and a `loss_mask`.

    Returns one row per conversation, regardless of length, with its `conv_id` and `n_turns`; use `split_into_windows`
    to fit a model's context length. The mask selects the text of `loss_roles` turns, plus their end markers if
    `learn_end_marker` is set. The markers are special tokens, so no token crosses a text boundary. Markers missing
    from the vocabulary get new ids, and `tokenizer.save(path, MARKERS)` writes the extended vocabulary for training.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as repeated turns. Rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """

    def render_conversation(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
        text, spans = render_turns(turns)
        end_len = len(END) if learn_end_marker else 0
        loss_spans = [
            (start, stop + end_len)
            for (role, _), (start, stop) in zip(turns, spans)
            if role in loss_roles
        ]
        return conv_id, len(turns), loss_spans, text

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = (
            render_conversation(
                conv_id, [(row["role"], row["text"]) for row in conv_rows]
            )
            for conv_id, conv_rows in groupby(rows, lambda row: row["conv_id"])
        )
        names = ("conv_id", "n_turns", "spans", "formatted")
        for columns in to_column_batches(
            conversations, names, _CHARS_PER_BATCH, size_of=lambda row: len(row[-1])
        ):
            input_ids, offsets = zip(
                *tokenizer.encoder(MARKERS).encode_with_offsets(columns["formatted"])
            )
            masks = list(map(mask_spans, offsets, columns.pop("spans")))
            yield columns | {
                "input_ids": to_list_array([ids.astype(np.int32) for ids in input_ids]),
                "loss_mask": to_list_array(masks),
            }

    clean_df = turns_df.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        whole_text("role"),
        whole_text(),
    ).toDF("conv_id", "turn", "role", "text")
    sorted_df = spread(clean_df, "conv_id").sortWithinPartitions(
        "conv_id", col("turn").asc_nulls_last(), "role", "text"
    )
    schema = "conv_id long, n_turns long, formatted string, input_ids array<int>, loss_mask array<boolean>"
    return map_partitions(sorted_df, format_partition, schema)


def split_into_windows(formatted_df: DataFrame, max_tokens: int) -> DataFrame:
    """Split `format_conversations` rows into windows with `conv_id`, `part` (0-based), `input_ids` and `loss_mask`."""
    ids, mask = (
        f"slice({name}, start, {max_tokens:d}) AS {name}"
        for name in ("input_ids", "loss_mask")
    )
    starts = f"sequence(1, size(input_ids), {max_tokens:d})"
    window = f"struct(number AS part, {ids}, {mask})"
    return formatted_df.selectExpr(
        "conv_id", f"inline(transform({starts}, (start, number) -> {window}))"
    )


def decode_conversations(
    formatted_df: DataFrame, tokenizer: SharedTokenizer
) -> DataFrame:
    """Decode the output of `format_conversations` using only its token ids and loss masks.

    Returns `conv_id`, `turns` (role and text), `loss_texts` (the unescaped text of each contiguous run of tokens
    selected by the mask) and `formatted_chars`.
    """

    def decode(batch: pa.RecordBatch) -> dict:
        ids, mask = (
            as_numpy(batch[name].flatten()) for name in ("input_ids", "loss_mask")
        )
        offsets = sizes_to_offsets(as_numpy(batch["input_ids"].value_lengths()))
        runs = _find_masked_runs(mask, offsets)
        row_spans = np.column_stack([offsets[:-1], offsets[1:]])
        decoded = tokenizer.encoder(MARKERS).decode_runs(
            ids, np.concatenate([row_spans, runs])
        )
        texts = decoded[: len(row_spans)]
        loss_texts = list(map(unescape, decoded[len(row_spans) :]))
        return {
            "conv_id": batch["conv_id"],
            "turns": list(map(parse, texts)),
            "loss_texts": [
                loss_texts[start:stop]
                for start, stop in pairwise(np.searchsorted(runs[:, 0], offsets))
            ],
            "formatted_chars": list(map(len, texts)),
        }

    fields_ddl = "turns array<struct<role: string, text: string>>, loss_texts array<string>, formatted_chars long"
    return map_batches(
        formatted_df.select("conv_id", "input_ids", "loss_mask"),
        decode,
        f"conv_id long, {fields_ddl}",
    )


def _find_masked_runs(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the half-open token range of each run of True in `mask`, splitting runs at `offsets`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return np.column_stack(
        [
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        ]
    )
