"""Load a `tokenizers` vocabulary once and broadcast it to all executors."""

import functools
import json
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from loglathe.llm.words import (
    as_numpy,
    from_byte_buffers,
    sizes_to_offsets,
    to_byte_buffers,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_REMEMBERED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 32
_PIECES_PER_CALL = 128


class SharedTokenizer:
    """The tokenizer in the JSON file `path`; by default `byte_bpe_50k.json` in the folder `$TOKENIZER_DIR`.

    Executors need no copy of the file. With `specials_as_text`, a special token that is spelled out in
    a text is encoded like any other text, and not as its own id.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        specials_as_text: bool = False,
    ):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        self._definition = spark.sparkContext.broadcast(
            file.read_text(encoding="utf-8")
        )
        self._specials_as_text = specials_as_text

    def encoder(self, markers: tuple[str, ...] = ()) -> "PieceEncoder":
        """Return the per-process encoder with `markers` as special tokens, appending new ones to the vocabulary."""
        return _get_encoder(
            self._definition.value, self._specials_as_text and not markers, markers
        )

    def save(self, path: str, markers: tuple[str, ...] = ()) -> None:
        """Write a new tokenizer file covering every id of `encoder(markers)`, for use with the trained model."""
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.add_special_tokens(list(markers))
        with open(path, "x", encoding="utf-8") as file:
            file.write(tokenizer.to_str())

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the per-text offsets."""
        ids, offsets = self.encoder().encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class PieceEncoder:
    """An encoder that caches token ids per word and produces the same ids as tokenizing whole texts.

    A byte-level tokenizer never merges across certain boundaries, such as between a visible character and a
    space. Texts are split into pieces at those boundaries, and their ids are kept in a bounded cache. Texts
    are not split for any other kind of tokenizer.
    """

    def __init__(
        self,
        definition: str,
        specials_as_text: bool = False,
        markers: tuple[str, ...] = (),
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.add_special_tokens(list(markers))
        self._tokenizer.encode_special_tokens = specials_as_text
        self._spellings = _get_token_bytes(json.loads(self._tokenizer.to_str()))
        self._token_bytes = (
            None
            if self._spellings is None
            else np.diff(to_byte_buffers(self._spellings)[1])
        )
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the per-text offsets."""
        data, text_offsets = to_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._token_bytes is not None:
            is_boundary[1:-1] = _find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = from_byte_buffers(data, boundaries, pa.string()).dictionary_encode()
        ids_by_piece = pa.array(
            self._look_up(as_numpy(pieces.dictionary).tolist()), pa.binary()
        )
        ids, piece_offsets = to_byte_buffers(ids_by_piece.take(pieces.indices))
        return (
            ids.view(ID_TYPE),
            piece_offsets[np.searchsorted(boundaries, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def encode_with_offsets(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's token ids and the `[start, stop)` character span of each token."""
        if self._token_bytes is None:
            for encoding in (
                self._tokenizer.encode(text, add_special_tokens=False) for text in texts
            ):
                yield np.array(encoding.ids, ID_TYPE), np.array(
                    encoding.offsets, np.int64
                ).reshape(-1, 2)
            return
        strings = pa.array(texts, pa.string())
        all_ids, offsets = self.encode(strings)
        cumulative_chars = np.cumsum(
            to_byte_buffers(strings)[0] & 0xC0 != 0x80, dtype=np.int32
        )
        byte_offsets = sizes_to_offsets(self._token_bytes.take(all_ids))
        spans = np.column_stack(
            [
                cumulative_chars[byte_offsets[:-1]] - 1,
                cumulative_chars[byte_offsets[1:] - 1],
            ]
        )
        for (start, stop), char_offset in zip(
            pairwise(offsets.tolist()), accumulate(map(len, texts), initial=0)
        ):
            yield all_ids[start:stop], spans[start:stop] - char_offset

    def decode(self, ids: np.ndarray) -> str:
        """Decode `ids` to text, including special tokens."""
        return self.decode_runs(ids, np.array([[0, len(ids)]]))[0]

    def decode_runs(self, ids: np.ndarray, spans: np.ndarray) -> list[str]:
        """Decode `ids[start:stop]` for each `(start, stop)` pair in `spans`."""
        if self._spellings is None:
            return [
                self._tokenizer.decode(
                    ids[start:stop].tolist(), skip_special_tokens=False
                )
                for start, stop in spans
            ]
        data, offsets = to_byte_buffers(self._spellings.take(ids))
        return [
            str(data[start:stop], "utf-8", "replace")
            for start, stop in offsets[spans].tolist()
        ]

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        piece_ids = list(map(self._known.get, pieces))
        cache_misses = [index for index, ids in enumerate(piece_ids) if ids is None]
        encoded = self._encode_pieces([pieces[index] for index in cache_misses])
        # Evict the newest entries first, since frequent words tend to be cached early.
        for _ in range(
            min(len(self._known), len(self._known) + len(encoded) - _REMEMBERED_PIECES)
        ):
            self._known.popitem()
        for index in cache_misses:
            piece = pieces[index]
            piece_ids[index] = encoded[piece]
            if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
                self._known[piece] = piece_ids[index]
        return piece_ids

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        encoded = {}
        if self._token_bytes is not None:
            # Batch words to amortize per-call overhead. Concatenating these pieces preserves their safe boundaries.
            words = [
                piece
                for piece in pieces
                if piece[0] in " \n" and not piece[-1].isspace()
            ]
            batch_starts = range(0, len(words), _PIECES_PER_CALL)
            ids = self._ids(
                "".join(words[start : start + _PIECES_PER_CALL])
                for start in batch_starts
            )
            word_offsets = np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]),
                to_byte_buffers(pa.array(words, pa.string()))[1],
            )
            data = ids.tobytes()
            spans = pairwise((word_offsets * ID_TYPE.itemsize).tolist())
            encoded = {
                word: data[start:stop] for word, (start, stop) in zip(words, spans)
            }
        return encoded | {
            piece: self._ids([piece]).tobytes()
            for piece in pieces
            if piece not in encoded
        }

    def _ids(self, texts: Iterable[str]) -> np.ndarray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of adjacent UTF-8 byte pairs that the byte-level pre-tokenizer is guaranteed to split."""
    before, after = data[:-1], data[1:]
    # Non-ASCII whitespace characters always start with the byte C2, E1, E2 or E3.
    is_visible = (before > 0x20) & (before < 0x7F)
    is_visible[1:] |= (data[:-2] > 0xC2) & (data[:-2] < 0xE0)
    is_visible[2:] |= (data[:-3] == 0xE0) | ((data[:-3] > 0xE3) & (data[:-3] < 0xF0))
    is_letter = (before | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    next_is_space = (after == ord(" ")) | (after == ord("\n"))
    next_is_punct = (after == ord(".")) | (after == ord(","))
    return (is_visible & next_is_space) | (is_letter & next_is_punct)


def _get_token_bytes(definition: dict) -> pa.Array | None:
    """Return the raw bytes for each token id, or None if texts cannot be split safely for this tokenizer."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    is_splittable = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= alphabet >= set("".join(model["vocab"]))
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(set(token["content"]) & set(" \n.,") for token in added_tokens)
    )
    if not is_splittable:
        return None
    # A byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at 256.
    unprintable = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), start=256)
    )
    bytes_by_id = {
        token_id: token.translate(unprintable).encode("latin-1")
        for token, token_id in model["vocab"].items()
    }
    bytes_by_id |= {token["id"]: token["content"].encode() for token in added_tokens}
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.binary(),
    )


@functools.lru_cache(maxsize=1)
def _get_encoder(
    definition: str, specials_as_text: bool, markers: tuple[str, ...]
) -> PieceEncoder:
    return PieceEncoder(definition, specials_as_text, markers)
