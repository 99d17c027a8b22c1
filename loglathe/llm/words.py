"""Vectorized tokenization, window hashing and shingling of text batches, with no per-token Python loop."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. The tokens of text `i` are `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each of the given token positions."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def all_owners(self) -> np.ndarray:
        """Return the text index for every token."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offsets of contiguous items with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data, offsets: np.ndarray, dtype: pa.DataType) -> pa.Array:
    """Build a string or binary array from `data` and `offsets` without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    """Build an Arrow list array with one list per input array. `arrays` must not be empty."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(list(map(len, arrays))).astype(np.int32),
        np.concatenate(arrays),
    )


def as_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on integers."""
    values = np.sort(values)
    return (
        values[np.concatenate([[True], values[1:] != values[:-1]])]
        if len(values)
        else values
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    # Leading and trailing whitespace produces empty tokens.
    blanks = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, blanks),
        offsets - np.searchsorted(blanks, offsets),
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into alphanumeric terms."""
    data, offsets = to_byte_buffers(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]+", " ")
    )
    return split_words(
        from_byte_buffers(
            data.tobytes().translate(_ASCII_PUNCTUATION_TO_SPACE), offsets, pa.string()
        )
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    hashes = map(xxhash.xxh3_64_intdigest, as_numpy(strings.cast(pa.binary())))
    return np.fromiter(hashes, np.uint64, len(strings)).view(np.int64)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` hashes."""
    hashes, num_windows = hashes.view(np.uint64), max(0, len(hashes) - width + 1)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        window_hashes += hashes[offset : offset + num_windows]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
    return window_hashes.view(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted distinct hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words produces a single shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.distinct)[words.codes]
    window_hashes = hash_windows(word_hashes, width)
    return [
        (
            sorted_distinct(window_hashes[start : stop - width + 1])
            if stop - start >= width
            else hash_windows(word_hashes[start:stop], max(1, stop - start))
        )
        for start, stop in pairwise(words.offsets.tolist())
    ]
