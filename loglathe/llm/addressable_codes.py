"""Directly addressable codes (DACs): a variable-length integer encoding with random access.

Each value is split into chunks, least significant bits first. Level k holds the k-th chunk of every value that has
one, and a continuation bitmap marks the values with more chunks. The number of set bits before a chunk is the index
of its successor in the next level, and a rank directory gives that number in constant time (Brisaboa, Ladra and
Navarro, "DACs: Bringing direct access to variable-length codes", 2013).

Layout (little-endian): a header of 64-bit integers with the number of levels, then each level's chunk width and count.
Each level follows with its chunks and, except for the last level, its bitmap and a 32-bit rank per 512 bits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# Frequent tokens have low ids: one byte covers 256 of them, and two more nibbles cover 65,536.
CHUNK_WIDTHS = (8, 4, 4, 8, 8)

_RANK_BITS = 512

ReadAt = Callable[[int, int], bytes]


def encode(values: np.ndarray, widths: Sequence[int] = CHUNK_WIDTHS) -> bytes:
    """Encode fewer than 2**32 unsigned integers as a DAC. Each of `widths` must be 1, 2, 4 or 8."""
    if set(widths) - {1, 2, 4, 8}:
        raise ValueError(f"chunk widths must be 1, 2, 4 or 8: {widths}")
    level_headers, sections = [], []
    for width in widths:
        level_headers += [width, len(values)]
        sections.append(_pack(values.astype(np.uint8) & (2**width - 1), width))
        values = values >> width
        has_next_chunk = values != 0
        if not has_next_chunk.any():
            return b"".join(
                [np.array([len(level_headers) // 2, *level_headers], "<u8"), *sections]
            )
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        block_offsets = np.arange(0, len(bitmap), _RANK_BITS // 8)
        block_popcounts = np.add.reduceat(
            np.bitwise_count(bitmap), block_offsets, dtype=np.int64
        )
        sections += [
            bitmap,
            (np.cumsum(block_popcounts) - block_popcounts).astype("<u4"),
        ]
        values = values.compress(has_next_chunk)
    raise ValueError(f"a value needs more than {sum(widths)} bits")


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class CodeReader:
    """Random-access reader for a DAC at `offset`. Fetches only the bytes it needs via `read_at(size, offset)`."""

    def __init__(self, read_at: ReadAt, offset: int = 0):
        self._read_at = read_at
        num_levels = int.from_bytes(read_at(8, offset), "little")
        level_headers = (
            np.frombuffer(read_at(16 * num_levels, offset + 8), "<u8")
            .reshape(-1, 2)
            .tolist()
        )
        offset += 8 + 16 * num_levels
        self._levels = []
        for width, count in level_headers:
            bitmap_offset = offset + _ceil_div(width * count, 8)
            self._levels.append(
                _Level(
                    width,
                    count,
                    offset,
                    bitmap_offset,
                    bitmap_offset + _ceil_div(count, 8),
                )
            )
            offset = self._levels[-1].ranks_at + 4 * _ceil_div(count, _RANK_BITS)

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, position + 1)[0])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in `[start, stop)`, using one rank lookup per level."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start} to {stop} is not within {len(self)} values")
        return self._read(0, start, stop)

    def _read(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._fields(level.chunks_at, level.width, start, stop).astype("<u4")
        if depth + 1 < len(self._levels):
            continued = np.flatnonzero(
                self._fields(level.bitmap_at, 1, start, stop).view(bool)
            )
            if len(continued):
                next_start = self._rank(level, start)
                values[continued] |= (
                    self._read(depth + 1, next_start, next_start + len(continued))
                    << level.width
                )
        return values

    def _rank(self, level: _Level, position: int) -> int:
        """Count the continuation bits set before `position`."""
        block = position // _RANK_BITS
        block_rank = int.from_bytes(
            self._read_at(4, level.ranks_at + 4 * block), "little"
        )
        return block_rank + int(
            self._fields(level.bitmap_at, 1, block * _RANK_BITS, position).sum()
        )

    def _fields(self, offset: int, width: int, start: int, stop: int) -> np.ndarray:
        first_byte, num_skipped = divmod(start, 8 // width)
        packed = np.frombuffer(
            self._read_at(_ceil_div(stop * width, 8) - first_byte, offset + first_byte),
            np.uint8,
        )
        return _unpack(packed, width)[num_skipped : num_skipped + stop - start]


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    packed = np.zeros(_ceil_div(len(chunks) * width, 8), np.uint8)
    for field_index in range(8 // width):
        field_values = chunks[field_index :: 8 // width]
        packed[: len(field_values)] |= field_values << (field_index * width)
    return packed


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return np.unpackbits(packed, bitorder="little")
    return np.stack(
        [(packed >> shift) & (2**width - 1) for shift in range(0, 8, width)], axis=1
    ).ravel()
