"""Read byte ranges of log files on executors. Offsets always refer to uncompressed bytes."""

import hashlib
import io
import re
import sys
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CODECS = {"gz": "gzip", "gzip": "gzip", "bz2": "bz2", "zst": "zstd", "zstd": "zstd"}
FINGERPRINT_BYTES = 1024

_BLOCK_BYTES = 4 * 2**20


class FileRotatedError(RuntimeError):
    """Raised when a file is rotated during a run. The next run retries the same work at the file's new location."""


def detect_codec(path: str) -> str | None:
    return CODECS.get(path.rpartition(".")[2].lower())


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="%/:@"))


def is_reachable(uri: str) -> bool:
    """Return whether Arrow can find a directory at `uri`. Arrow supports fewer file systems than Spark."""
    try:
        filesystem, fs_path = resolve_path(uri)
        return filesystem.get_file_info(fs_path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def exists(path: str) -> bool:
    filesystem, fs_path = resolve_path(path)
    return filesystem.get_file_info(fs_path).is_file


def get_file_size(path: str) -> int:
    """Return the current file size in bytes, or 0 if the file does not exist."""
    filesystem, fs_path = resolve_path(path)
    return filesystem.get_file_info(fs_path).size or 0


def fingerprint_head(path: str) -> int:
    """Return a fingerprint of the beginning of the first line."""
    with _open_at_offset(path, 0) as reader:
        return _fingerprint(reader.readline(FINGERPRINT_BYTES).removesuffix(b"\n"))


def fingerprint_tail(path: str, offset: int) -> int:
    """Return a fingerprint of the bytes immediately before `offset`."""
    with _open_at_offset(path, max(0, offset - FINGERPRINT_BYTES)) as reader:
        return _fingerprint(reader.read(min(offset, FINGERPRINT_BYTES)))


def scan_range(
    path: str,
    low: int,
    high: float,
    line_aligned: bool,
    finished: bool,
    header: re.Pattern | None,
) -> dict:
    """Summarize the lines that start in [`low`, `high`). `line_aligned` means a line is known to start at `low`.

    Return their `start`, `stop`, count (`lines`), `checksum` and `tail` fingerprint, plus the offset (`header_at`) and
    `lines_before` of the last line starting with `header`. An unterminated line only counts in a `finished` file.
    """
    stats = {"lines": 0, "checksum": 0, "header_at": None, "lines_before": None}
    with _open_at_offset(path, max(0, low - FINGERPRINT_BYTES)) as reader:
        tail = reader.read(min(low, FINGERPRINT_BYTES))
        partial_line = (
            b"" if line_aligned or tail.endswith(b"\n") else reader.readline()
        )
        start = stop = low + len(partial_line)
        tail += partial_line
        while stop < high and (block := reader.read(min(_BLOCK_BYTES, high - stop))):
            if not block.endswith(b"\n"):
                block += reader.readline()
            if not block.endswith(b"\n"):
                high, block = stop, (
                    block if finished else block[: block.rfind(b"\n") + 1]
                )
            if header and (offset := _find_last_header(block, header)) is not None:
                stats |= {
                    "header_at": stop + offset,
                    "lines_before": stats["lines"] + block.count(b"\n", 0, offset),
                }
            stats["lines"] += block.count(b"\n", 0, -1) + bool(block)
            stats["checksum"] = zlib.crc32(block, stats["checksum"])
            stop, tail = (
                stop + len(block),
                tail[-FINGERPRINT_BYTES:] + block[-FINGERPRINT_BYTES:],
            )
    return stats | {
        "start": start,
        "stop": stop,
        "tail": _fingerprint(tail[-FINGERPRINT_BYTES:]),
    }


def read_lines(
    path: str, start: int, stop: int, expected_checksum: int
) -> Iterator[pa.StructArray]:
    """Yield the lines of a scanned range in blocks, each line with `log_offset`, `terminated` and binary `message`."""
    checksum = 0
    with _open_at_offset(path, start) as reader:
        while start < stop and (block := reader.read(min(_BLOCK_BYTES, stop - start))):
            if not block.endswith(b"\n"):
                block += reader.readline(stop - start - len(block))
            yield _split_lines(block, start)
            start, checksum = start + len(block), zlib.crc32(block, checksum)
    if (start, checksum) != (stop, expected_checksum):
        raise FileRotatedError(
            f"{path} no longer holds the lines that were counted in it; run again"
        )


def _split_lines(block: bytes, offset: int) -> pa.StructArray:
    if offset == 0 and block.startswith(BOM_UTF8):
        block = block.removeprefix(BOM_UTF8)
        offset = len(BOM_UTF8)
    newline_positions = np.flatnonzero(np.frombuffer(block, np.uint8) == ord("\n"))
    ends = (
        newline_positions
        if block.endswith(b"\n")
        else np.append(newline_positions, len(block))
    )
    starts = np.append(0, ends + 1)
    value_offsets = (starts - np.arange(len(starts))).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(value_offsets),
        pa.py_buffer(block.replace(b"\n", b"")),
    ]
    columns = (
        offset + starts[:-1],
        ends < len(block),
        pa.Array.from_buffers(pa.binary(), len(ends), buffers),
    )
    return pa.StructArray.from_arrays(columns, ["log_offset", "terminated", "message"])


def _find_last_header(block: bytes, header: re.Pattern) -> int | None:
    """Return the offset of the last line that starts with `header`, or None if there is none."""
    stop = len(block)
    while stop:
        start = block.rfind(b"\n", 0, stop - 1) + 1
        if header.match(
            block[start:stop]
            .decode(errors="replace")
            .removesuffix("\n")
            .removesuffix("\r")
        ):
            return start
        stop = start
    return None


def _open_at_offset(path: str, offset: int) -> io.BufferedReader:
    filesystem, fs_path = resolve_path(path)
    if codec := detect_codec(path):
        stream = filesystem.open_input_stream(fs_path, codec)
        while offset and (skipped := stream.read(min(offset, _BLOCK_BYTES))):
            offset -= len(skipped)
    else:
        stream = filesystem.open_input_file(fs_path)
        stream.seek(min(offset, stream.size()))
    return io.BufferedReader(stream)


def _fingerprint(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), signed=True)
