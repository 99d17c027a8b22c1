"""Tests for file appends, log rotation and file name reuse. All log lines, valid or corrupt, are synthetic."""

import gzip
import math
import os
import random
import re
import time
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from loglathe.ingest.text_files import TextFileShipping
from loglathe.sinks.event_table import EventTable
from loglathe.sources.byte_ranges import FileRotatedError, read_lines, scan_range
from loglathe.sources.log_files import FileChangedError
from tests.support import collect_tuples


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "web [1]").mkdir()
    return tmp_path / "web [1]"


def make_tailing_job(job_type, tmp_path):
    return job_type(
        f"{tmp_path}/web*/server*", f"{tmp_path}/output", f"{tmp_path}/state"
    )


@pytest.fixture
def job(tmp_path):
    return make_tailing_job(TextFileShipping, tmp_path)


def append(file, text):
    with file.open("a") as stream:
        stream.write(text)


def rotate(active_log, scheme, rotation_number):
    """Archive and truncate the active log, using `scheme` to mimic the naming and compression of rotation tools."""
    name, gzip_suffix = scheme
    if name == "numbered":
        for i in range(rotation_number - 1, 0, -1):
            active_log.with_name(f"server.log.{i}{gzip_suffix}").rename(
                active_log.with_name(f"server.log.{i + 1}{gzip_suffix}")
            )
        name = "server.log.1"
    archive = active_log.parent / f"{name.format(rotation_number)}{gzip_suffix}"
    archive.parent.mkdir(exist_ok=True)
    archive.write_bytes(
        gzip.compress(active_log.read_bytes())
        if gzip_suffix
        else active_log.read_bytes()
    )
    active_log.write_text("")


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.sampled_from([b"H", b"a", b"\n", b"\r"])).map(b"".join),
    st.integers(1, 9),
    st.booleans(),
)
def test_each_line_is_read_exactly_once_for_any_range_size(
    tmp_path_factory, content, range_size, is_complete
):
    file = tmp_path_factory.getbasetemp() / "ranges.log"
    file.write_bytes(content)
    lines = re.finditer(b".*\n|.+" if is_complete else b".*\n", content)
    expected = [(line.start(), line[0].rstrip(b"\n")) for line in lines]
    start_offsets = range(0, len(content), range_size)
    path = file.as_uri()
    ranges = [
        scan_range(
            path,
            start,
            min(start + range_size, len(content)),
            not start,
            is_complete,
            re.compile("H"),
        )
        for start in start_offsets
    ]
    batches = (
        batch
        for byte_range in ranges
        for batch in read_lines(
            path, byte_range["start"], byte_range["stop"], byte_range["checksum"]
        )
    )
    assert [
        (line["log_offset"], line["message"])
        for batch in batches
        for line in batch.to_pylist()
    ] == expected
    assert sum(byte_range["lines"] for byte_range in ranges) == len(expected)
    header_offsets = [
        byte_range["header_at"]
        for byte_range in ranges
        if byte_range["header_at"] is not None
    ]
    assert (
        header_offsets[-1:]
        == [offset for offset, line in expected if line.startswith(b"H")][-1:]
    )


def test_read_lines_raises_if_range_changes_after_scan(tmp_path):
    (tmp_path / "a.log").write_text("counted\n")
    byte_range = scan_range(
        (tmp_path / "a.log").as_uri(), 0, math.inf, True, False, None
    )
    (tmp_path / "a.log").write_text("another\n")
    with pytest.raises(FileRotatedError):
        list(
            read_lines(
                (tmp_path / "a.log").as_uri(),
                0,
                byte_range["stop"],
                byte_range["checksum"],
            )
        )


def test_stream_tolerates_mtime_change_and_raises_on_file_name_reuse(spark, logs, job):
    (logs / "server.log.1").write_text("day one\n")
    os.utime(logs / "server.log.1", (10**9, 10**9))
    job.run(spark)
    os.utime(logs / "server.log.1", (10**9 + 5, 10**9 + 5))
    (logs / "server-other.log").write_text("more\n")
    job.run(spark)
    (logs / "server.log.1").rename(logs / "server.log.2")
    (logs / "server.log.1").write_text("day two\n")
    with pytest.raises(FileChangedError, match="server.log.1"):
        job.run(spark)
    assert sorted(collect_tuples(job.events(spark), "message")) == [
        ("day one",),
        ("more",),
    ]


def test_running_stream_reads_history_only_for_modified_files(spark, logs, job):
    def ingest_new_file(name):
        (logs / ".incoming").write_text(f"{name}\n")
        os.utime(logs / ".incoming", (10**9, 10**9))
        (logs / ".incoming").rename(logs / name)
        # Wait twice: the first call may return after a directory listing that started before the file existed.
        for _ in range(2):
            query.processAllAvailable()

    query = job.start(spark, every="100 milliseconds")
    try:
        with patch.object(EventTable, "read", side_effect=AssertionError):
            ingest_new_file("server-a.log")
            ingest_new_file("server-b.log")
        append(logs / "server-a.log", "grown\n")
        with pytest.raises(Exception, match="server-a.log has changed"):
            ingest_new_file("server-c.log")
    finally:
        query.stop()
    assert job.events(spark).count() == 2
