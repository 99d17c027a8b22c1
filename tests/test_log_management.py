import gzip
import json
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, lit

from loglathe.functions.layouts import (
    app_text,
    json_line,
    parse_json_lines,
    server_text,
)
from loglathe.ingest.archiving import (
    DEPRECATION_LOGGER,
    DEFAULT_LOGGING_CONFIG,
    ArchiveSink,
    LogArchives,
    LoggingConfig,
    RetentionPolicy,
)
from loglathe.operators.loggers import (
    ROOT,
    LoggerRule,
    ServiceLogging,
    fan_out,
    filter_levels,
)
from loglathe.operators.retention import retain_by_size, retain_newest
from loglathe.operators.rollover import plan_rollover
from loglathe.session import configured
from loglathe.sinks.archives import ArchiveStore
from tests.brute_force import simulate_archive_rollover
from tests.crashes import Crash, crash_before_publishing
from tests.rows import NOON, lines, log_records
from tests.support import collect_multiset, collect_tuples

SERVICES = {
    "search": ServiceLogging(
        LoggerRule(ROOT, "info", ["main"]),
        [
            LoggerRule("a", "error", ["wide"]),
            LoggerRule("a.b", "trace", ["narrow", "main"]),
            LoggerRule("x", "info", ["own"], additive=False),
            LoggerRule("x.y", "info"),
        ],
    )
}


def test_most_specific_rule_sets_log_level(spark):
    cases = [
        ("a.b.c", "TRACE"),
        ("a.bc", "warn"),
        ("a", "Error"),
        ("ab", "info"),
        (None, "debug"),
        ("a.b", "loud"),
    ]
    rows = [{"logger": logger, "log_level": level} for logger, level in cases] + [
        {"service": "other", "logger": "a"}
    ]
    actual = collect_tuples(
        filter_levels(log_records(spark, rows), SERVICES),
        "record_id",
        "rule",
        "threshold",
    )
    assert actual == [
        (1, "a.b", "trace"),
        (3, "a", "error"),
        (4, "root", "info"),
        (7, "root", "info"),
    ]
    with pytest.raises(ValueError):
        LoggerRule("a", "loud")


def test_sink_inheritance_stops_at_non_additive_rule(spark):
    rows = [
        {"logger": "a.b"},
        {"logger": "x.y.z"},
        {"logger": None},
        {"service": "other"},
    ]
    actual = sorted(
        collect_tuples(fan_out(log_records(spark, rows), SERVICES), "record_id", "sink")
    )
    assert actual == [(1, "main"), (1, "narrow"), (1, "wide"), (2, "own"), (3, "main")]


def test_text_layouts(spark):
    full_row = {
        "ts": NOON + timedelta(microseconds=42_999),
        "log_level": "warn",
        "node_name": "n1",
        "marker": " [m]",
    }
    full_row |= {
        "logger": "org..\N{GRINNING FACE}x.Node",
        "message": "a\nb",
        "stack_trace": ["c", None, ""],
    }
    records = log_records(spark, [full_row, {"log_level": "deprecation"}])
    assert collect_tuples(records.select(server_text())) == [
        (
            "[2015-05-12T12:00:00,042][WARN ][o..\N{GRINNING FACE}.Node"
            + " " * 16
            + "] [n1] [m] a\nb\nc\n",
        ),
        ("[2015-05-12T12:00:00,000][DEPRECATION][" + " " * 25 + "] [] ",),
    ]
    assert collect_tuples(records.select(app_text()))[1] == (
        "[2015-05-12T12:00:00.000+00:00][DEPRECATION][] ",
    )


@pytest.mark.parametrize("chunk_bytes", [40, 3000, 10**6])
def test_rollover_matches_sequential_simulation(spark, chunk_bytes):
    rng = random.Random(chunk_bytes)
    limits = [0, 100, 2500, 10**9]
    sizes = [rng.choice([1, 20, 50, 50, 50, 400]) for _ in range(300)]
    rows = [
        (rng.choice("aaab"), NOON + timedelta(minutes=rng.randrange(90)), *pair)
        for pair in enumerate(sizes)
    ]
    rows.append(("alone", NOON, 300, 7))
    records = spark.createDataFrame(
        rows, "host string, ts timestamp, record_id bigint, size int"
    )
    expected = [
        (limit, host, *archive)
        for limit in limits
        for host in ("a", "alone", "b")
        for archive in simulate_archive_rollover(
            [row[2:] for row in sorted(rows) if row[0] == host], limit
        )
    ]
    assert (
        sorted(collect_tuples(plan_rollover(records, ["host"], limits, chunk_bytes)))
        == expected
    )


def test_retention_keeps_newest_files(spark):
    file_specs = [
        ("b", 0, 60),
        ("a", 0, 40),
        ("z", 1, None),
        ("c", 30, 1),
        ("d", 900, 0),
    ]
    rows = [
        ("h", name, NOON - timedelta(hours=age), size) for name, age, size in file_specs
    ] + [("g", "e", NOON, 5)]
    files = spark.createDataFrame(
        rows, "host string, file_name string, modified timestamp, bytes bigint"
    )
    size_results = sorted(
        collect_tuples(
            retain_by_size(files, ["host"], 100),
            "file_name",
            "running_bytes",
            "expired",
        )
    )
    assert [total for _, total, _ in size_results] == [100, 60, 101, 101, 5, 100]
    assert [name for name, _, is_expired in size_results if is_expired] == ["c", "d"]
    expired = collect_tuples(
        retain_newest(files, ["host"], 2).filter("expired"), "recency", "file_name"
    )
    assert sorted(expired) == [(3, "z"), (4, "c"), (5, "d")]


def test_json_archives_round_trip_edge_case_records(spark, tmp_path):
    special_chars = 'q" \\ \n \r \x00 \x85 \N{LINE SEPARATOR} \N{GRINNING FACE}'
    rows = [
        {"message": special_chars, "opaque_id": "", "stack_trace": []},
        {"stack_trace": [None, special_chars]},
        {},
        {},
    ]
    records = log_records(spark, rows)
    store = ArchiveStore(spark, str(tmp_path))
    store.write(records, json_line(), "first", max_bytes=10**6)
    columns = (
        "record_id",
        "ts",
        "log_level",
        "logger",
        "message",
        "opaque_id",
        "stack_trace",
    )
    assert collect_multiset(
        parse_json_lines(store.lines()), *columns
    ) == collect_multiset(records, *columns)
    (archive,) = tmp_path.rglob("*.gz")
    assert len(gzip.decompress(archive.read_bytes()).decode().splitlines()) == len(rows)


def test_task_written_archives_match_spark_writer_and_report_file_sizes(
    spark, tmp_path, monkeypatch
):
    hosts = ["007", "a/b=c:d %41+é", "..", "[x]{y}*?#'\"\\^\t"]
    records = log_records(
        spark,
        [{"host": host, "message": f"{i}\né"} for host in hosts for i in range(5)],
    )

    def write_and_read_archives(folder):
        store = ArchiveStore(spark, str(folder), keys=["host"])
        with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
            store.write(records, server_text(), "1", max_bytes=10**6)
        files = list(folder.rglob("*.gz"))
        assert collect_multiset(store.listing(), "file_name", "bytes") == {
            (f"file:{f}", f.stat().st_size): 1 for f in files
        }
        return {
            file.parent.relative_to(folder): gzip.decompress(file.read_bytes())
            for file in files
        }

    with monkeypatch.context() as patch:
        patch.setattr(
            ArchiveStore,
            "_read",
            lambda *_: pytest.fail("the driver would list every archive"),
        )
        task_output = write_and_read_archives(tmp_path / "by tasks")
    monkeypatch.setattr("loglathe.sinks.archives.is_reachable", lambda _: False)
    assert task_output == write_and_read_archives(tmp_path / "by spark") and len(
        task_output
    ) == len(hosts)


def test_archive_rollover_ordering_retention_and_idempotency(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        {
            "host": "007",
            "ts": NOON + timedelta(minutes=rng.randrange(1440)),
            "message": "m",
        }
        for _ in range(80)
    ]
    warning = {"host": "007", "logger": DEPRECATION_LOGGER, "log_level": "warn"}
    rows += [
        warning | {"message": f"w{i % 6}", "opaque_id": rng.choice([None, ""])}
        for i in range(30)
    ]
    config = LoggingConfig(
        DEFAULT_LOGGING_CONFIG.services,
        {
            "server_json": ArchiveSink(json_line, 2000, daily=True),
            "deprecation": ArchiveSink(json_line, 1, first_only=True),
        },
        RetentionPolicy(["server_json"], 1000, ["deprecation"], 4),
    )
    archives = LogArchives(spark, str(tmp_path), config)
    for _ in range(2):
        archives.run(log_records(spark, [*rows, {"log_level": "debug"}]), "day-1")

    files = sorted(tmp_path.glob("files/*/host=007/sink=server_json/*/*.gz"))
    texts = [gzip.decompress(file.read_bytes()).decode() for file in files]
    timestamps = [
        [json.loads(line)["@timestamp"] for line in text.splitlines()] for text in texts
    ]
    assert len(files) > 2 and all(len(text) < 2200 for text in texts)
    assert all(
        len({ts[:10] for ts in file_timestamps}) == 1 for file_timestamps in timestamps
    )
    assert (
        sum(timestamps, []) == sorted(sum(timestamps, []))
        and len(sum(timestamps, [])) == 80
    )
    counts_by_sink = dict(
        collect_tuples(archives.daily_contents().groupBy("sink").sum("records"))
    )
    assert counts_by_sink == {"server_json": 80, "deprecation": 6}

    sizes = [file.stat().st_size for file in reversed(files)]
    num_over_limit = sum(sum(sizes[: i + 1]) > 1000 for i in range(len(sizes)))
    expired = collect_multiset(archives.expiry_lists.read(), "host", "sink")
    assert num_over_limit and expired == {
        ("007", "server_json"): num_over_limit,
        ("007", "deprecation"): 2,
    }


def test_archive_state_persists_across_loads(spark, tmp_path):
    sinks = {
        "deprecation": DEFAULT_LOGGING_CONFIG.sinks["deprecation"],
        "server_json": ArchiveSink(lambda: lit("123456789"), 30),
    }
    archives = LogArchives(
        spark,
        str(tmp_path),
        LoggingConfig(
            DEFAULT_LOGGING_CONFIG.services,
            sinks,
            RetentionPolicy([], 0, list(sinks), 3),
        ),
    )
    for load_id in range(6):
        warning = {"logger": DEPRECATION_LOGGER, "log_level": "warn", "message": "old"}
        archives.run(log_records(spark, [warning, {}, {}]), str(load_id))
    record_counts = dict(
        collect_tuples(
            archives.store.contents().groupBy(concat("sink", "archive")).sum("records")
        )
    )
    assert record_counts == {
        "deprecation000001": 1,
        **{f"server_json00000{number}": 3 for number in (1, 2, 3, 4)},
    }
    assert collect_multiset(
        archives.expired(), "sink", "contains(file_name, 'archive=000001')"
    ) == {("server_json", True): 2}


def test_incremental_retention_matches_full_scan_and_skips_expired_files(
    spark, tmp_path, monkeypatch
):
    sinks = {"server_json": ArchiveSink(json_line, 10**6, daily=True)}
    config = LoggingConfig(
        DEFAULT_LOGGING_CONFIG.services, sinks, RetentionPolicy(list(sinks), 400)
    )
    archives = LogArchives(spark, str(tmp_path), config, merge_at=3)
    evaluated_counts = []
    original_past_retention = archives._past_retention

    def past_retention_spy(files):
        evaluated_counts.append(files.count())
        return original_past_retention(files)

    monkeypatch.setattr(archives, "_past_retention", past_retention_spy)
    for day in range(5):
        hosts = ["busy", "busy"] if day else ["busy", "quiet"]
        records = log_records(
            spark, [{"host": host, "ts": NOON + timedelta(days=day)} for host in hosts]
        )
        if day == 3:
            with pytest.raises(Crash), crash_before_publishing("retained"):
                archives.run(records, str(day))
        archives.run(records, str(day))
        remaining = sorted(tmp_path.glob("files/*/host=busy/*/*/*.gz"), reverse=True)
        over_limit = [
            file
            for i, file in enumerate(remaining)
            if sum(f.stat().st_size for f in remaining[: i + 1]) > 400
        ]
        expired = collect_tuples(archives.expiry_lists.read([str(day)]), "file_name")
        assert [Path(name.removeprefix("file:")) for name, in expired] == over_limit
        assert evaluated_counts[-1] == len(remaining) + hosts.count("quiet")
        for file in over_limit:
            file.unlink()
    assert (
        archives.expired().count()
        == 5 - len(list(tmp_path.glob("files/*/host=busy/*/*/*.gz")))
        >= 2
    )
    assert (
        len(archives.expiry_lists.parts()) == len(archives.store._contents.parts()) == 3
    )
