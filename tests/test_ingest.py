"""Test file ingestion jobs, including restarts. All log lines, valid or corrupted, are synthetic."""

import gzip
import json
import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from loglathe.ingest.access import AccessLogIngest, HitStore
from loglathe.ingest.custom import JobConfigError
from loglathe.ingest.examples import failed_requests_job
from loglathe.ingest.job import run_jobs
from loglathe.ingest.metrics import MetricIngest
from loglathe.ingest.text_files import TextFileShipping
from loglathe.operators.filters import TimeRange
from loglathe.operators.processors import Rename, Set
from loglathe.operators.routing import Routes
from loglathe.session import configured
from loglathe.sources import log_files, schemas
from loglathe.sources.log_files import LogFiles, FileChangedError
from tests.crashes import Crash, crash_before_publishing
from tests.rows import NOON, access_line, lines
from tests.support import collect_multiset, records, collect_tuples, parse_utc

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.fixture
def folders(tmp_path):
    """Return the landing, output and state directory paths."""
    (tmp_path / "landing").mkdir()
    return [str(tmp_path / name) for name in ("landing", "output", "state")]


@pytest.fixture
def land(tmp_path):
    def write_landing_file(name, content):
        data = (
            content
            if isinstance(content, str)
            else "".join(f"{line}\n" for line in content)
        ).encode()
        file = tmp_path / "landing" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
        return file

    return write_landing_file


def make_envelope(offset, message, **fields):
    envelope = {
        "file_id": 1,
        "log_offset": offset,
        "shipped_at": NOON.isoformat(),
        "host": "h",
        "message": message,
    }
    return json.dumps(envelope | fields)


def test_lines_are_numbered_across_splits_and_in_compressed_files(spark, folders, land):
    texts = [f"line {i}\r" if i % 3 else "" for i in range(1, 900)] + ["a\rb"]
    land("web1/a.log", "\n".join(texts))
    land("web2/b.log.gz", texts)
    land("web2/ignored.txt", texts)
    with configured(spark, SMALL_SPLITS):
        actual = collect_tuples(
            LogFiles(f"{folders[0]}/*/*.log*").read(spark), "host", "line_no", "message"
        )
    assert sorted(actual) == [
        (host, *line) for host in ("web1", "web2") for line in enumerate(texts, start=1)
    ]


def test_text_files_are_ingested_once_with_line_numbers_and_offsets(
    spark, folders, land
):
    job = TextFileShipping(*folders)
    land("a.txt", "\N{EURO SIGN} one\r\n\n \t\r\n two \r\r\nlast\r")
    land("empty.txt", "")
    land("marked.txt", "\N{BYTE ORDER MARK}first\nsecond")
    job.run(spark)
    os.utime(land("old and long.txt", ["x" * 99] * 50), (10**9, 10**9))
    with configured(spark, SMALL_SPLITS):
        job.run(spark)
    job.run(spark)
    expected = [(1, 0, "\N{EURO SIGN} one"), (4, 14, " two \r"), (5, 22, "last\r")]
    expected += [(1, 0, "\N{BYTE ORDER MARK}first"), (2, 9, "second")]
    expected += [(i + 1, 100 * i, "x" * 99) for i in range(50)]
    assert sorted(
        collect_tuples(job.events(spark), "line_no", "log_offset", "message")
    ) == sorted(expected)


def test_small_files_are_ingested_without_driver_side_listing(
    spark, folders, land, monkeypatch
):
    for method in ("stream", "listing"):
        monkeypatch.setattr(
            LogFiles,
            method,
            lambda *_: pytest.fail("the driver would hold an entry for each file"),
        )
    job = TextFileShipping(LogFiles(folders[0], max_files=30), *folders[1:])
    for numbers in range(40), range(40, 50):
        for number in numbers:
            land(f"{number % 3}/{number % 2}/{number}.txt", [number])
        job.run(spark)
    assert collect_multiset(job.events(spark), "message") == {
        (str(number),): 1 for number in range(50)
    }
    assert sorted(collect_multiset(job.events(spark), "load").values()) == [10, 10, 30]


def test_one_off_and_streaming_runs_match_and_resume_from_shared_state(
    spark, folders, land, monkeypatch
):
    monkeypatch.setattr(log_files, "SMALL_BYTES", 100)
    special_chars = "a+b %41 [é]\N{NO-BREAK SPACE}#?{x}*"
    land(f"{special_chars}/{special_chars}.txt", "\N{BYTE ORDER MARK}one\r\n\ntwo\r")
    land(f"{special_chars}/{special_chars}.log", ["x" * 99] * 3)
    land("mark.txt", "\N{BYTE ORDER MARK}")
    land("latin.txt", "").write_bytes(b"caf\xe9\nend\n")
    for name in (
        "packed.gz",
        ".hidden",
        "_hidden/a.txt",
        "_day=1/a.txt",
        "a.txt._COPYING_",
    ):
        land(name, [name])
    job = TextFileShipping(*folders)
    streaming_job = TextFileShipping(folders[0], f"{folders[1]}2", f"{folders[2]}2")
    with pytest.raises(StreamingQueryException), crash_before_publishing("output"):
        job.run(spark)
    land("second.txt", "second")
    run_jobs(spark, [job])
    land("third.txt", "third")
    with pytest.raises(StreamingQueryException), crash_before_publishing("output"):
        run_jobs(spark, [job])
    last_file = land("fourth.txt", "fourth")
    job.run(spark)
    run_jobs(spark, [streaming_job])
    os.utime(last_file, (10**9, 10**9))
    job.run(spark)
    columns = (
        "file_id",
        "host",
        "path",
        "line_no",
        "log_offset",
        "binary(message)",
        "event_date",
    )
    assert collect_multiset(job.events(spark), *columns) == collect_multiset(
        streaming_job.events(spark), *columns
    )
    assert job.events(spark).count() == 12
    land("fourth.txt", "FOURTH")
    with pytest.raises(FileChangedError):
        job.run(spark)


@pytest.fixture
def access_job(spark, tmp_path, folders):
    ranges = [
        (1, 0, 2**28, "Land", "Town", 0.0, 0.0),
        (2, 9, 1, None, None, None, None),
    ]
    spark.createDataFrame(ranges, schemas.GEO_RANGES).write.parquet(
        f"{tmp_path}/ranges"
    )
    rules = [(1, "os", 1, "Browser", "Casement"), (2, "device", 1, "[", "Broken")]
    spark.createDataFrame(rules, schemas.AGENT_RULES).write.parquet(f"{tmp_path}/rules")
    return AccessLogIngest(*folders, f"{tmp_path}/ranges", f"{tmp_path}/rules")


def test_access_ingest_recovers_from_crash_and_builds_dashboard(
    spark, access_job, land
):
    land("web1/first.log", [access_line(), access_line(), "junk", access_line(tail="")])
    with pytest.raises(StreamingQueryException), crash_before_publishing(
        "dead_letters"
    ):
        access_job.run(spark)
    land("web2/second.log", [access_line(client="::1"), access_line(time="never")])
    panels = access_job.run_to_dashboard(
        spark, TimeRange(parse_utc("2015-05-01T00:00"), parse_utc("2015-06-01T00:00"))
    )
    assert {
        ("total_visitors", "", "", 3),
        ("traffic_by_country_os", "Land", "Casement", 2),
    } <= set(collect_tuples(panels))

    store = access_job.stored(spark)
    tables = access_job.tables(spark)
    dead_letters = sorted(
        collect_tuples(store.dead_letters.read(), "host", "position", "reason")
    )
    assert dead_letters == [
        ("web1", 3, "parse_failure"),
        ("web1", 4, "parse_failure"),
        ("web2", 2, "date_failure"),
    ]
    assert collect_tuples(
        tables.table("range_problems").read(), "range_id", "problem"
    ) == [(2, "bad_bounds")]
    assert collect_tuples(tables.table("rule_problems").read(), "rule_id") == [(2,)]

    access_job.replay(spark)
    recovered_df = store.hits.read().filter("line_no = 4")
    assert collect_tuples(recovered_df, "geoip.city_name", "useragent.os", "agent") == [
        ("Town", "Other", None)
    ]


def test_interrupted_replay_does_not_drop_or_duplicate_records(spark, tmp_path):
    store = HitStore(spark, str(tmp_path))
    store.load(
        lines(
            spark, [access_line(), access_line(tail=""), access_line(tail=""), "junk"]
        ),
        "first",
    )
    with pytest.raises(Crash), crash_before_publishing("dead_letters/cleared"):
        store.replay()
    store.load(lines(spark, [access_line() + " extra"], file_id=2), "second")
    for _ in range(3):
        store.replay()
    assert sorted(collect_tuples(store.hits.read(), "file_id", "line_no")) == [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
    ]
    assert collect_tuples(store.dead_letters.read(), "original") == [("junk",)]


def test_redelivered_snapshots_are_deduplicated_across_runs(
    spark, tmp_path, folders, land
):
    def make_snapshot(snapshot_id, dataset, payload):
        fields = {
            "snapshot_id": snapshot_id,
            "host": "h",
            "dataset": dataset,
            "payload": payload,
        }
        return json.dumps(fields | {"polled_at": NOON.isoformat()})

    policy = [("on", "metrics", True), ("off", "metrics", False), ("log", "logs", True)]
    spark.createDataFrame(policy, schemas.STREAM_POLICY).write.parquet(
        f"{tmp_path}/policy"
    )
    job = MetricIngest(*folders, policy=f"{tmp_path}/policy")
    first_batch = [
        make_snapshot(1, "on", '{"a": {"b": 1, "s": "2", "l": [3]}}'),
        make_snapshot(2, "on", None),
        make_snapshot(3, "on", "{}"),
    ]
    excluded = [
        make_snapshot(4 + i, dataset, '{"a": 1}')
        for i, dataset in enumerate(["off", "log", "new"])
    ]
    land("1.json", [*first_batch, *first_batch, *excluded])
    with pytest.raises(StreamingQueryException), crash_before_publishing("quarantine"):
        job.run(spark)
    land(
        "2.json",
        [
            *first_batch,
            make_snapshot(8, "on", '{"c": 2.5}'),
            make_snapshot(9, "on", '{"c": 2'),
        ],
    )
    job.run(spark)
    measurements = collect_tuples(
        job.measurements(spark).read(), "snapshot_id", "metric", "value"
    )
    assert sorted(measurements) == [(1, "a.b", 1), (8, "c", 2.5)]
    quarantined = collect_tuples(job.quarantine(spark).read(), "snapshot_id", "reason")
    assert sorted(quarantined) == [(2, "no payload"), (9, "not a JSON object")]


def test_custom_jobs_are_validated_without_starting(spark, tmp_path, folders):
    job = failed_requests_job(*folders)
    assert "event_date" in job.check(spark).names
    invalid_overrides = [
        {"routes": Routes("a", {"b": "absent"})},
        {"routes": Routes("_hidden")},
    ]
    invalid_overrides += [
        {"steps": [Rename("absent", "b")]},
        {"steps": [*job.steps, Set("load", 1)]},
    ]
    for override in invalid_overrides:
        with pytest.raises(JobConfigError, match="failed-requests"):
            replace(job, **override).start(spark)
    assert [path.name for path in tmp_path.iterdir()] == [
        "landing"
    ] and not spark.streams.active


def test_invalid_job_stops_all_jobs(spark, folders):
    landing, output, state = folders
    valid_job = failed_requests_job(landing, output, f"{state}/sound")
    with pytest.raises(ValueError, match="state folder"):
        run_jobs(spark, [valid_job, valid_job])
    with pytest.raises(JobConfigError):
        run_jobs(
            spark,
            [
                valid_job,
                replace(
                    valid_job, state=f"{state}/faulty", steps=[Rename("absent", "b")]
                ),
            ],
            "1 second",
        )
    assert not spark.streams.active
