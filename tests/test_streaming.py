"""Streaming results must match batch results despite out-of-order input, crashes and restarts."""

from datetime import timedelta

import pytest

from loglathe.functions.time import HOUR
from loglathe.operators.buckets import count
from loglathe.sinks.event_table import EventTable
from loglathe.sources.tables import ParquetRecords, read_table
from loglathe.streaming import live
from loglathe.streaming.rate_limit import (
    start_daily_limit,
    deduplicate_within_watermark,
)
from loglathe.streaming.runner import await_streams, start_stream
from tests.rows import NOON, hits, lines, log_records, snapshots
from tests.support import collect_multiset, collect_tuples


def append_and_stream(df, landing_dir):
    """Append `df` to `landing_dir` as one Parquet file and return a stream that reads one file per micro-batch."""
    df.coalesce(1).write.mode("append").parquet(str(landing_dir))
    return ParquetRecords(str(landing_dir), max_files=1).stream(df.sparkSession)


def test_unique_visitors_are_counted_once_across_restarts(spark, tmp_path):
    view = live.unique_visitors_view()
    for addresses in (range(100), range(50, 150)):
        geoip_rows = [
            {"geoip": (str(address), None, None, None)} for address in addresses
        ]
        batch_df = hits(
            spark,
            [
                *geoip_rows,
                geoip_rows[0] | {"ts": None},
                {"geoip": None},
                {"geoip": (None,) * 4},
            ],
        )
        await_streams(
            [
                view.start(
                    append_and_stream(batch_df, tmp_path / "landing"),
                    f"{tmp_path}/table",
                    f"{tmp_path}/state",
                )
            ]
        )
    assert collect_tuples(view.read(spark, f"{tmp_path}/table")) == [
        (NOON.date(), 200, pytest.approx(150, abs=3))
    ]


def test_watermark_drops_late_events_in_running_stream(spark, tmp_path):
    def count_by_hour(df):
        return live.live_histogram(df, HOUR, lateness="1 hour", n=count())

    view = live.LiveView("hourly", ["bucket_start"], count_by_hour)
    stream = append_and_stream(hits(spark, [{}]), tmp_path / "landing")
    query = view.start(
        stream, f"{tmp_path}/table", f"{tmp_path}/state", every="0 seconds"
    )
    try:
        for hours in (5, 0, 5):
            query.processAllAvailable()
            append_and_stream(
                hits(spark, [{"ts": NOON + timedelta(hours=hours)}]),
                tmp_path / "landing",
            )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(collect_tuples(view.read(spark, f"{tmp_path}/table"))) == [
        (NOON, 1),
        (NOON + timedelta(hours=5), 2),
    ]


def test_daily_limit_keeps_state_across_restarts_and_accepts_late_events(
    spark, tmp_path
):
    late_record = {"message": "a", "ts": NOON - timedelta(days=400)}
    batches = [
        [
            {"record_id": 1, "message": "a"},
            {"record_id": 2, "message": "a", "opaque_id": ""},
        ],
        [
            {"record_id": 3, "message": "a"},
            {"record_id": 4, "message": "A"},
            {"record_id": 5, **late_record},
        ],
        [{"record_id": 6, **late_record}],
    ]
    for batch in batches:
        stream = append_and_stream(log_records(spark, batch), tmp_path / "landing")
        await_streams(
            [start_daily_limit(stream, f"{tmp_path}/table", f"{tmp_path}/state")]
        )
    assert sorted(
        collect_tuples(EventTable(spark, f"{tmp_path}/table").read(), "record_id")
    ) == [(1,), (4,), (5,)]


def test_duplicates_within_watermark_are_dropped(spark, tmp_path):
    table = EventTable(spark, f"{tmp_path}/table", partition_by=())
    for messages in (["a", "a", None], ["a", "", "b"]):
        stream = append_and_stream(
            log_records(spark, [{"message": text} for text in messages]),
            tmp_path / "landing",
        )
        await_streams(
            [
                start_stream(
                    deduplicate_within_watermark(stream, "1 hour"),
                    "limit",
                    f"{tmp_path}/state",
                    table.append,
                )
            ]
        )
    assert collect_multiset(table.read(), "message") == {("a",): 1, ("",): 1, ("b",): 1}
