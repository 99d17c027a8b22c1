"""Tests for time travel, change feeds, deletes and the incremental summaries that track them."""

import shutil
from collections import Counter
from datetime import UTC, date, datetime
from functools import partial
from itertools import combinations

import pytest
from pyspark.sql.functions import col, count, expr, lit

from loglathe.ingest.summaries import IncrementalSummary
from loglathe.ingest.text_files import TextFileShipping
from loglathe.sinks.compaction import compact, keep_compact
from loglathe.sinks.event_table import EventTable
from loglathe.sinks.history import (
    HistoryUnavailableError,
    read_changes,
    commit_at,
    read_at,
    recent_commits,
)
from loglathe.sinks.keyed_table import KeyedTable
from loglathe.sinks.removal import expire_days, remove_events
from loglathe.sources import log_files
from tests.support import collect_multiset, collect_tuples


def load(table, number):
    """Append two copies each of 30 events spanning two dates; some have a null date, client or size."""
    df = table.spark.range(60, numPartitions=1).selectExpr(
        f"id % 30 + {100 * number} AS id"
    )
    date_expr = "make_date(2015, 5, nullif(int(id % 3), 0)) AS event_date"
    return table.append(
        df.selectExpr(
            "id", "nullif(id % 4, 0) client", "nullif(id % 5, 0) size", date_expr
        ),
        str(number),
    )


def double_sizes(table):
    parts = table.parts([date(2015, 5, 2)])
    table.swap_in(
        table.rewrite(
            parts, table.read_parts(parts).withColumn("size", col("size") * 2)
        )
    )


def make_summary(table, path):
    return IncrementalSummary(
        table,
        str(path),
        {"day": col("event_date"), "client": col("client")},
        {"size": col("size")},
    )


def recompute_summary(table):
    return collect_multiset(
        table.read()
        .groupBy("event_date", "client")
        .agg(count("*"), expr("coalesce(sum(size), 0)"))
    )


def test_applying_change_feed_reproduces_any_later_snapshot(spark, tmp_path):
    table = EventTable(spark, str(tmp_path))
    snapshots = {0: Counter()}
    timestamps = {0: datetime.now(UTC)}
    for operation in (
        lambda: load(table, 1),
        lambda: (load(table, 2), compact(table)),
        lambda: double_sizes(table),
        lambda: expire_days(table, date(2015, 5, 2)),
    ):
        operation()
        version = table.manifest.head().number
        snapshots[version], timestamps[version] = collect_multiset(
            table.read(), "id", "size"
        ), datetime.now(UTC)
    assert all(
        collect_multiset(read_at(table, version), "id", "size") == snapshot
        for version, snapshot in snapshots.items()
    )
    assert all(
        commit_at(table, timestamp) == version
        for version, timestamp in timestamps.items()
    )
    for start_version, end_version in combinations(snapshots, 2):
        snapshot = snapshots[start_version].copy()
        for sign, *event in collect_tuples(
            read_changes(table, start_version, end_version), "_sign", "id", "size"
        ):
            snapshot[tuple(event)] += sign
        assert snapshot == snapshots[end_version]
    assert (
        all("/load=2/" in file for file in read_changes(table, 2, 4).inputFiles())
        and read_changes(table, 3, 4).isEmpty()
    )
    commit_kinds = [kind for kind, in collect_tuples(recent_commits(table), "kind")]
    assert commit_kinds == ["remove", "rewrite", "compact", "load", "load", "create"]
    table.remove_replaced(grace_seconds=0)
    with pytest.raises(HistoryUnavailableError):
        read_at(table, 2)
    with pytest.raises(ValueError, match="no commit 7"):
        read_at(table, 7)


@pytest.mark.parametrize("layout", [{"search_by": ["client"]}, {"partition_by": ()}])
def test_all_events_can_be_removed(spark, tmp_path, layout):
    table = EventTable(spark, str(tmp_path), **layout)
    load(table, 1)
    assert remove_events(table, lit(True)) and table.read().count() == 0


def test_expire_days_handles_extreme_years_and_keeps_null_dates(spark, tmp_path):
    table = EventTable(spark, str(tmp_path))
    years_expr = "explode(array(-5, 0, 2014, 2015, 12345, NULL)) AS year"
    table.append(
        spark.sql(f"SELECT {years_expr}").selectExpr(
            "year", "make_date(year, 1, 1) AS event_date"
        ),
        "1",
    )
    assert (
        expire_days(table, date(2015, 1, 1)) == 3
        and expire_days(table, date(2015, 1, 1)) == 0
    )
    assert collect_multiset(table.read(), "year") == {
        (2015,): 1,
        (12345,): 1,
        (None,): 1,
    }


def test_auto_compaction_bounds_part_count_and_new_load_reads_one_file(spark, tmp_path):
    table = EventTable(spark, str(tmp_path), partition_by=())
    for load_id in range(5):
        keep_compact(table, merge_at=3)
        load(table, load_id)
        assert (
            len(table.parts()) <= 3
            and len(table.read([str(load_id)]).inputFiles()) == 1
        )
    assert (
        collect_multiset(table.read(["0", "4"]), "load") == {("0",): 60, ("4",): 60}
        and table.read().count() == 300
    )


def test_stream_compacts_loads_and_file_metadata(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(log_files, "keep_compact", partial(keep_compact, merge_at=2))
    job = TextFileShipping(
        f"{tmp_path}/*.log", f"{tmp_path}/output", f"{tmp_path}/state"
    )
    for name in "ab":
        (tmp_path / f"{name}.log").write_text(f"{name}\n")
        job.run(spark, merge_at=2)
    assert (
        collect_multiset(job.events(spark), "message") == {("a",): 1, ("b",): 1}
        and len(job.events(spark).inputFiles()) == 1
    )
    metadata_table = EventTable(spark, f"{job.state}/files")
    assert len(metadata_table.parts()) == 1 and metadata_table.read().count() == 2


def test_keyed_table_keeps_one_row_per_key_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for version in "12":
        table.upsert(spark.range(1).withColumn("value", lit(version)), version)
    compact(EventTable(spark, str(tmp_path)))
    assert collect_tuples(table.read()) == [(0, "2")] and table.last_load() == "2"
