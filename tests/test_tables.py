from datetime import date, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from loglathe.ingest.loads import DailyTraffic, append_hits, merge_deliveries
from loglathe.operators.filters import TimeRange, filter_time_range
from loglathe.sinks.event_table import EventTable
from loglathe.sinks.keyed_table import KeyedTable
from loglathe.sinks.warehouse import Warehouse
from loglathe.sources.generator import RUN_LENGTH, generate_lines
from tests.crashes import Crash, crash_before_publishing
from tests.rows import NOON, hits
from tests.support import collect_multiset, get_executed_plan, collect_tuples


def test_append_is_idempotent_and_partitions_late_events_by_event_date(spark, tmp_path):
    table = EventTable(spark, str(tmp_path))
    initial_df = hits(spark, [{"geoip": ("ip", None, None, (1.0, None))}, {"ts": None}])
    late_df = hits(
        spark, [{"hit_id": 3, "ts": NOON - timedelta(days=400)}, {"hit_id": 4}]
    )
    assert [
        append_hits(table, *load)
        for load in ((initial_df, "007"), (late_df, "8"), (late_df, "8"))
    ] == [True, True, False]
    assert collect_multiset(
        table.read().select(*initial_df.columns)
    ) == collect_multiset(initial_df.union(late_df))
    expected_counts = {
        ("007", NOON.date()): 2,
        ("8", NOON.date()): 1,
        ("8", date(2014, 4, 7)): 1,
    }
    assert collect_multiset(table.read(), "load", "event_date") == expected_counts
    assert spark.read.parquet(str(tmp_path)).count() == 4
    assert "PartitionFilters: [isnotnull(event_date" in get_executed_plan(
        filter_time_range(table.read(), TimeRange(NOON, NOON))
    )


def test_failed_append_commits_nothing_and_can_be_retried(spark, tmp_path):
    table = EventTable(spark, str(tmp_path), partition_by=())
    with pytest.raises(Exception, match="made-up fault"):
        table.append(
            spark.range(8).selectExpr(
                "if(id = 7, raise_error('made-up fault'), id) AS id"
            ),
            "1",
        )
    assert table.read().count() == 0 and table.load_ids() == []
    assert table.append(spark.range(8), "1") and table.read().count() == 8


def test_table_validates_schema_and_load_ids(spark, tmp_path):
    table = EventTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    append_hits(table, hits(spark, []), "empty")
    assert table.read().count() == 0
    with pytest.raises(ValueError, match="bytes:string"):
        append_hits(table, hits(spark, []).withColumn("bytes", lit("x")), "other")
    with pytest.raises(ValueError):
        append_hits(table, hits(spark, []), "../elsewhere")


def test_wildcard_scan_unions_tables_with_different_schemas(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for table_name, column_expr in (
        ("logs-a", "1 AS a"),
        ("logs-b/c d%", "'x' AS b"),
        ("metrics", "2 AS c"),
    ):
        warehouse.table(table_name, partition_by=()).append(
            spark.range(2).selectExpr(column_expr), "1"
        )
    assert collect_multiset(warehouse.scan("logs-*").drop("load")) == {
        ("logs-a", 1, None): 2,
        ("logs-b/c d%", None, "x"): 2,
    }
    with pytest.raises(FileNotFoundError):
        warehouse.scan("LOGS-*")


def test_routed_append_completes_on_retry_after_crash(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    routes = ["even", "odd: 1/2", "unused"]
    events_df = spark.range(5).selectExpr(
        "id", "if(id % 2 = 0, 'even', 'odd: 1/2') AS route"
    )
    with pytest.raises(Crash), crash_before_publishing("odd"):
        warehouse.append_routed(events_df, routes, "1", partition_by=())
    assert collect_multiset(warehouse.scan(), "table_name") == {("even",): 3}
    warehouse.append_routed(events_df, routes, "1", partition_by=())
    assert collect_multiset(warehouse.scan(), "id", "table_name") == collect_multiset(
        events_df
    )
    with pytest.raises(ValueError, match="undeclared"):
        warehouse.append_routed(events_df, ["even"], "2", partition_by=())


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=3)
    expected = {}
    for load_index, changes in enumerate(
        [{"a": 1, None: 1}, {"a": None}, {}, {"b": 4}, {None: 5}]
    ):
        assert table.upsert(
            spark.createDataFrame(list(changes.items()), "key string, n int"),
            str(load_index),
        )
        expected |= changes
        assert dict(collect_tuples(table.read())) == expected
    assert not table.upsert(spark.createDataFrame([("a", 9)], "key string, n int"), "0")
    assert len(table.superseded_paths()) == 4
    assert not any(
        path in file
        for path in table.superseded_paths()
        for file in table.read().inputFiles()
    )


def test_late_hits_update_daily_summary_idempotently(spark, tmp_path):
    summary = DailyTraffic(spark, str(tmp_path))
    next_day = NOON + timedelta(days=1)
    summary.add(
        hits(
            spark,
            [
                {"response": 200, "bytes": 5},
                {"response": 200, "ts": next_day},
                {"ts": None},
            ],
        ),
        1,
    )
    for _ in range(2):
        summary.add(hits(spark, [{"response": 200, "bytes": 7}]), 2)
    assert sorted(collect_tuples(summary.read())) == [
        (NOON.date(), 200, 2, 12, 1, 2),
        (next_day.date(), 200, 1, 0, 1, 1),
    ]


def test_merge_deduplicates_redeliveries_by_offset_not_message(spark, tmp_path):
    table = EventTable(spark, str(tmp_path))
    for load_id, offsets in (
        ("1", [0, 0, 9]),
        ("2", [9, 18]),
        ("3", [0, 18]),
        ("4", []),
    ):
        rows = [(1, offset, NOON, "same text") for offset in offsets]
        schema = (
            "file_id bigint, log_offset bigint, shipped_at timestamp, message string"
        )
        merge_deliveries(table, spark.createDataFrame(rows, schema), load_id)
    assert sorted(collect_tuples(table.read(), "log_offset", "load")) == [
        (0, "1"),
        (9, "1"),
        (18, "2"),
    ]


def test_generate_lines_repeats_messages_with_sequence_numbers(spark):
    generated = collect_multiset(
        generate_lines(spark, ["a", "a", ""], 2), "message", "sequence"
    )
    assert generated == {("a", 0): 2, ("a", 1): 2, ("", 0): 1, ("", 1): 1}
    count = 2 * RUN_LENGTH + 1
    assert sorted(collect_tuples(generate_lines(spark, ["a"], count), "sequence")) == [
        (number,) for number in range(count)
    ]


def test_deduplication_prunes_partitions_between_late_and_current_events(
    spark, tmp_path
):
    table = EventTable(spark, str(tmp_path))
    df = spark.range(9).selectExpr(
        "id", "date_add(date'2014-05-01', int(id) * 50) AS event_date"
    )
    table.append(df, "1")
    for partition_dir in sorted(tmp_path.glob("load=1/event_date=*"))[1:-1]:
        (partition_dir / "part-unreadable.parquet").write_text(
            "made-up damage, which a read of this day would fail on"
        )
    assert (
        collect_tuples(table.unseen(df.filter("id IN (0, 8)"), ["event_date", "id"]))
        == []
    )


@pytest.mark.parametrize("partition_by", [("event_date",), ("kind", "event_date")])
def test_deduplication_lists_only_loads_with_matching_dates(
    spark, tmp_path, partition_by
):
    table = EventTable(spark, str(tmp_path), partition_by)
    dedup_keys = ["event_date", "id"]
    df = spark.range(4).selectExpr(
        "id", "'k' AS kind", "date_add(date'2015-05-01', int(id)) AS event_date"
    )
    table.append(df.filter("id < 2"), "early")
    assert [part.folder for part in table.parts([date(2015, 5, 2)])] == ["load=early"]
    table.append(df.filter("id = 2"), "later")
    with pytest.raises(Crash), crash_before_publishing(tmp_path.name):
        table.append(df.filter("id = 3"), "crashed")
    with patch.object(EventTable, "load_ids", side_effect=AssertionError):
        assert [
            part.folder for part in table.parts([date(2015, 5, 3), date(2015, 5, 4)])
        ] == ["load=later"]
        for batch_df in (df, df.filter("id = 3")):
            assert collect_tuples(table.unseen(batch_df, dedup_keys), "id") == [(3,)]
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_deduplication_works_on_unpartitioned_table(spark, tmp_path):
    table = EventTable(spark, str(tmp_path), partition_by=())
    df = spark.range(3).selectExpr("id", "date'2015-05-01' AS event_date")
    for load_index in range(3):
        table.append(
            table.unseen(df.filter(f"id <= {load_index}"), ["event_date", "id"]),
            str(load_index),
        )
    assert sorted(collect_tuples(table.read(), "id", "load")) == [
        (0, "0"),
        (1, "1"),
        (2, "2"),
    ]
