"""Tests for manifests, compaction, schema evolution and data skipping."""

import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, expr, isnull, lit, sha

from loglathe.ingest.addresses import AddressStore
from loglathe.session import configured
from loglathe.sinks import compaction
from loglathe.sinks.compaction import Compaction, compact
from loglathe.sinks.event_table import EventTable
from loglathe.sinks.keyed_table import KeyedTable
from loglathe.sinks.search import (
    MAX_PUSHED_VALUES,
    build_in_filter,
    read_matching_events,
    search,
)
from loglathe.sinks.warehouse import Warehouse
from loglathe.sinks.widening import IncompatibleFieldError
from tests.rows import lines
from tests.support import collect_multiset, collect_tuples


def events(spark, load_index, num_days):
    """Generate 100 events for each of the first `num_days` days of May, plus 100 with a null date."""
    date_expr = f"make_date(2015, 5, nullif(int(id % {num_days + 1}), 0)) AS event_date"
    df = spark.range(100 * (num_days + 1))
    return df.selectExpr(
        f"id + {10_000 * load_index} AS id",
        "struct(sha(string(id)) AS text) AS nested",
        date_expr,
    )


def make_populated_table(spark, path, days_per_load):
    table = EventTable(spark, str(path))
    for load_index, num_days in enumerate(days_per_load):
        table.append(events(spark, load_index, num_days), str(load_index))
    return table


def test_compaction_replaces_files_for_all_readers_and_preserves_concurrent_appends(
    spark, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/all tables")
    table = make_populated_table(spark, tmp_path / "all tables/hits", [1, 1, 2])
    other_handle = warehouse.table("hits")
    snapshot_df = table.read()
    expected = collect_multiset(table.read())
    pending_compaction = Compaction.begin(table)
    other_handle.append(events(spark, 3, 1), "late")
    expected_with_late = collect_multiset(other_handle.read())
    report = collect_tuples(
        pending_compaction.commit(), "partition", "files_before", "files_after"
    )
    assert report == [
        ("event_date=2015-05-01", 3, 1),
        ("event_date=__HIVE_DEFAULT_PARTITION__", 3, 1),
    ]
    assert (
        collect_multiset(other_handle.read())
        == collect_multiset(warehouse.scan().drop("table_name"))
        == expected_with_late
    )
    assert (
        collect_multiset(snapshot_df) == expected
        and len(other_handle.read().inputFiles()) == 5
    )
    assert (
        not other_handle.append(events(spark, 1, 1), "1")
        and other_handle.read(["1"]).count() == 200
    )

    assert (
        table.remove_replaced() == []
        and len(other_handle.remove_replaced(grace_seconds=0)) == 6
    )
    assert all(Path(path).exists() for path in table.replaced_paths())
    assert (
        table.remove_replaced(grace_seconds=0) == []
        and collect_multiset(other_handle.read()) == expected_with_late
    )


def test_compaction_merges_late_files_without_rewriting_partition(spark, tmp_path):
    table = make_populated_table(spark, tmp_path, [1] * 4)
    target_bytes = (
        max(size for size, in collect_tuples(compact(table), "bytes_after")) * 3 // 2
    )
    compacted_files = set(table.read().inputFiles())
    for load_index, expected_files_before in (4, []), (5, [(2,)]):
        table.append(
            events(spark, load_index, 1).filter("id % 10000 = 1"), str(load_index)
        )
        assert (
            collect_tuples(compact(table, target_bytes), "files_before")
            == expected_files_before
        )
    assert (
        compacted_files < set(table.read().inputFiles()) and table.read().count() == 802
    )


def test_schema_evolution_adds_fields_and_widens_types_without_rewriting_files(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    single_row_df = spark.range(1)
    table = warehouse.table("logs-a", partition_by=())
    old_exprs = (
        "tinyint(1) AS n",
        "float(0.5) AS x",
        "1.5BD AS d",
        "struct(1 AS a) AS s",
        "array(struct(1 AS k)) AS l",
    )
    new_exprs = (
        "3000000000 AS N",
        "7 AS x",
        "100.25BD AS d",
        "struct('b' AS b, 2L AS a) AS s",
        "array(struct(2 AS j)) AS l",
    )
    table.append(single_row_df.selectExpr(*old_exprs, "'g' AS gone"), "1")
    original_files = {
        file: file.read_bytes() for file in tmp_path.glob("logs-a/load=1/*.parquet")
    }
    table.append(single_row_df.selectExpr(*new_exprs), "2")
    for incompatible_expr, field in (
        ("struct('text' AS a) AS s", "s.a:string"),
        ("double(1) AS n", "n:double"),
    ):
        with pytest.raises(IncompatibleFieldError, match=field):
            table.append(single_row_df.selectExpr(incompatible_expr, "1 AS never"), "3")
    expected = {
        (1, 0.5, Decimal("1.5"), (1, None), ((1, None),), "g", "1"): 1,
        (3000000000, 7.0, Decimal("100.25"), (2, "b"), ((None, 2),), None, "2"): 1,
    }
    assert collect_multiset(table.read()) == expected and original_files == {
        file: file.read_bytes() for file in original_files
    }
    assert [
        schema["n"].dataType.simpleString() for schema in table.schema_versions()
    ] == ["tinyint", "bigint"]
    assert collect_tuples(
        table.read().filter("n = 1 AND s.a = 1"), "s IS NULL", "s.b"
    ) == [(False, None)]
    warehouse.table("logs-b", partition_by=()).append(
        single_row_df.selectExpr("struct(true AS c) AS s", "2 AS n"), "1"
    )
    assert collect_multiset(warehouse.scan("logs-*"), "n", "s.c") == {
        (1, None): 1,
        (3000000000, None): 1,
        (2, True): 1,
    }
    compact(table)
    assert collect_multiset(table.read()) == expected


def test_search_skips_most_data_before_and_after_compaction(spark, tmp_path):
    table = EventTable(
        spark, str(tmp_path), partition_by=(), search_by=["client", "host"]
    )
    for load_index in range(4):
        df = spark.range(30_000, numPartitions=1).selectExpr(
            "id", "string(id * 7 % 3000) AS client"
        )
        table.append(
            df.withColumn("host", expr(f"string(id % 50 * 4 + {load_index})")),
            str(load_index),
        )
    host_result = search(table, col("host") == "101")
    assert host_result.rows.count() == 600 and host_result.share_read <= 0.25
    compact(EventTable(spark, str(tmp_path)))
    clients = [str(number) for number in range(0, 3000, 200)]
    result = search(table, build_in_filter("client", [*clients, "absent"]))
    assert (
        collect_multiset(result.rows, "client") == {(client,): 40 for client in clients}
        and 0.005 <= result.share_read < 0.1
    )


def test_lookup_prunes_compacted_files_by_key_range(spark, tmp_path):
    table = EventTable(
        spark, f"{tmp_path}/a+b c", partition_by=["site"], search_by=["client.number"]
    )
    client_expr = "named_struct('number', int(if(id % 3 = 0, 500, nullif(id * 7 % 1000, 1)))) AS client"
    df = spark.range(24_000, numPartitions=6).selectExpr(
        "sha(string(id)) AS text", client_expr, "'x+y/é z' AS site"
    )
    for load_id in "12":
        table.append(df.withColumn("text", sha(concat("text", lit(load_id)))), load_id)
    compact(table, target_bytes=table.folder.size() // 12)
    num_compacted_files = len(table.read().inputFiles())
    table.append(
        df.limit(1).withColumn("client", expr("named_struct('number', 42L)")), "wider"
    )
    for values, max_files in ([42], 2), ([500], 4), ([999, 0, -1, None], 3), ([], 1):
        result = search(table, lit(True), among=values)
        assert collect_multiset(result.rows) == collect_multiset(
            table.read().filter(col("client.number").isin(values))
        )
        assert (
            result.files_opened <= max_files < num_compacted_files / 2
            and result.rows_stored == 48_001
        )
    large_lookup_df = spark.range(2 * MAX_PUSHED_VALUES).selectExpr("2 * id")
    assert (
        read_matching_events(table, large_lookup_df).count()
        == table.read().filter("client.number % 2 = 0").count()
    )


def test_searchable_table_limits_sort_size_per_task_for_highly_compressible_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "SORT_BYTES", 2**20, raising=False)
    table = EventTable(
        spark, str(tmp_path), partition_by=(), search_by=["client.number"]
    )
    df = spark.range(4000, numPartitions=1).selectExpr(
        "struct(id AS number) AS client", "repeat('x', 1000) AS text"
    )

    def get_max_rows_per_file():
        return max(
            collect_multiset(table.read_parts(table.parts(), "_file"), "_file").values()
        )

    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}):
        for load_id in "12":
            table.append(df, load_id)
    assert get_max_rows_per_file() < 1500
    compact(table)
    assert get_max_rows_per_file() < 1500
    assert collect_multiset(table.read(), "client.number") == {
        (number,): 2 for number in range(4000)
    }
    (compacted_part,) = table.parts()
    for load_id in "34":
        table.append(df.limit(1), load_id)
    compact(table)
    assert compacted_part in table.parts() and len(table.parts()) == 2


def test_upsert_with_deletes_matches_reference_dict_and_purges_deleted_keys(
    spark, tmp_path
):
    table, rng, expected = (
        KeyedTable(spark, str(tmp_path), ["key"], 2, search_by="key"),
        random.Random(1),
        {},
    )
    for load_index in range(5):
        changes = {
            key: rng.choice([None, load_index, load_index])
            for key in rng.sample(range(20), 9)
        }
        table.upsert(
            spark.createDataFrame(changes.items(), "key long, value int"),
            str(load_index),
            isnull("value"),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert sorted(collect_tuples(table.read())) == sorted(expected.items())
        assert dict(collect_tuples(table.read(among=spark.range(8)))) == {
            key: expected[key] for key in expected if key < 8
        }
    assert EventTable(spark, str(tmp_path)).read().count() == len(expected)


def test_address_search_finds_line_by_each_ip_it_contains(spark, tmp_path):
    messages = [
        "1.2.3.4 then 5.6.7.8... and 5.6.7.8",
        "v5.6.7.8:80",
        "5.6.7.8.9 .5.6.7.8 05.6.7.8 5.6.7.80",
    ]
    messages += [None, "256.1.1.1"]
    store = AddressStore(spark, str(tmp_path))
    store.add(lines(spark, messages), "1")
    assert collect_multiset(store.search(["5.6.7.8", "256.1.1.1"]).rows, "line_no") == {
        (1,): 1,
        (2,): 1,
    }
    assert collect_multiset(store.search(["1.2.3.4", "5.6.7.8"]).rows, "line_no") == {
        (1,): 2,
        (2,): 1,
    }
    assert store.search([]).rows.count() == 0 and store.lines.read().count() == len(
        messages
    )
    store.add(lines(spark, messages), "2")
    store.compact()
    result = store.search(["5.6.7.8"])
    assert (
        collect_multiset(result.rows, "line_no") == {(1,): 2, (2,): 2}
        and result.files_opened == 1
    )
