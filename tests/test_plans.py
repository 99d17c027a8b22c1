"""Tests for the plan helpers and the physical plan properties needed to scale to large inputs."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, repeat

from loglathe.plans.joins import BROADCAST_LIMIT_SETTING, broadcast_if_small
from loglathe.plans.lineage import (
    CHECKPOINT_SETTING,
    scratch_folder,
    get_checkpoint_dir,
)
from loglathe.plans.windows import with_running_aggregate
from loglathe.queries import log_management, processing, traffic
from loglathe.session import configured
from tests.support import collect_multiset, data_folder, get_executed_plan


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
@pytest.mark.parametrize("include_current", [True, False])
def test_sliced_running_aggregate_matches_window_function(
    spark, aggregate, include_current
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "a", None]),
            i,
            rng.choice([None, rng.randrange(99)]),
        )
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "key string, at int, value bigint")
    window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, include_current - 1)
    )
    options = {
        "keys": ["key"],
        "order": ["at"],
        "slice_by": expr("at DIV 7"),
        "include_current": include_current,
    }
    sliced_df = with_running_aggregate(df, "so_far", aggregate, df["value"], **options)
    assert collect_multiset(sliced_df) == collect_multiset(
        df.withColumn("so_far", aggregate("value").over(window))
    )


def test_skewed_slice_is_split_across_partitions(spark):
    df = spark.range(1000).selectExpr("if(id % 10 = 0, NULL, 'hot') AS key", "id")
    options = {
        "keys": ["key"],
        "order": [desc("id")],
        "slice_by": lit(0),
        "harmless_rows": 50,
    }
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sliced_df = with_running_aggregate(df, "so_far", F.sum, df["id"], **options)
        assert (
            max(
                collect_multiset(
                    sliced_df.filter("so_far >= 0"), "spark_partition_id()"
                ).values()
            )
            < 400
        )
    assert collect_multiset(sliced_df) == collect_multiset(
        df.selectExpr("*", "sum(id) OVER (PARTITION BY key ORDER BY id DESC)")
    )


def test_broadcast_depends_on_measured_size(spark):
    lookup_df = spark.range(100).withColumn("text", repeat(lit("x"), 1000))
    for limit, expect_broadcast in (("1000000", True), ("50000", False)):
        with configured(
            spark,
            {
                BROADCAST_LIMIT_SETTING: limit,
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ):
            joined_df = spark.range(1000).join(broadcast_if_small(lookup_df), "id")
            assert (
                "BroadcastHashJoin" in get_executed_plan(joined_df)
            ) == expect_broadcast
            assert joined_df.count() == 100


def test_scratch_folder_is_under_configured_checkpoint_dir(spark, tmp_path):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/1"
    )
    session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch_folder(session, "job").startswith("hdfs:///shared/job-")


def test_cluster_requires_configured_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(session)


def test_session_config_is_restored_after_exception(spark):
    with pytest.raises(KeyError), configured(
        spark, {"spark.sql.shuffle.partitions": "3", "made.up": "1"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("made.up", None),
    ) == ("8", None)


@pytest.mark.parametrize(
    "query",
    [
        processing.pattern_extract,
        processing.date_parse_formats,
        processing.step_failure_handling,
        log_management.logger_level_filter,
        log_management.format_pattern_text,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, query):
    plan = get_executed_plan(query(spark, data_folder("sf0.1")))
    assert "Exchange" not in plan and "Python" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        search_plan = get_executed_plan(
            traffic.filtered_hit_search(spark, data_folder("sf0.001"))
        )
        city_plan = get_executed_plan(
            traffic.hits_by_city(spark, data_folder("sf0.001"))
        )
    assert (
        "GreaterThanOrEqual(ts," in search_plan
        and "EqualNullSafe(verb,GET)" in search_plan
    )
    assert (
        "ReadSchema: struct<geoip:struct<city_name:string>>" in city_plan
        and "TakeOrdered" in city_plan
    )


def test_top_n_limit_is_applied_before_shuffle(spark):
    assert "5, Partial" in get_executed_plan(
        traffic.non_200_over_time(spark, data_folder("sf0.001"))
    )


def test_breakdown_levels_ranked_by_count_share_one_scan(spark):
    breakdown_df = traffic.traffic_by_country_device(spark, data_folder("sf0.001"))
    breakdown_df.collect()
    assert (
        get_executed_plan(breakdown_df).partition("Initial Plan")[0].count("FileScan")
        == 1
    )
