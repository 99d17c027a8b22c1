"""Queries that load tables incrementally and read them back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, expr, lit

from loglathe.functions.time import utc_date
from loglathe.ingest.access import HitStore
from loglathe.ingest.loads import DailyTraffic, append_hits, split_loads_by_arrival
from loglathe.ingest.summaries import IncrementalSummary
from loglathe.operators.buckets import count, sum_of
from loglathe.operators.combine import union_all, union_labelled
from loglathe.plans.lineage import scratch_folder
from loglathe.sinks.compaction import compact
from loglathe.sinks.history import read_changes, read_at
from loglathe.sinks.removal import expire_days, remove_events
from loglathe.sinks.search import search
from loglathe.sinks.warehouse import Warehouse
from loglathe.sources.generator import generate_lines
from loglathe.sources.tables import read_table

LOAD_TEST_COPIES = 10
TOP_FAILING_CLIENTS = 10
# Load boundaries: each UTC date starts a new load of hits.
APPEND_DAYS = (date(2015, 5, 16),)
ROLLUP_DAYS = (date(2015, 5, 11), date(2015, 5, 21))
FIRST_RETAINED_DAY = date(2015, 5, 4)


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def event_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append hits in two loads split by arrival time and return totals for each daily partition."""
    warehouse = _new_warehouse(spark)
    for load_id, batch in split_loads_by_arrival(
        read_table(spark, data_dir, "web_hits"), APPEND_DAYS
    ):
        append_hits(warehouse.table("hits"), batch, str(load_id))
    return (
        warehouse.table("hits")
        .read()
        .groupBy("event_date")
        .agg(
            count().alias("hits"),
            expr("count_if(load = '1') AS first_load_hits"),
            count_if(utc_date("ingested_at") > col("event_date")).alias("late_hits"),
            sum_of("bytes").alias("bytes"),
        )
    )


def failing_client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all hits for the ten clients with the most failed requests, using a table compacted by client."""
    table = _new_warehouse(spark).table("hits", partition_by=(), search_by=["clientip"])
    for load_id, batch in split_loads_by_arrival(
        read_table(spark, data_dir, "web_hits"), APPEND_DAYS
    ):
        table.append(batch, str(load_id))
    compact(table)
    failure_counts = (
        table.read()
        .filter("response >= 400 AND clientip IS NOT NULL")
        .groupBy("clientip")
        .count()
    )
    client_ips = [
        row.clientip
        for row in failure_counts.orderBy(desc("count"), "clientip").take(
            TOP_FAILING_CLIENTS
        )
    ]
    result = search(table, lit(True), among=client_ips)
    return result.rows.select(
        "clientip", "hit_id", "ts", "request", "response", "bytes"
    )


def daily_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three loads, including late-arriving hits, into the daily traffic summary and return it."""
    summary = DailyTraffic(spark, scratch_folder(spark, "daily-traffic"))
    for load_id, batch in split_loads_by_arrival(
        read_table(spark, data_dir, "web_hits"), ROLLUP_DAYS
    ):
        summary.add(batch, load_id)
    return summary.read()


def retained_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a traffic summary by day, country and response across appends, compaction, expiry and deletes."""
    table = _new_warehouse(spark).table("hits")
    keys = {
        "day": col("event_date"),
        "country": col("geoip.country_name"),
        "response": col("response"),
    }
    summary = IncrementalSummary(
        table, scratch_folder(spark, "traffic-summary"), keys, {"bytes": col("bytes")}
    )
    for load_id, batch in split_loads_by_arrival(
        read_table(spark, data_dir, "web_hits"), APPEND_DAYS
    ):
        append_hits(table, batch, str(load_id))
        summary.refresh()
    compact(table)
    expire_days(table, FIRST_RETAINED_DAY)
    remove_events(table, col("useragent.device") == "Spider")
    summary.refresh()
    return summary.read().withColumnRenamed("events", "hits")


def late_hit_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals from the mid-May table snapshot and the amounts added since by late-arriving hits."""
    table = _new_warehouse(spark).table("hits")
    commits = []
    for load_id, batch in split_loads_by_arrival(
        read_table(spark, data_dir, "web_hits"), APPEND_DAYS
    ):
        append_hits(table, batch, str(load_id))
        compact(table)
        commits.append(table.manifest.head().number)
    hits = union_labelled(
        "late",
        {
            False: read_at(table, commits[0]),
            True: read_changes(table, commits[0], commits[-1]),
        },
    )
    return (
        hits.filter(col("event_date") < APPEND_DAYS[0])
        .groupBy("event_date")
        .agg(
            expr("count_if(NOT late) AS reported_hits"),
            expr("count_if(late) AS added_hits"),
            expr("coalesce(sum(bytes) FILTER (WHERE NOT late), 0) AS reported_bytes"),
            expr("coalesce(sum(bytes) FILTER (WHERE late), 0) AS added_bytes"),
        )
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load access lines, replay dead letters with more lenient patterns and return each line's final state."""
    store = HitStore(spark, scratch_folder(spark, "hit-store"))
    store.load(read_table(spark, data_dir, "access_lines"), "initial")
    store.replay()
    hits = store.hits.read().selectExpr(
        "file_id",
        "line_no",
        "if(load = 'initial', 'loaded', 'recovered') AS state",
        "ts",
        "clientip",
        "request",
        "response",
        "bytes",
    )
    return union_all(
        [
            hits,
            store.dead_letters.read().selectExpr(
                "file_id", "position AS line_no", "'dead' AS state"
            ),
        ]
    )


def generated_line_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-test the write path by writing ten copies of every application line and reading them back."""
    lines = read_table(spark, data_dir, "app_lines").select(
        "file_id", "line_no", "message"
    )
    table = _new_warehouse(spark).table("load-test", partition_by=())
    table.append(generate_lines(spark, lines, LOAD_TEST_COPIES), "generated")
    return table.read().select("file_id", "line_no", "sequence", "message")
