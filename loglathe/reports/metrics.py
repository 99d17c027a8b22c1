"""Reports on polled metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loglathe.functions.time import MICROS_PER_SECOND, micros_between, utc_date
from loglathe.operators.loggers import PROBLEM_LEVELS, has_level
from loglathe.operators.series import as_of_join, with_previous
from loglathe.plans.lineage import materialize


def daily_rollup(measurements: DataFrame) -> DataFrame:
    """Downsample measurements to one row per host, dataset, metric and day."""
    return measurements.groupBy(
        "host", "dataset", "metric", utc_date("ts").alias("day")
    ).agg(
        expr("count(*) AS samples"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
        expr("avg(value) AS avg_value"),
        expr("max_by(value, struct(ts, snapshot_id)) AS last_value"),
    )


def counter_rates(readings: DataFrame) -> DataFrame:
    """Compute the per-second rate of a monotonic counter between each host's consecutive readings.

    A decrease is treated as a counter reset to zero, so the current value is used as the increase.
    """
    return (
        with_previous(materialize(readings), ["host"], "polled_at", "value")
        .filter("previous IS NOT NULL")
        .withColumn(
            "seconds",
            micros_between("previous.polled_at", "polled_at") / MICROS_PER_SECOND,
        )
        .selectExpr(
            "host",
            "polled_at",
            "seconds",
            "value < previous.value AS restarted",
            "if(value < previous.value, value, value - previous.value) AS increase",
        )
        .withColumn("per_second", expr("increase / seconds"))
    )


def value_changes(readings: DataFrame) -> DataFrame:
    """Return readings that differ from the host's previous reading, along with the `previous_value`."""
    return (
        with_previous(materialize(readings), ["host"], "polled_at", "value")
        .filter("value != previous.value")
        .selectExpr("host", "polled_at", "previous.value AS previous_value", "value")
    )


def join_problems_to_readings(records: DataFrame, readings: DataFrame) -> DataFrame:
    """As-of join each warning and error to its host's latest preceding reading, adding `polled_at` and `value`."""
    problem_records = records.filter(has_level(*PROBLEM_LEVELS))
    return as_of_join(
        problem_records,
        materialize(readings),
        ["host"],
        "ts",
        "polled_at",
        tie_break="snapshot_id",
    )
