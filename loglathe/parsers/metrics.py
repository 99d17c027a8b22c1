"""Parser for metric snapshots. Each snapshot is one poll of a host, with a nested JSON `payload`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from loglathe.functions.json_leaves import with_leaf_numbers
from loglathe.operators.json_fields import NUMBER, JsonKind, decode_json
from loglathe.operators.policy import select_streams


def enabled_snapshots(snapshots: DataFrame, policy: DataFrame) -> DataFrame:
    """Return snapshots from the metric streams enabled by the policy, deduplicating redeliveries."""
    return select_streams(snapshots, policy, kind="metrics").distinct()


def decode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add `numbers`: every numeric value in the payload with its dotted path, or null if parsing fails."""
    return with_leaf_numbers(snapshots, "payload", "numbers")


def measurements(decoded_df: DataFrame) -> DataFrame:
    """Explode decoded snapshots into one row per value: `snapshot_id`, `metric`, `ts`, `host`, `dataset`, `value`."""
    exploded_df = decoded_df.select(
        "snapshot_id", "polled_at", "host", "dataset", inline("numbers")
    )
    return exploded_df.selectExpr(
        "snapshot_id", "field AS metric", "polled_at AS ts", "host", "dataset", "value"
    )


def unreadable_snapshots(decoded_df: DataFrame) -> DataFrame:
    """Return snapshots whose payload is missing or not a JSON object, with a `reason` column."""
    reason = expr("if(payload IS NULL, 'no payload', 'not a JSON object')")
    return (
        decoded_df.filter("numbers IS NULL")
        .drop("numbers")
        .withColumn("reason", reason)
    )


def extract_readings(
    snapshots: DataFrame, dataset: str, metric: str, kind: JsonKind = NUMBER
) -> DataFrame:
    """Extract the time series for one metric: `host`, `polled_at`, `snapshot_id` and `value`.

    Snapshots without a value of type `kind` at the nested path `metric` are skipped. Readings
    with the same host and timestamp are deduplicated, keeping the highest `snapshot_id`.
    """
    dataset_df = snapshots.filter(snapshots["dataset"] == dataset)
    decoded_df = decode_json(
        dataset_df, dataset_df["payload"], "fields", {metric: kind}, dotted_keys=False
    )
    return (
        decoded_df.withColumn("value", decoded_df["fields"][metric])
        .filter("value IS NOT NULL")
        .groupBy("host", "polled_at")
        .agg(
            expr("max(snapshot_id) AS snapshot_id"),
            expr("max_by(value, snapshot_id) AS value"),
        )
    )
