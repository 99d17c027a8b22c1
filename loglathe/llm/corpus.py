"""Column expressions, sampling and temporary working tables shared by the corpus operators."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    create_map,
    floor,
    inline,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from loglathe.functions.sql import identifier
from loglathe.functions.text import ascii_lower
from loglathe.plans.lineage import get_checkpoint_dir
from loglathe.session import configured
from loglathe.storage import Location

ROW_KEY_TYPE = "struct<unnamed: boolean, id: bigint, text_hash: bigint>"

_SAMPLE_LEVELS_PER_BIT = 16

# Shuffle files are no longer needed once a table is written. Skewed join keys are split even when
# the next step groups by the same key and therefore has to reshuffle its partial results.
_WORKING_TABLE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Small row groups keep writer and reader buffers small even when individual rows hold long arrays.
_WORKING_TABLE_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.enable.dictionary": "false",
}

Store = Callable[[DataFrame], DataFrame]


def whole_text(column: str = "text") -> Column:
    """Return `column` as a string, replacing invalid UTF-8 bytes and converting nulls to empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def bulk_ascii_lower(text: Column) -> Column:
    """Apply `ascii_lower` with a fast path for large corpora.

    On pure ASCII text, `lower` is equivalent and much faster once its case-mapping tables are loaded.
    """
    return when(length(text) == octet_length(text), lower(text)).otherwise(
        ascii_lower(text)
    )


def row_key(id_column: str = "doc_id") -> Column:
    """Build a non-null key that is equal only for rows with the same id and text. It sorts by id, nulls last."""
    row_id = col(id_column).cast("long")
    return struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        xxhash64(whole_text()).alias("text_hash"),
    )


def select_keyed_texts(docs_df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select only `row_key` and `text`, to avoid name collisions with other input columns."""
    return docs_df.select(
        row_key(id_column).alias("row_key"), whole_text().alias("text")
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for null ids."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        lit(False),
    )


def get_consistent_labels(labels_df: DataFrame, label_column: str) -> DataFrame:
    """Return one `label` (0 or 1) per `doc_id`, dropping null ids, other values and ids with conflicting labels."""
    label = col(label_column).cast("int")
    return (
        labels_df.filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def make_temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns of the same name.

    The struct is expanded by a generator, so a downstream filter on a field cannot make Spark evaluate it twice.
    """
    temp_column = make_temp_column_name()
    extended_df = df.withColumn(temp_column, struct_column)
    field_names = {
        field.lower() for field in extended_df.schema[temp_column].dataType.names
    }
    passthrough_columns = [
        identifier(column) for column in df.columns if column.lower() not in field_names
    ]
    return extended_df.select(*passthrough_columns, inline(array(temp_column)))


def bounded_sample(
    df: DataFrame, max_rows: int, key: str, stratum: str | None = None
) -> DataFrame:
    """Sample one row for each of the lowest values of the 64-bit hash `key`, up to `max_rows` per `stratum`.

    The cutoff comes from a log-scale histogram of the keys, with about a thousand buckets per stratum. This avoids
    a sort and makes the sample independent of partitioning. `stratum` must be a non-null, low-cardinality column.
    `df` is scanned twice.
    """
    group_key = col(stratum).cast("string") if stratum else lit("all")
    bucket = floor(_SAMPLE_LEVELS_PER_BIT * log2(shiftrightunsigned(key, 1) + 1.0))
    keys_df = df.select(group_key.alias("stratum"), key).distinct()
    cumulative_counts, cutoffs = Counter(), {}
    for stratum_value, bucket_index, count in sorted(
        keys_df.groupBy("stratum", bucket).count().collect()
    ):
        cumulative_counts[stratum_value] += count
        if cumulative_counts[stratum_value] <= max_rows:
            cutoffs[stratum_value] = bucket_index
    if not cutoffs:
        return df.filter(lit(False))
    cutoff = try_element_at(
        create_map(*(lit(x) for entry in cutoffs.items() for x in entry)), group_key
    )
    return df.filter(bucket <= cutoff).dropDuplicates(
        [key, stratum] if stratum else [key]
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to shared storage and reads it back, truncating its lineage.

    The tables are deleted on exit, so any result used outside the context must be collected or checkpointed.
    """
    with Location(spark, get_checkpoint_dir(spark)).staging() as staging_dir:

        def store(df: DataFrame) -> DataFrame:
            path = (staging_dir / uuid.uuid4().hex).path
            with configured(spark, _WORKING_TABLE_SETTINGS):
                df.write.options(**_WORKING_TABLE_OPTIONS).parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield store
