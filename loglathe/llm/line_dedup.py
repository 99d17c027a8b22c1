"""Cross-document line deduplication using only built-in Spark functions.

The text itself is never sorted. Each line is reduced to a 128-bit hash with its document key and position. These
rows are range-partitioned by hash and sorted by document and position within each hash, so a single pass finds each
line's first occurrence in the corpus and in every document. The result is one run-length encoded keep bitmap per
document.

A very frequent line would skew its partition and cause a straggler task. To avoid this, a sample is used to find a
cutoff document by which the line has provably reached the threshold. Rows up to the cutoff stay together, and later
rows are salted across partitions. Sampling only affects partitioning, never the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    flatten,
    get,
    lag,
    length,
    lit,
    md5,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from loglathe.llm.corpus import (
    bulk_ascii_lower,
    make_temp_column_name,
    whole_text,
    working_tables,
)
from loglathe.plans.barrier import let
from loglathe.plans.joins import broadcast_if_small
from loglathe.plans.lineage import materialize

WHITE_SPACE = " \t\n\v\f\r"

_DOCUMENT_KEY_COLUMNS = ("text_hash", "doc_id")
# A line is salted once it accounts for roughly 1 / _SHARES_PER_RANGE of a range partition's rows.
_SHARES_PER_RANGE = 16
_STRIPES_PER_DOCUMENT = 3


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    min_chars: int = 1,
) -> DataFrame:
    """Remove the lines rejected by `build_keep_bitmaps` from `text`. See `apply_keep_bitmaps` for the output."""
    return apply_keep_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, keep_first, min_chars)
    )


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    min_chars: int = 1,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_lines`, `n_dropped` and `keep_runs` (runs of lines to keep) per document.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line
    with at least `min_chars` characters that appears in at least `min_documents` documents is dropped everywhere.
    With `keep_first`, its first occurrence in the document with the smallest id is kept. Each run is the zero-based
    `start` and the `length` of a sequence of consecutive kept lines.

    A null or empty text counts as one empty line, and texts are never truncated. Rows with the same id and text count
    as one document; rows that only share an id are separate documents, ordered by text hash. Null ids sort last.
    Other columns are ignored, and empty input returns an empty result.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be positive")
    hashed = docs.select(
        *_document_key(), _line_hashes(min_chars).alias("hashes")
    ).dropDuplicates(list(_DOCUMENT_KEY_COLUMNS))
    with working_tables(docs.sparkSession) as store:
        documents = store(hashed.withColumn("n_lines", size("hashes")))
        lines = documents.select(
            *_DOCUMENT_KEY_COLUMNS, posexplode("hashes").alias("position", "hash")
        ).filter("hash IS NOT NULL")
        salted_lines = _with_slices(
            lines, documents.agg(F.sum("n_lines")).first()[0] or 0, min_documents
        )
        dropped_by_doc = _dropped(salted_lines, min_documents, keep_first).groupBy(
            struct(*_DOCUMENT_KEY_COLUMNS).alias("document")
        )
        dropped_positions = dropped_by_doc.agg(
            sort_array(collect_list("position")).alias("dropped")
        )
        joined = documents.join(
            dropped_positions, struct(*_DOCUMENT_KEY_COLUMNS) == col("document"), "left"
        )
        return materialize(
            joined.withColumn("dropped", expr("coalesce(dropped, array())")).selectExpr(
                "doc_id",
                "text_hash",
                "bigint(n_lines) AS n_lines",
                "bigint(size(dropped)) AS n_dropped",
                """filter(
                    zip_with(array(-1) || dropped, dropped || array(n_lines),
                             (before, after) -> named_struct('start', before + 1, 'length', after - before - 1)),
                    run -> run.length > 0) AS keep_runs""",
            )
        )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each `text` to the lines its bitmap keeps, joined by line feeds, and add `n_lines` and `n_dropped`.

    All rows (including duplicates) and other columns are preserved; existing `n_lines` and `n_dropped` columns are
    overwritten. A text that is null or has no dropped lines is unchanged, and one with all lines dropped becomes
    empty. A row with no bitmap matching its id and text is also unchanged and gets null counts.
    """
    bitmap_col = make_temp_column_name()
    bitmap, (text_hash, doc_id) = col(bitmap_col), _document_key()

    def join_kept_lines(lines: Column) -> Column:
        runs = transform(
            bitmap.keep_runs, lambda run: F.slice(lines, run.start + 1, run.length)
        )
        return array_join(flatten(runs), "\n")

    # Split the text outside the loop over runs so the split is only evaluated once.
    filtered_text = transform(array(_lines()), join_kept_lines)[0]
    join_condition = (bitmap.text_hash == text_hash) & bitmap.doc_id.eqNullSafe(doc_id)
    text = when(
        (bitmap.n_dropped > 0) & col("text").isNotNull(), filtered_text
    ).otherwise(col("text"))
    joined = docs.join(
        bitmaps.select(struct("*").alias(bitmap_col)), join_condition, "left"
    )
    return joined.withColumns(
        {"text": text, "n_lines": bitmap.n_lines, "n_dropped": bitmap.n_dropped}
    ).drop(bitmap_col)


def preview_removed_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Summarize the lines that `bitmaps` would remove from `docs`, for review before applying them.

    Returns one row per normalized `line` with `n_documents` (documents affected), `n_removed` (occurrences removed),
    `n_bytes` (their size before normalization) and `first_doc_id` (the smallest affected id). Duplicate rows count
    once, rows without a bitmap are skipped, and other columns are ignored. Counts are partially aggregated before
    the shuffle.
    """
    texts = docs.select(
        struct(*_document_key()).alias("document"), whole_text().alias("text")
    )
    bitmaps_with_drops = bitmaps.filter("n_dropped > 0").select(
        struct(*_DOCUMENT_KEY_COLUMNS).alias("document"), "n_lines", "keep_runs"
    )
    gap_starts = expr("array(0) || transform(keep_runs, run -> run.start + run.length)")
    gap_stops = expr("keep_runs.start || array(int(n_lines))")

    def extract_dropped_lines(lines: Column) -> Column:
        return flatten(
            zip_with(
                gap_starts,
                gap_stops,
                lambda start, stop: F.slice(lines, start + 1, stop - start),
            )
        )

    return (
        texts.join(bitmaps_with_drops, "document")
        .select(
            "document",
            posexplode(let(_lines(), extract_dropped_lines)).alias("place", "written"),
        )
        .distinct()
        .groupBy(_line_key(col("written")).alias("line"))
        .agg(
            count_distinct("document").alias("n_documents"),
            count("*").alias("n_removed"),
            F.sum(octet_length("written")).alias("n_bytes"),
            F.min("document.doc_id").alias("first_doc_id"),
        )
    )


def _document_key() -> tuple[Column, Column]:
    return xxhash64(whole_text()).alias("text_hash"), col("doc_id").cast("long").alias(
        "doc_id"
    )


def _lines() -> Column:
    return split(whole_text(), "\n")


def _line_key(line: Column) -> Column:
    return btrim(bulk_ascii_lower(line), lit(WHITE_SPACE))


def _line_hashes(min_chars: int) -> Column:
    """Return the hash of each normalized line, or null for lines shorter than `min_chars`."""
    keys = transform(_lines(), _line_key)
    return transform(keys, lambda key: when(length(key) >= min_chars, unhex(md5(key))))


def _corpus_sort_order() -> tuple[Column, Column]:
    return col("doc_id").asc_nulls_last(), col("text_hash")


def _with_slices(lines: DataFrame, line_count: int, min_documents: int) -> DataFrame:
    """Add the salt column `slice`, which is null unless the line is known to be in `min_documents` earlier documents."""
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_stride = max(
        1, line_count // (num_partitions * _SHARES_PER_RANGE * min_documents)
    )
    doc_sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    # Taking the first document per hash bucket guarantees distinct documents and keeps each collected list small.
    cutoffs = (
        lines.filter(pmod(xxhash64(*lines.columns), sample_stride) == 0)
        .groupBy(
            "hash",
            pmod(
                xxhash64(*_DOCUMENT_KEY_COLUMNS), _STRIPES_PER_DOCUMENT * min_documents
            ),
        )
        .agg(F.min(doc_sort_key).alias("first"))
        .groupBy("hash")
        .agg(get(sort_array(collect_list("first")), min_documents - 1).alias("witness"))
        .filter("witness IS NOT NULL")
    )
    salt = when(doc_sort_key > col("witness"), xxhash64(*_DOCUMENT_KEY_COLUMNS))
    return lines.join(broadcast_if_small(cutoffs), "hash", "left").select(
        *lines.columns, salt.alias("slice")
    )


def _dropped(lines: DataFrame, min_documents: int, keep_first: bool) -> DataFrame:
    """Return the line occurrences to drop. Both windows reuse the sorted range partitions, avoiding another shuffle."""
    order = (*_corpus_sort_order(), "position")
    sorted_lines = lines.repartitionByRange("hash", "slice").sortWithinPartitions(
        "hash", "slice", *order
    )
    line_window = Window.partitionBy("hash", "slice")
    doc_key = struct(*_DOCUMENT_KEY_COLUMNS)
    with_previous = sorted_lines.withColumn(
        "previous", lag(doc_key).over(line_window.orderBy(*order))
    )
    with_counts = with_previous.withColumn(
        "documents", count_if(~doc_key.eqNullSafe(col("previous"))).over(line_window)
    )
    is_kept_first = col("previous").isNull() & lit(keep_first)
    return with_counts.filter(
        col("slice").isNotNull()
        | ((col("documents") >= min_documents) & ~is_kept_first)
    )
