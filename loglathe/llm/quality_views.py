"""Feature extraction for two views of a document with disjoint inputs.

The content view uses only the text. The metadata view never reads the text: it uses the document's other columns
and the URL, title and HTML markup of its page.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    floor,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField

from loglathe.functions.sql import identifier
from loglathe.llm.corpus import whole_text
from loglathe.llm.words import (
    as_numpy,
    from_byte_buffers,
    hash_strings,
    hash_windows,
    to_byte_buffers,
    sorted_distinct,
    split_words,
)
from loglathe.llm.workers import map_batches

VIEWS = ("content", "metadata")

_WORD_BUCKETS = 48
_MAX_WORD_LENGTH = 12
_TAG_BUCKETS = 64

# Word shape patterns: lowercase, capitalised, all caps, contains a digit, contains no letters, ends with a comma,
# semicolon or colon, ends with a full stop, ends with "!" or "?", and contains any other symbol.
_WORD_FORMS = (
    r"^\p{Ll}+$",
    r"^\p{Lu}\p{Ll}",
    r"^\p{Lu}{2}",
    r"\pN",
    r"^\PL+$",
    r"[,;:]$",
    r"\.$",
    r"[!?]$",
    r"[^\pL\pN.,;:!?'\"()-]",
)
# Patterns counted in a page title: uppercase letters, lowercase letters, symbols and consecutive duplicate words.
_TITLE_STYLES = (r"\p{Lu}", r"\p{Ll}", r"[\p{S}#%*]", r"(?i)(?<!\S)(\S++) \1(?!\S)")
_LAYOUT_WIDTH = 9
_CONTENT_WIDTH = (
    _WORD_BUCKETS + _MAX_WORD_LENGTH + 1 + len(_WORD_FORMS) + 4 + _LAYOUT_WIDTH
)
_PAGE_WIDTH = 10


def extract_features(
    docs: DataFrame, pages: DataFrame | None, metadata_cols: Sequence[str]
) -> DataFrame:
    """Return `doc_id`, `text_hash` and the feature columns used by `build_view_matrices` for each row of `docs`."""

    def extract_content_features(batch: pa.RecordBatch) -> dict:
        passthrough = {name: batch[name] for name in ("doc_id", "text_hash", "tags")}
        return passthrough | {
            "content": _pack_float16(
                np.column_stack(
                    [
                        _extract_word_features(batch["text"]),
                        _extract_layout_features(batch["text"]),
                    ]
                )
            )
        }

    tags = array(
        *(
            _hash_metadata_field(field)
            for field in docs.schema
            if field.name in metadata_cols
        )
    )
    texts = docs.select(
        col("doc_id").cast("long"),
        whole_text().alias("text"),
        xxhash64(whole_text()).alias("text_hash"),
        tags.cast("array<int>").alias("tags"),
    )
    schema = "doc_id long, text_hash long, tags array<int>, content binary"
    if pages is None:
        pages = docs.sparkSession.range(0).selectExpr(
            "id AS doc_id", "'' AS url", "'' AS html"
        )
    features = map_batches(texts, extract_content_features, schema).join(
        _extract_page_features(pages), "doc_id", "left"
    )
    return features.select(
        "doc_id",
        "text_hash",
        "content",
        coalesce(concat("tags", "page.tags"), "tags").alias("tags"),
        coalesce("page.sizes", array_repeat(lit(0), _PAGE_WIDTH)).alias("page_sizes"),
    )


def build_view_matrices(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Convert a batch of `extract_features` output into one feature matrix per view."""
    tags = np.zeros((len(batch), _TAG_BUCKETS))
    row_indices = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["tags"]).to_numpy()
    )
    tags[row_indices, batch["tags"].flatten().to_numpy() % _TAG_BUCKETS] = 1
    page_sizes = np.log1p(
        batch["page_sizes"].flatten().to_numpy().reshape(-1, _PAGE_WIDTH)
    )
    return {
        "content": _unpack_float16(batch["content"], _CONTENT_WIDTH),
        "metadata": np.column_stack([page_sizes, tags]),
    }


def _hash_metadata_field(field: StructField) -> Column:
    """Hash a column's name and value. Numeric values are first bucketed on a log2 scale."""
    value = col(identifier(field.name))
    if isinstance(field.dataType, NumericType):
        value = floor(log2(value))
    return F.hash(lit(field.name), value.cast("string"))


def _extract_word_features(texts: pa.Array) -> np.ndarray:
    """Return sqrt-scaled relative frequencies of word hashes, lengths and shapes, plus four repetition metrics."""
    words = split_words(texts)
    doc_indices = words.all_owners()
    word_counts = np.maximum(1, np.diff(words.offsets))[:, None]

    def count_by_bucket(buckets: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(
            doc_indices * width + buckets[words.codes], minlength=len(texts) * width
        ).reshape(-1, width)

    hashes = hash_strings(pc.utf8_lower(words.distinct))
    lengths = np.minimum(pc.utf8_length(words.distinct).to_numpy(), _MAX_WORD_LENGTH)
    shape_counts = [
        count_by_bucket(as_numpy(pc.match_substring_regex(words.distinct, pattern)), 2)[
            :, 1:
        ]
        for pattern in _WORD_FORMS
    ]
    unigrams = hashes[words.codes]
    trigrams = hash_windows(unigrams, 3)
    repeat_counts = [
        _count_repeats(unigrams[start:stop], trigrams[start : max(start, stop - 2)])
        for start, stop in pairwise(words.offsets.tolist())
    ]
    counts = [
        count_by_bucket(hashes % _WORD_BUCKETS, _WORD_BUCKETS),
        count_by_bucket(lengths, _MAX_WORD_LENGTH + 1),
        *shape_counts,
        repeat_counts,
    ]
    return np.sqrt(np.column_stack(counts) / word_counts)


def _count_repeats(
    words: np.ndarray, trigrams: np.ndarray
) -> tuple[int, int, int, int]:
    """Count words repeated at lag 1, words repeated at lag 2, duplicate words and duplicate trigrams."""
    return (
        np.count_nonzero(words[1:] == words[:-1]),
        np.count_nonzero(words[2:] == words[:-2]),
        len(words) - len(sorted_distinct(words)),
        len(trigrams) - len(sorted_distinct(trigrams)),
    )


def _extract_layout_features(texts: pa.Array) -> np.ndarray:
    """Return layout features for each text: raw and compressed size, line statistics and headline style."""
    codec, rows = pa.Codec("zstd", 1), []
    for data in as_numpy(texts.cast(pa.binary())):
        lines = data.split(b"\n")
        rows.append(
            (
                len(data),
                len(codec.compress(data)),
                len(lines),
                max(map(len, lines)),
                len(lines[0]),
            )
        )
    size, compressed_size, lines, max_line_size, headline_size = np.array(rows).T
    headlines = pc.list_element(pc.split_pattern(texts, "\n", max_splits=1), 0)
    is_upper, has_symbols = as_numpy(pc.utf8_is_upper(headlines)), as_numpy(
        pc.match_substring_regex(headlines, r"[\pS#%&*]")
    )
    log_sizes = np.log1p([size, lines, max_line_size, headline_size]).T
    return np.column_stack(
        [
            log_sizes,
            np.square(log_sizes[:, 0]) / 10,
            compressed_size / (size + 32),
            np.log1p(compressed_size),
            is_upper,
            has_symbols,
        ]
    )


def _extract_page_features(pages: DataFrame) -> DataFrame:
    """Return a `page` struct of site and section hashes and counts per `doc_id`, using the URL that sorts first."""
    url, html = whole_text("url"), whole_text("html")
    host, section = (
        regexp_extract(url, "://([^/?#]*)/?([^/?#]*)", group) for group in (1, 2)
    )
    title = regexp_extract(html, "(?i)<title>([^<]*)", 1)
    sizes = [lit(1), length(url), length(html), length(title)]
    sizes += [regexp_count(html, lit(f"(?i)<{tag}[ >]")) for tag in ("a", "p")]
    sizes += [regexp_count(title, lit(pattern)) for pattern in _TITLE_STYLES]
    site = substring_index(lower(host), ".", -2)
    tags = array(F.hash(lit("site"), site), F.hash(lit("section"), section))
    page = struct(url.alias("url"), tags.alias("tags"), array(*sizes).alias("sizes"))
    page_features = pages.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), page.alias("page")
    )
    return page_features.groupBy("doc_id").agg(F.min("page").alias("page"))


def _pack_float16(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as float16 bytes to keep the feature table much smaller than the corpus."""
    return from_byte_buffers(
        matrix.astype("<f2").tobytes(),
        np.arange(len(matrix) + 1) * 2 * matrix.shape[1],
        pa.binary(),
    )


def _unpack_float16(values: pa.Array, width: int) -> np.ndarray:
    return to_byte_buffers(values)[0].view("<f2").reshape(-1, width).astype(np.float64)
