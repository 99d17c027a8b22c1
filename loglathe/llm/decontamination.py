"""Detect benchmark contamination in documents, including items whose numbers, names and units were changed.

Each text is tokenized twice: as lowercase words, and as a template in which numbers, names and units are typed
placeholders (slots). N-gram windows from both forms are hash-joined with the benchmark's windows. Aligned template
windows count only if their substitutions are consistent: each value in the item maps to one value in the document.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from loglathe.llm.corpus import (
    ROW_KEY_TYPE,
    select_keyed_texts,
    row_key,
    make_temp_column_name,
    with_struct_fields,
)
from loglathe.llm.words import (
    as_numpy,
    hash_strings,
    hash_windows,
    sizes_to_offsets,
    split_terms,
)
from loglathe.llm.workers import map_partitions
from loglathe.plans.joins import broadcast_if_small

_WORD, _NUMBER, _UNIT, _NAME = range(4)

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# Units of length, weight, volume, time, money and proportion. Each also matches with a plural "s".
UNITS = """
    mm cm km meter metre centimeter centimetre kilometer kilometre inch inches foot feet yard mile
    mg kg gram kilogram ounce pound lb ton tonne
    ml liter litre cup pint gallon
    second minute hour day week month year
    cent dollar euro yen rupee
    percent degree
""".split()

# Words that often start a sentence or question, and so are not classified as names when capitalized.
SENTENCE_OPENERS = """
    a add after all an and are as at before but by calculate can compute convert describe determine did divide do
    does each estimate evaluate every explain find for from given he her his how i if in is it its let multiply my
    name no not now of on or our she simplify so solve subtract suppose that the their then there these they this
    to was we what when where which while who why will with write you your
""".split()

# Scripts written without spaces between words. Each character is treated as one word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_FILTER_BITS_PER_WINDOW = 256
_MAX_FILTER_BITS = 2**27


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for contamination matching.

    Windows are `window` words long, and a shorter item forms a single window. A document matches an item if matching
    windows cover at least `enough_words` of the item's words or the fraction `enough_share` of them. An item shorter
    than `phrase_words` is treated as a common phrase and matches only if it is the document's entire text.

    A match with different slot values requires consistent substitutions: at least the fraction `consistency` of the
    distinct replacements must be one-to-one. To rule out lists and tables that merely share a structure, it must also
    contain half a window of fixed (non-slot) words, or else cover the entire item with at least `template_words` fixed
    words and `template_tokens` tokens.
    """

    window: int = 8
    phrase_words: int = 3
    enough_words: int = 13
    enough_share: float = 0.8
    consistency: float = 0.8
    template_words: int = 2
    template_tokens: int = 4

    def is_telling(self, num_fixed_words: Column, is_full_match: Column) -> Column:
        """Return whether a match has enough fixed words to be significant, for an item template of `n_tokens`."""
        is_distinctive = (num_fixed_words >= self.template_words) & (
            col("n_tokens") >= self.template_tokens
        )
        return (2 * num_fixed_words >= self.window) | (is_full_match & is_distinctive)


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `contaminated`, `n_items` and, for the highest-coverage item, `item_id`, `coverage` and `match_kind`.

    `benchmark_df` has `item_id` and `text`. `match_kind` is `verbatim` if unchanged words alone reach that coverage,
    ignoring case, punctuation and whitespace, and `template` otherwise. Ties are broken by the lowest `item_id`.

    Null and empty texts on either side never match, and an empty benchmark matches nothing. Texts are searched in
    full. Each row is evaluated on its own text regardless of its id, and duplicate items count once. Existing columns
    with the output names are replaced, and empty input produces empty output.
    """
    join_key = make_temp_column_name()
    match_column = make_temp_column_name()
    matches_df = _find_contaminated_rows(docs_df, benchmark_df, config).select(
        col("row_key").alias(join_key), struct("*").alias(match_column)
    )
    match = col(match_column)
    output_fields = struct(
        match.isNotNull().alias("contaminated"),
        coalesce(match.n_items, lit(0)).alias("n_items"),
        *(match[name].alias(name) for name in ("item_id", "coverage", "match_kind")),
    )
    joined_df = docs_df.withColumn(join_key, row_key()).join(
        broadcast_if_small(matches_df), join_key, "left"
    )
    return with_struct_fields(joined_df, output_fields).drop(join_key, match_column)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, leaving the rest unchanged."""
    join_key = make_temp_column_name()
    matches_df = broadcast_if_small(
        _find_contaminated_rows(docs_df, benchmark_df, config).select(
            col("row_key").alias(join_key)
        )
    )
    return docs_df.join(matches_df, row_key() == col(join_key), "left_anti")


def build_searchability_report(
    benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report how each distinct benchmark item can be matched, as `item_id`, `n_words` and `searched`.

    `searched` is `template` if the item also matches with different slot values, `verbatim` if it does not,
    `whole_text` for a short phrase that must be the entire document, and `never` if it has no letters or digits.
    """
    is_template = F.size("slots") > 0
    grouped = _extract_item_windows(benchmark_df, config).groupBy(
        "row_key", "n_words", "n_tokens", is_template.alias("varies")
    )
    modes_df = (
        grouped.agg(
            F.size(_collect_array_union(_fixed_positions("position"))).alias("fixed")
        )
        .groupBy("row_key", "n_words")
        .agg(
            F.max(col("varies") & config.is_telling(col("fixed"), lit(True))).alias(
                "varies"
            )
        )
    )
    searched_expr = f"""CASE WHEN n_words IS NULL THEN 'never' WHEN n_words < {config.phrase_words:d} THEN 'whole_text'
        WHEN varies THEN 'template' ELSE 'verbatim' END AS searched"""
    items_df = (
        select_keyed_texts(benchmark_df, "item_id")
        .select("row_key")
        .distinct()
        .join(modes_df, "row_key", "left")
    )
    return items_df.selectExpr(
        "row_key.id AS item_id", "coalesce(n_words, 0) AS n_words", searched_expr
    )


@dataclass(frozen=True)
class _WindowFilter:
    """A Bloom filter (at most 16 MB) over the benchmark's windows, used to prune document windows before the join."""

    bits: np.ndarray

    @classmethod
    def of(cls, windows_df: DataFrame, num_windows: int) -> "_WindowFilter":
        size = min(
            _MAX_FILTER_BITS, _FILTER_BITS_PER_WINDOW << num_windows.bit_length()
        )
        bits_df = windows_df.selectExpr(
            f"explode(array(hash & {size - 1}, shiftright(hash, 32) & {size - 1})) AS place"
        )
        bitmasks = (
            bits_df.groupBy(expr("place div 64"))
            .agg(expr("bit_or(shiftleft(1L, int(place % 64)))"))
            .toArrow()
        )
        bitset = np.zeros(size // 64, "<i8")
        bitset[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
        return cls(bitset.view(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the benchmark."""
        candidates = np.flatnonzero(self._is_set(hashes))
        return candidates[self._is_set(hashes[candidates] >> 32)]

    def _is_set(self, bit_indices: np.ndarray) -> np.ndarray:
        filter_bytes = self.bits.take((bit_indices >> 3) & (len(self.bits) - 1))
        return ((filter_bytes >> (bit_indices.astype(np.uint8) & 7)) & 1).view(bool)


@dataclass(frozen=True)
class _TokenizedBatch:
    """A batch of texts flattened into one token sequence.

    Window hashes are computed over `symbols`. Token `i` spans the words from `word_offsets[i]` up to the next offset,
    and its slot value is the hash `values[i]`. The tokens of text `t` start at `text_offsets[t]`.
    """

    is_template: bool
    symbols: np.ndarray
    values: np.ndarray
    is_slot: np.ndarray
    word_offsets: np.ndarray
    text_offsets: np.ndarray

    def windows(
        self, row_keys: pa.Array, width: int, bloom_filter: _WindowFilter | None
    ) -> dict:
        """Return the windows that lie within a single text and pass `bloom_filter`, with their slot values."""
        hashes = hash_windows(self.symbols, width)
        starts = (
            bloom_filter.passing(hashes) if bloom_filter else np.arange(len(hashes))
        )
        text_indices = np.searchsorted(self.text_offsets, starts, "right") - 1
        token_indices = starts[:, None] + np.arange(width)
        slot_counts = self.is_slot[token_indices].sum(axis=1)
        # Skip template windows without slots, since they duplicate plain windows.
        keep = ((slot_counts > 0) == self.is_template) & (
            starts + width <= self.text_offsets[text_indices + 1]
        )
        starts = starts[keep]
        text_indices = text_indices[keep]
        token_indices = token_indices[keep]
        text_word_offsets = self.word_offsets[self.text_offsets]
        slot_mask = self.is_slot[token_indices]
        slot_offsets = sizes_to_offsets(slot_counts[keep]).astype(np.int32)
        positions = token_indices - self.text_offsets[text_indices, None]
        return {
            "row_key": row_keys.take(text_indices),
            "hash": hashes[starts],
            "position": positions[:, 0],
            "slots": pa.ListArray.from_arrays(
                slot_offsets, self.values[token_indices[slot_mask]]
            ),
            "slot_positions": pa.ListArray.from_arrays(
                slot_offsets, positions[slot_mask]
            ),
            "width": np.full(len(starts), width),
            "first_word": self.word_offsets[starts] - text_word_offsets[text_indices],
            "last_word": self.word_offsets[starts + width]
            - 1
            - text_word_offsets[text_indices],
            "n_words": np.diff(text_word_offsets)[text_indices],
            "n_tokens": np.diff(self.text_offsets)[text_indices],
        }


def _tokenize_plain_and_template(
    texts: pa.Array,
) -> tuple[_TokenizedBatch, _TokenizedBatch]:
    """Tokenize `texts` as plain words and as templates, in which a run like "Mary Ann" or "3.5" is a single slot."""
    terms = split_terms(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )
    lowercased = pc.utf8_lower(terms.distinct)
    hashes = hash_strings(lowercased)[terms.codes]
    kinds = _classify_terms(terms.distinct, lowercased)[terms.codes]
    plain = _TokenizedBatch(
        False,
        hashes,
        hashes,
        np.zeros(len(hashes), bool),
        np.arange(len(hashes) + 1),
        terms.offsets,
    )
    is_token_start = np.ones(len(hashes) + 1, bool)
    is_token_start[1:-1] = (kinds[1:] == _WORD) | (kinds[1:] != kinds[:-1])
    is_token_start[terms.offsets] = True
    word_offsets = np.flatnonzero(is_token_start)
    token_hashes = np.diff(sizes_to_offsets(hashes)[word_offsets])
    kinds = kinds[word_offsets[:-1]]
    symbols = np.where(kinds == _WORD, token_hashes, kinds)
    text_offsets = np.searchsorted(word_offsets, terms.offsets)
    # Identify a name by its last word, since a title or a sentence's first word may have been merged into the slot.
    slot_values = np.where(kinds == _NAME, hashes[word_offsets[1:] - 1], token_hashes)
    return plain, _TokenizedBatch(
        True, symbols, slot_values, kinds != _WORD, word_offsets, text_offsets
    )


def _classify_terms(terms: pa.Array, lowercased: pa.Array) -> np.ndarray:
    def is_in(words: Sequence[str]) -> np.ndarray:
        return as_numpy(pc.is_in(lowercased, pa.array(words)))

    first_chars = pc.utf8_slice_codeunits(terms, 0, 1)
    is_number = as_numpy(pc.utf8_is_numeric(first_chars)) | is_in(NUMBER_WORDS)
    is_unit = is_in([unit + suffix for unit in UNITS for suffix in ("", "s")])
    is_name = as_numpy(pc.utf8_is_upper(first_chars)) & ~is_in(SENTENCE_OPENERS)
    return np.select(
        [is_number, is_unit, is_name], [_NUMBER, _UNIT, _NAME], _WORD
    ).astype(np.int8)


def _extract_windows(
    texts_df: DataFrame,
    widths: Sequence[int],
    bloom_filter: _WindowFilter | None = None,
) -> DataFrame:
    broadcast_filter = texts_df.sparkSession.sparkContext.broadcast(bloom_filter)

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for tokenized in _tokenize_plain_and_template(batch["text"]):
                yield from (
                    tokenized.windows(batch["row_key"], width, broadcast_filter.value)
                    for width in widths
                )

    long_columns = (
        "hash",
        "position",
        "width",
        "first_word",
        "last_word",
        "n_words",
        "n_tokens",
    )
    array_fields_ddl = "slots array<long>, slot_positions array<long>"
    schema = ", ".join(
        [
            f"row_key {ROW_KEY_TYPE}",
            array_fields_ddl,
            *(f"{name} long" for name in long_columns),
        ]
    )
    return map_partitions(texts_df, generate_windows, schema)


def _extract_item_windows(benchmark_df: DataFrame, config: MatchConfig) -> DataFrame:
    windows_df = _extract_windows(
        select_keyed_texts(benchmark_df, "item_id").distinct(),
        range(1, config.window + 1),
    )
    return windows_df.filter(col("width") == least("n_tokens", lit(config.window)))


def _fixed_positions(start_column: str) -> Column:
    return array_except(
        sequence(start_column, col(start_column) + col("width") - 1), "slot_positions"
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _find_contaminated_rows(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per contaminated `row_key`, with its matched item count and best match."""
    column_mapping = {
        "row_key": "item",
        "position": "item_position",
        "slots": "item_slots",
    }
    items_df = broadcast_if_small(
        _extract_item_windows(benchmark_df, config).withColumnsRenamed(column_mapping)
    )
    width_counts = dict(items_df.groupBy("width").count().collect())
    candidates_df = _extract_windows(
        select_keyed_texts(docs_df),
        sorted(width_counts),
        _WindowFilter.of(items_df, sum(width_counts.values())),
    )
    hits_df = (
        candidates_df.selectExpr(
            "row_key", "hash", "position", "slots", "n_words AS text_words"
        )
        .join(items_df, "hash")
        .filter(f"n_words >= {config.phrase_words:d} OR n_words = text_words")
    )
    coverage = col("covered") / col("n_words")
    matches_df = _count_covered_words(hits_df, config).filter(
        (col("covered") >= config.enough_words) | (coverage >= config.enough_share)
    )
    match = struct(
        col("item.id").alias("item_id"),
        coverage.alias("coverage"),
        when(col("unchanged") == col("covered"), "verbatim")
        .otherwise("template")
        .alias("match_kind"),
    )
    best_match = min_by(match, struct(-coverage, "item"))
    per_document_df = matches_df.groupBy("row_key").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return per_document_df.select("row_key", "n_items", "best.*")


def _count_covered_words(hits_df: DataFrame, config: MatchConfig) -> DataFrame:
    """For each document and item, count the item's `covered` words and how many of those are `unchanged`.

    Hits with the same position offset between document and item form one alignment, with at most one hit per item
    window. Each alignment is validated separately, since a document may contain an item twice with different values.
    """
    # Ignore a slot at the end of the item, since it may have merged with the words that follow it in the document.
    replacements = F.filter(
        arrays_zip(col("item_slots").alias("old"), col("slots").alias("new")),
        lambda _, index: col("slot_positions")[index] < col("n_tokens") - 1,
    )
    alignments_df = hits_df.groupBy(
        "row_key",
        "item",
        "n_words",
        "n_tokens",
        (F.size("item_slots") == 0).alias("is_plain"),
        (col("position") - col("item_position")).alias("shift"),
    ).agg(
        _collect_array_union(sequence("first_word", "last_word")).alias("words"),
        _collect_array_union(replacements).alias("pairs"),
        F.size(_collect_array_union(_fixed_positions("item_position"))).alias("fixed"),
    )
    num_one_to_one = least(
        F.size(array_distinct("pairs.old")), F.size(array_distinct("pairs.new"))
    )
    is_consistent = num_one_to_one >= config.consistency * F.size("pairs")
    is_significant = config.is_telling(col("fixed"), F.size("words") == col("n_words"))
    return (
        alignments_df.filter(col("is_plain") | (is_consistent & is_significant))
        .select(
            "row_key", "item", "n_words", "is_plain", explode("words").alias("word")
        )
        .groupBy("row_key", "item", "n_words", "word")
        .agg(F.max("is_plain").alias("is_plain"))
        .groupBy("row_key", "item", "n_words")
        .agg(count("*").alias("covered"), count_if("is_plain").alias("unchanged"))
    )
