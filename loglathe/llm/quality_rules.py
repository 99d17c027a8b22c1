"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loglathe.llm.corpus import whole_text, with_struct_fields

REPEAT_WINDOW = 5

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    "en": "a and are as at be by for from have in is it not of on or that the this to was with".split(),
    "es": "al como con de del el en es la las lo los no para por que se su un una y".split(),
    "fr": "au avec dans de des du en est et il la le les ne par pas pour que qui sur un une".split(),
}

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_digits",
    "n_capitals",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class QualityRule:
    """Requires `count`, divided by `per` if given, to be between `low` and `high`.

    Only applies to texts with at least `from_words` words. Bounds are inclusive and compared as exact fractions.
    A ratio of 0/0 passes.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def __post_init__(self):
        if unknown_columns := {self.count, self.per} - {*COUNT_COLUMNS, None}:
            raise ValueError(
                f"rule {self.name} uses {unknown_columns.pop()}, which is none of {', '.join(COUNT_COLUMNS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        def compare_to_bound(bound: float) -> Column:
            ratio = Fraction(bound).limit_denominator(10**6)
            return (
                counts[self.count] * ratio.denominator
                - (counts[self.per] if self.per else 1) * ratio.numerator
            )

        too_low = lit(False) if self.low is None else compare_to_bound(self.low) < 0
        too_high = lit(False) if self.high is None else compare_to_bound(self.high) > 0
        return (counts.n_words >= self.from_words) & (too_low | too_high)


BASE_RULES = (
    QualityRule("too_short", "n_words", low=10),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", high=0.2),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", low=2, high=15),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.25),
    QualityRule("digits", "n_digits", per="word_chars", high=0.5),
    QualityRule("capitals", "n_capitals", per="word_chars", high=0.4),
    QualityRule("stop_words", "n_stop_words", per="n_words", low=0.03, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    QualityRule(
        "bullet_lines", "n_bullet_lines", per="n_lines", high=0.9, from_words=50
    ),
    QualityRule(
        "ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.5, from_words=50
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
    language: str | None = None,
) -> DataFrame:
    """Add `COUNT_COLUMNS` computed over the full `text`, `failed_rules` (names, in the order of `rules`) and `kept`.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. `n_dup_lines` counts lines
    that duplicate an earlier one, and `n_repeat_words` counts words covered by any repeated 5-gram. Stop words from
    all languages are matched together. If `language` names a column, `n_stop_words` is null, and fails no rule,
    for rows whose language has no stop word list.

    Null text is treated as empty: all counts are 0 and it fails `too_short`. Each row, including duplicates, is
    evaluated independently in O(n log n) time for n words. There are no shuffles or UDFs, so streaming DataFrames
    are supported. Existing columns with the output names are replaced, and empty input produces empty output.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = (when(rule.is_broken(counts), rule.name) for rule in rules)
        failed_rules = array_compact(array(*violations)).cast("array<string>")
        count_cols = (counts[name].alias(name) for name in COUNT_COLUMNS)
        return struct(
            *count_cols,
            failed_rules.alias("failed_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    has_stop_list = (
        coalesce(col(language).isin(*stop_words), lit(True)) if language else lit(True)
    )
    all_stop_words = sorted(
        {
            form
            for words in stop_words.values()
            for word in words
            for form in (word, word.capitalize())
        }
    )
    return with_struct_fields(
        docs,
        _let(
            _let(
                whole_text(), lambda text: _counts(text, all_stop_words, has_stop_list)
            ),
            evaluate_rules,
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it repeatedly or inside a loop."""
    return transform(array(value), body)[0]


def _counts(text: Column, stop_words: list[str], has_stop_list: Column) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": when(
                has_stop_list, size(F.filter(words, lambda word: word.isin(stop_words)))
            ),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣▪]\s"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    all_words = regexp_extract_all(text, lit(f"{_NON_WHITESPACE_PATTERN}+"), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE_PATTERN)
    )
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(replace(line, lit("\r")))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any repeated n-gram of `REPEAT_WINDOW` words.

    N-grams are first compared as packed longs, with a hash in the upper 32 bits and the start position in the
    lower 32. Only those with a duplicate hash are converted to strings and compared exactly.
    """

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("window"),
            start.alias("start"),
        )

    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    packed_ngrams = transform(
        starts,
        lambda pos: shiftleft(xxhash64(F.slice(words, pos, REPEAT_WINDOW)), 32) + pos,
    )
    candidates = transform(
        _find_duplicate_entries(packed_ngrams, lambda packed: shiftright(packed, 32)),
        unpack_ngram,
    )
    duplicate_starts = _find_duplicate_entries(
        candidates, lambda entry: entry.window
    ).start
    return size(
        array_distinct(
            flatten(
                transform(
                    duplicate_starts, lambda pos: sequence(pos, pos + REPEAT_WINDOW - 1)
                )
            )
        )
    )


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate `key`. Entries with equal keys must be adjacent once sorted."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                [key(get(sorted_entries, i + offset)) for offset in (-1, 1)]
            ),
        )

    return _let(sort_array(entries), find_adjacent_duplicates)
