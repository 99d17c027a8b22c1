"""Match texts against a regex rule table of any size without evaluating every rule on every text.

A rule cannot match unless its required literals occur in the text. Each rule is therefore indexed by one byte n-gram
from those literals, the one shared with the fewest other rules. Each text's n-grams are joined with that index, and a
pattern is evaluated only where all of its literals are present. A rule with no literals is evaluated on every text.

Only the index, a few bytes per rule, is ever broadcast. Patterns, their n-grams and texts are many times larger than
Spark estimates from compressed files, so their joins use sort-merge hints.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from loglathe.functions.regex_literals import is_valid_regex, required_literals
from loglathe.functions.text import ascii_lower
from loglathe.plans.barrier import compute_once, let
from loglathe.plans.joins import broadcast_if_small
from loglathe.plans.lineage import materialize
from loglathe.plans.parallelism import spread

# A rule is indexed using the largest of these n-gram widths that fits in one of its literals.
_NGRAM_WIDTHS = (0, 1, 4, 12)
# Any n-gram finds all of its rule's matches, so long rules only consider this many: those with the smallest hashes.
_MAX_CANDIDATE_NGRAMS = 1024

_WORD = "[A-Za-z0-9]"


class RuleCatalogue:
    """Indexed rules, each with a unique `rule_id` and a Java regex `pattern` that may match anywhere in a text."""

    def __init__(self, rules: DataFrame):
        checked_df = materialize(
            spread(rules, "rule_id").withColumn("_is_valid", is_valid_regex("pattern"))
        )
        self.invalid_rules = checked_df.filter("NOT _is_valid").drop("_is_valid")
        valid_df = checked_df.filter("_is_valid").drop("_is_valid")
        self._rules = materialize(
            valid_df.withColumn("_branches", required_literals("pattern"))
        )
        self._index = broadcast_if_small(_build_rule_index(self._rules))
        self._widths = [
            width for width, in self._index.select("_width").distinct().collect()
        ]

    def matches(self, df: DataFrame, field: str, keys: Sequence[str]) -> DataFrame:
        """Return one row per input row and rule matching its `field`, with the row's `keys` and all rule columns.

        The keys must be non-null and uniquely identify a row. Null texts and invalid patterns never match.
        """
        texts = spread(df.select(*keys, col(field).alias("_text")).dropna(), *keys)
        texts = compute_once(texts, "_folded", ascii_lower("_text"))
        widths = explode(lit(self._widths).cast("array<int>"))
        ngram_hashes = let(col("_folded").cast("binary"), _ngram_hashes)
        ngrams = texts.withColumn("_width", widths).select(
            *keys, explode(ngram_hashes).alias("_run")
        )
        entries = collect_list(struct("rule_id", "_probe")).alias("_entries")
        candidates = ngrams.join(self._index, "_run").groupBy(*keys).agg(entries)
        # A text is shuffled once per candidate rule, so use the probes to prune rules that share an n-gram first.
        rule_ids = expr(
            "array_distinct(filter(_entries, entry -> contains(_folded, entry._probe)).rule_id)"
        )
        has_literals = "exists(_branches, literals -> forall(literals, literal -> contains(_folded, literal)))"
        return (
            texts.join(candidates.hint("merge"), list(keys))
            .select(*keys, "_text", "_folded", explode(rule_ids).alias("rule_id"))
            .join(self._rules.hint("merge"), "rule_id")
            .filter(f"CASE WHEN {has_literals} THEN _text RLIKE pattern END")
            .drop("_text", "_folded", "_branches")
        )


def rules_from_messages(records: DataFrame, id_field: str = "record_id") -> DataFrame:
    """Derive one `pattern` per `message` template, using its lowest record id as `rule_id`.

    Only the first line is used. An ASCII alphanumeric word containing a digit becomes a wildcard for any alphanumeric
    word, and everything else matches literally. Messages with no other words would match too broadly and are skipped.
    """
    first_line = substring_index("message", "\n", 1)
    escaped = regexp_replace(first_line, r"[\\.^$|?*+()\[\]{}]", r"\\$0")
    pattern = regexp_replace(
        escaped, f"(?<!{_WORD})[A-Za-z]*+[0-9]{_WORD}*+", f"{_WORD}++"
    )
    # A match may start mid-word, so a leading wildcard needs only one character. This avoids rescanning the word.
    pattern = regexp_replace(pattern, rf"\A(\Q{_WORD}\E)\+\+", "$1")
    return (
        records.filter(first_line.rlike(f"(?<!{_WORD})[A-Za-z]++(?![0-9])"))
        .groupBy(pattern.alias("pattern"))
        .agg(F.min(id_field).alias("rule_id"))
    )


def _ngram_hashes(text: Column) -> Column:
    """Return the distinct hashes of all `_width`-byte n-grams. Every text contains the empty n-gram."""
    width = col("_width")
    count = when(width == 0, 1).otherwise(octet_length(text) - width + 1)
    hashes = transform(
        sequence(lit(1), count), lambda start: xxhash64(substring(text, start, width))
    )
    return when(count > 0, array_distinct(hashes)).otherwise(array())


def _build_rule_index(rules: DataFrame) -> DataFrame:
    """Return `rule_id`, `_width`, the n-gram hash `_run` and a `_probe` for each alternation branch of each rule.

    The probe is the least frequent of the branch's literal prefixes, or empty if it has no literals.
    """
    branches = rules.select(
        "rule_id", posexplode("_branches").alias("branch", "literals")
    )
    max_length = (
        "coalesce(array_max(transform(literals, literal -> octet_length(literal))), 0)"
    )
    hashes = flatten(
        transform(array_append("literals", "").cast("array<binary>"), _ngram_hashes)
    )
    sample = F.slice(sort_array(array_distinct(hashes)), 1, _MAX_CANDIDATE_NGRAMS)
    width = expr(
        f"array_max(filter(array{_NGRAM_WIDTHS}, width -> width <= {max_length}))"
    )
    ngrams = branches.withColumn("_width", width).select(
        "rule_id", "branch", "_width", explode(sample).alias("_run")
    )
    prefixes = f"explode(transform(literals, literal -> left(literal, {max(_NGRAM_WIDTHS)}))) AS _probe"
    probes = _select_least_frequent(
        branches.selectExpr("rule_id", "branch", prefixes), "_probe"
    )
    return (
        _select_least_frequent(materialize(ngrams), "_run")
        .join(probes.hint("merge"), ["rule_id", "branch"], "left")
        .fillna("", ["_probe"])
        .drop("branch")
    )


def _select_least_frequent(df: DataFrame, field: str) -> DataFrame:
    """Group by the other columns and select each group's `field` value with the lowest overall frequency."""
    return (
        df.join(df.groupBy(field).count().hint("merge"), field)
        .groupBy(*df.drop(field).columns)
        .agg(expr(f"min(struct(count, {field})).{field} AS {field}"))
    )
