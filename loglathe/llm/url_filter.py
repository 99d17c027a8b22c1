"""URL allowlists and blocklists of any size, applied with a sort-merge range join.

Reversing the labels of `blog.example.org` gives the key `org.example.blog.`, so a rule for `example.org` and its
subdomains is the interval of all keys with the prefix `org.example.`. These intervals are either nested or disjoint.
URLs and rules are sorted together, and a single sweep with a stack of open intervals matches each URL to its rules.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from loglathe.functions.sql import identifier
from loglathe.functions.text import ascii_lower
from loglathe.llm.corpus import bounded_sample, whole_text
from loglathe.llm.words import as_numpy
from loglathe.llm.workers import map_partitions
from loglathe.plans.lineage import materialize

ALLOW, BLOCK = "allow", "block"

_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")
_SAMPLES_PER_RANGE = 32


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, on_no_host: str = BLOCK
) -> DataFrame:
    """Add the `host` and `path` parsed from each row's `url`, the best matching `rule`, and the `verdict`.

    The host runs from the first `://` to `/`, `?` or `#` and is ASCII-lowercased. The path continues up to `?`
    or `#`. `rules` has `host`, `path` and `verdict` (`allow` or `block`). A rule matches its host and all subdomains
    if its path is a prefix of the URL's path. The longest rule wins; ties prefer block rules, then the longer host.

    If no rule matches, `rule` is null and the verdict is `default`. A null URL, or one without `://`, gets an
    empty host and path and the verdict `on_no_host`. A null rule path is treated as empty, and rules with no host or
    an invalid verdict are ignored. Rules are deduplicated, duplicate pages are preserved, and either table may be
    empty. URLs are never truncated, and existing columns with the same names as the output columns are replaced.

    To avoid skew, the URLs of one host, including duplicates, can span multiple partitions, and each rule is
    replicated to the partitions it overlaps. All columns of `pages` are shuffled, so drop large unused ones first.
    """
    if {default, on_no_host} - {ALLOW, BLOCK}:
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}")
    host, path = (
        regexp_extract(whole_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    passthrough_cols = [
        identifier(name)
        for name in pages.columns
        if name.lower() not in _OUTPUT_COLUMNS
    ]
    parsed = pages.select(
        struct(*passthrough_cols).alias("page"), host.alias("host"), path.alias("path")
    )
    salt = xxhash64(monotonically_increasing_id())
    # The salt depends on row position, so materialize it: a retried task could see the rows in a different order.
    urls = materialize(
        parsed.withColumns({"host": ascii_lower(col("host")), "salt": salt})
    )
    urls = urls.withColumn("key", _reversed_host_key(col("host")))
    intervals = (
        rules.select(
            ascii_lower(whole_text("host")).alias("host"),
            whole_text("path").alias("path"),
            "verdict",
        )
        .filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .distinct()
        .withColumn("key", _reversed_host_key(col("host")))
    )

    def match_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        stack = _RuleStack()
        for batch in batches:
            names, verdicts = [], []
            for key, host, path, verdict in zip(
                *map(as_numpy, batch.drop_columns("page").columns)
            ):
                stack.advance_to(key)
                if verdict:
                    stack.add(
                        key,
                        _Rule(
                            len(host) + len(path),
                            verdict == BLOCK,
                            len(host),
                            host + path,
                        ),
                        path,
                    )
                elif rule := stack.best_rule(path):
                    names.append(rule.name)
                    verdicts.append(BLOCK if rule.blocks else ALLOW)
                else:
                    names.append(None)
                    verdicts.append(default if host else on_no_host)
            url_rows = batch.filter(batch["verdict"].is_null())
            yield {name: url_rows[name] for name in ("page", "host", "path")} | {
                "rule": names,
                "verdict": verdicts,
            }

    merged = _range_partition_with_rules(urls, intervals)
    schema = merged.selectExpr(
        "page", "host", "path", "verdict AS rule", "verdict"
    ).schema
    return map_partitions(merged, match_rules, schema).select(
        "page.*", *_OUTPUT_COLUMNS
    )


def _reversed_host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _range_partition_with_rules(urls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Range-partition URLs about evenly, replicating rules to the partitions they overlap. Rules precede their URLs."""
    spark = urls.sparkSession
    num_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Salting gives the URLs of one host distinct keys that still fall within every interval containing the host key.
    salted_key = concat("key", lit("\0"), F.hex(xxhash64("salt")))
    sample = bounded_sample(
        urls.select("salt", salted_key.alias("place")),
        num_ranges * _SAMPLES_PER_RANGE,
        "salt",
    )
    sample_keys = sorted(row.place for row in sample.collect())
    boundaries = (
        [sample_keys[len(sample_keys) * i // num_ranges] for i in range(1, num_ranges)]
        if sample_keys
        else []
    )

    def find_range(key: Column) -> Column:
        """Return the range index: the number of boundaries at or below `key`, found by binary search."""

        def advance(index: Column, step: Column) -> Column:
            boundary = try_element_at(
                lit(boundaries).cast("array<string>"), index + step
            )
            return when(boundary <= key, index + step).otherwise(index)

        return aggregate(
            lit([2**bit for bit in reversed(range(num_ranges.bit_length()))]),
            lit(0),
            advance,
        )

    # "/" is the code point after ".", so this is the interval's exclusive upper bound.
    interval_end = expr("concat(left(key, length(key) - 1), '/')")
    rule_ranges = intervals.withColumns(
        {"first": find_range(col("key")), "last": find_range(interval_end)}
    )
    return (
        urls.withColumn("range", find_range(salted_key))
        .unionByName(
            rule_ranges.withColumn("range", explode(sequence("first", "last"))),
            allowMissingColumns=True,
        )
        .repartitionById(num_ranges, "range")
        .sortWithinPartitions("key", col("verdict").isNull(), "path")
        .select("page", "key", "host", "path", "verdict")
    )


@dataclass(frozen=True, order=True, slots=True)
class _Rule:
    """A URL rule, ordered by precedence: the greatest matching rule applies."""

    length: int
    blocks: bool
    host_length: int
    name: str


@dataclass
class _HostRules:
    """One host's rules, sorted by path. Path prefixes also nest, and `enclosing` holds each one's parent index."""

    key: str
    paths: list[str] = field(default_factory=list)
    rules: list[_Rule] = field(default_factory=list)
    enclosing: list[int] = field(default_factory=list)

    def add(self, rule: _Rule, path: str) -> None:
        if self.paths and self.paths[-1] == path:
            self.rules[-1] = max(self.rules[-1], rule)
        else:
            self.enclosing.append(self.innermost(path))
            self.paths.append(path)
            self.rules.append(rule)

    def innermost(self, path: str) -> int:
        """Return the index of the longest stored prefix of `path`, or -1 if there is none."""
        index = bisect_right(self.paths, path) - 1
        while index >= 0 and not path.startswith(self.paths[index]):
            index = self.enclosing[index]
        return index


class _RuleStack:
    """Stack of the hosts whose intervals contain the current sweep key, outermost first."""

    def __init__(self):
        self._hosts: list[_HostRules] = []

    def advance_to(self, key: str) -> None:
        while self._hosts and not key.startswith(self._hosts[-1].key):
            self._hosts.pop()

    def add(self, key: str, rule: _Rule, path: str) -> None:
        if not self._hosts or self._hosts[-1].key != key:
            self._hosts.append(_HostRules(key))
        self._hosts[-1].add(rule, path)

    def best_rule(self, path: str) -> _Rule | None:
        return max(
            (
                host.rules[index]
                for host in self._hosts
                if (index := host.innermost(path)) >= 0
            ),
            default=None,
        )
