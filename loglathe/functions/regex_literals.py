"""Extract the literal substrings that a regular expression requires in order to match."""

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, lit, try_reflect

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tokenizes the subset of Java regex syntax that can be parsed unambiguously.
_REGEX_TOKEN_PATTERN = r"""(?sx)
    (?P<literal> [^\\.^$|?*+()\[{]+ | \\[^A-Za-z0-9] )
  | (?P<repeat> [?*+] | \{\d+(?:,\d*)?\} )
  | (?P<other> [.^$] | \\[dDwWsShHvVbBAzZRtnrf] | \\[pP]\{\w+\} | \[\^?+(?:[^\\\[\]]|\\[^Qc])+\] | \(\?[ims-]+\) )
  | (?P<open> \((?!\?) | \(\?(?:[:=!>]|<[=!]|<\w+>|[ims-]+:) )
  | (?P<close> \) )
  | (?P<bar> \| )
  | (?P<unknown> . )
"""


def literals_by_branch(pattern: str) -> list[list[str]]:
    """Return the literals required by each top-level alternative of a pattern, with A-Z lowercased.

    Groups, character classes and quantified characters are skipped. Patterns with unsupported syntax, such as
    quoting or Unicode case folding, yield no literals. This slows matching but never causes false negatives.
    """
    branches, depth = [[""]], 0
    for token in re.finditer(_REGEX_TOKEN_PATTERN, pattern):
        token_type, literals = token.lastgroup, branches[-1]
        if token_type == "unknown":
            return [[]]
        depth += (token_type == "open") - (token_type == "close")
        if token_type == "literal" and not depth:
            literals[-1] += token[0].removeprefix("\\")
        elif token_type == "bar" and not depth:
            branches.append([""])
        else:
            literals[-1:] = [
                literals[-1][:-1] if token_type == "repeat" else literals[-1],
                "",
            ]
    return [
        list(dict.fromkeys(s.encode().lower().decode() for s in literals if s))
        for literals in branches
    ]


def required_literals(pattern: Column | str) -> Column:
    """Apply `literals_by_branch` to a column of patterns, which must not contain nulls."""

    def extract_literals(patterns: pa.Array) -> pa.Array:
        return pa.array(
            map(literals_by_branch, patterns.to_pylist()),
            pa.list_(pa.list_(pa.string())),
        )

    return arrow_udf(extract_literals, "array<array<string>>")(pattern)


def is_valid_regex(pattern: Column | str) -> Column:
    """Check whether a pattern compiles in Spark's Java regex engine. Null patterns are invalid."""
    pattern = col(pattern) if isinstance(pattern, str) else pattern
    return try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), pattern
    ).isNotNull()
