"""Extract typed fields from unstructured text using an ordered list of Grok-style patterns."""

import re
from collections.abc import Mapping, Sequence

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    md5,
    regexp_replace,
    replace,
    split,
    when,
)

from loglathe.functions.sql import identifier
from loglathe.plans.barrier import compute_once

# Named subpatterns available to every pattern.
BUILT_IN_PARTS = {
    "WORD": r"\w+",
    "LETTERS": r"[A-Za-z]+",
    "DIGITS": r"\d+",
    "INT": r"[+-]?\d+",
    "NUMBER": r"\d+(?:\.\d+)?",
    "IPV4": r"\d{1,3}(?:\.\d{1,3}){3}",
    "TOKEN": r"[^ ]+",
    "SPACE": r"\s*",
    "DATA": r".*?",
    "REST": r"(?s:.*)",
    "IN_BRACKETS": r"[^\]]*",
    "IN_QUOTES": r'[^"\\]*(?:\\(?s:.)[^"\\]*)*+',
}
CAPTURE_TYPES = {
    "string": "string",
    "int": "int",
    "long": "bigint",
    "float": "double",
    "double": "double",
}

_PART = re.compile(r"%\{(\w+)(?::([^:{}]+))?(?::(\w+))?\}")
_SEPARATOR = "\x1f"


class PatternError(ValueError):
    """Raised when a pattern is invalid."""


def regex_errors(spark: SparkSession, expressions: Sequence[str]) -> dict[str, str]:
    """Map each expression that Spark's regex engine fails to compile to its error message."""
    compile_regex = getattr(spark._jvm, "java.util.regex.Pattern").compile
    errors = {}
    for expression in expressions:
        try:
            compile_regex(expression)
        except IllegalArgumentException as error:
            errors[expression] = str(error).splitlines()[0]
    return errors


class PatternSet:
    """Regular expressions tried in order; the first to match anywhere in the text supplies the fields.

    `%{PART}` references a named subpattern, `%{PART:field}` captures it and `%{PART:field:int}` also
    casts it, returning null on failure. `parts` adds named subpatterns, which may reference each other.
    Empty captures become null, except for the fields in `keep_empty`. If `only` is given, other fields
    are not captured, which is faster.
    """

    def __init__(
        self,
        patterns: Sequence[str],
        parts: Mapping[str, str] | None = None,
        keep_empty: Sequence[str] = (),
        only: Sequence[str] | None = None,
    ):
        if isinstance(patterns, str) or not patterns:
            raise PatternError("give a list of at least one pattern")
        self._parts = {**BUILT_IN_PARTS, **(parts or {})}
        self._keep_empty = set(keep_empty)
        self._only = only
        self.field_types: dict[str, str] = {}
        self._captures: list[list[str]] = [[] for _ in patterns]
        self.expressions = [
            self._expand(*pair) for pair in zip(patterns, self._captures)
        ]

    def _expand(
        self, pattern: str, captures: list[str], ancestors: tuple[str, ...] = ()
    ) -> str:
        def expand_part(match: re.Match) -> str:
            part, field, data_type = match.groups("")
            if part not in self._parts:
                raise PatternError(f"unknown part {part}")
            if part in ancestors:
                raise PatternError(f"the part {part} is defined by itself")
            group_prefix = "?:"
            if field and (self._only is None or field in self._only):
                self._declare(field, data_type or "string")
                group_prefix = f"?<capture{len(captures)}>"
                captures.append(field)
            return f"({group_prefix}{self._expand(self._parts[part], captures, (*ancestors, part))})"

        return _PART.sub(expand_part, pattern)

    def _declare(self, field: str, data_type: str) -> None:
        if data_type not in CAPTURE_TYPES:
            raise PatternError(f"unknown type {data_type} for {field}")
        if (
            self.field_types.setdefault(field, CAPTURE_TYPES[data_type])
            != CAPTURE_TYPES[data_type]
        ):
            raise PatternError(f"{field} is captured with two types")

    def check(self, spark: SparkSession) -> None:
        """Raise `PatternError` for an invalid expression, without reading any data."""
        for expression, reason in regex_errors(spark, self.expressions).items():
            raise PatternError(
                f"pattern {self.expressions.index(expression) + 1} is invalid: {reason}"
            )

    def match(self, text: Column) -> Column:
        """Return the match result as an array to be read by `pattern_number` and `fields`.

        `regexp_extract` would rerun the regex for every capture group. Instead, a single replacement
        emits the pattern number and all captures as a delimited string, which is then split.
        If the text contains the default separator, its own hash is used instead, as it cannot contain that.
        """
        has_separator = text.contains(_SEPARATOR)
        hash_separator = concat(lit("<"), md5(text), lit(">"))
        delimited = None
        for number, expression in reversed(list(enumerate(self.expressions, start=1))):
            template = _SEPARATOR.join(
                ["", str(number), *_replacement_groups(expression)]
            )
            replacement = when(
                has_separator, replace(lit(template), lit(_SEPARATOR), hash_separator)
            ).otherwise(template)
            replaced = regexp_replace(text, f"(?:{expression})(?s:.*)", replacement)
            delimited = (
                replaced
                if delimited is None
                else when(text.rlike(expression), replaced).otherwise(delimited)
            )
        return split(
            delimited, when(has_separator, hash_separator).otherwise(_SEPARATOR)
        )

    @staticmethod
    def pattern_number(match_column: str) -> Column:
        """Return the 1-based number of the matching pattern from `match_column`, or null if none matched."""
        return expr(f"int(get({identifier(match_column)}, 1))")

    def fields(self, match_column: str) -> dict[str, Column]:
        """Return the typed value of every field, read from `match_column`."""
        array = identifier(match_column)
        values = {}
        for field, data_type in self.field_types.items():
            fallback = "''" if field in self._keep_empty else "NULL"
            cases = []
            for number, captures in enumerate(self._captures, start=1):
                groups = [
                    f"get({array}, {index + 2})"
                    for index, name in enumerate(captures)
                    if name == field
                ]
                if groups:
                    non_empty_cases = " ".join(
                        f"WHEN {group} != '' THEN {group}" for group in groups
                    )
                    cases.append(
                        f"WHEN '{number}' THEN CASE {non_empty_cases} ELSE {fallback} END"
                    )
            values[field] = expr(
                f"try_cast(CASE get({array}, 1) {' '.join(cases)} END AS {data_type})"
            )
        return values


def _replacement_groups(expression: str) -> list[str]:
    """Return a backreference per capture: numbered (faster) if the regex has no other groups, otherwise named."""
    names = re.findall(r"\(\?<(capture\d+)>", expression)
    has_other_groups = re.search(
        r"\((?!\?)|\(\?<(?![=!]|capture)|\\Q", re.sub(r"\\[^Q]", "_", expression)
    )
    return [
        f"${{{name}}}" if has_other_groups else f"${number}"
        for number, name in enumerate(names, start=1)
    ]


def extract(df: DataFrame, text: Column, patterns: PatternSet) -> DataFrame:
    """Add `pattern_no` and one column per captured field; all are null where nothing matches."""
    patterns.check(df.sparkSession)
    return (
        compute_once(df, "_matched", patterns.match(text))
        .withColumns(
            {
                "pattern_no": patterns.pattern_number("_matched"),
                **patterns.fields("_matched"),
            }
        )
        .drop("_matched")
    )
