"""Filter log records by level and route them to sinks based on logger name."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, explode, expr

from loglathe.functions.sql import string_literal
from loglathe.functions.text import ascii_lower

# Ordered from least to most severe.
LEVELS = ("trace", "debug", "info", "deprecation", "warn", "error", "fatal")
ERROR_LEVELS = ("error", "fatal")
PROBLEM_LEVELS = ("warn", *ERROR_LEVELS)
ROOT = "root"


@dataclass(frozen=True)
class LoggerRule:
    """The level and sinks for the logger `prefix` and all of its descendants.

    If the rule is `additive`, records also propagate to the sinks of the nearest ancestor rule.
    """

    prefix: str
    level: str = "info"
    sinks: Sequence[str] = ()
    additive: bool = True

    def __post_init__(self) -> None:
        if self.level not in LEVELS:
            raise ValueError(f"{self.prefix} has the unknown level {self.level!r}")


@dataclass(frozen=True)
class ServiceLogging:
    """The logger rules for one service. `root` applies to loggers that match no other rule."""

    root: LoggerRule = LoggerRule(ROOT)
    rules: Sequence[LoggerRule] = ()

    def most_specific_first(self) -> list[LoggerRule]:
        return sorted(self.rules, key=lambda rule: -len(rule.prefix))

    def sinks_reached(self, rule: LoggerRule) -> list[str]:
        """Return the rule's own and inherited sinks, deduplicated."""
        ancestors = [
            other
            for other in self.most_specific_first()
            if rule.prefix.startswith(f"{other.prefix}.")
        ]
        sinks: list[str] = []
        for current_rule in (rule, *ancestors, self.root):
            sinks += current_rule.sinks
            if not current_rule.additive:
                break
        return list(dict.fromkeys(sinks))


def has_level(*levels: str, field: str = "log_level") -> Column:
    """Check whether the level is one of the lowercase `levels`, ignoring ASCII case."""
    return ascii_lower(field).isin(*levels)


def under_logger(prefix: str) -> Column:
    """Check whether `logger` is `prefix` or a descendant: `a.b` is a descendant of `a`, but `ab` is not."""
    return expr(_logger_prefix_sql(prefix))


def filter_levels(
    records: DataFrame, services: Mapping[str, ServiceLogging]
) -> DataFrame:
    """Keep the records at or above the level of their most specific rule.

    Adds that `rule` and its `threshold`. Records with an unknown level are dropped.
    """
    levels = expr(f"array{LEVELS}")
    return records.withColumns(
        {
            "rule": _matched_rule_value(
                services, lambda _, rule: string_literal(rule.prefix)
            ),
            "threshold": _matched_rule_value(
                services, lambda _, rule: string_literal(rule.level)
            ),
        }
    ).filter(
        array_position(levels, ascii_lower("log_level"))
        >= array_position(levels, col("threshold"))
    )


def fan_out(records: DataFrame, services: Mapping[str, ServiceLogging]) -> DataFrame:
    """Return one row per record and destination `sink`, with the matching `rule`."""

    def build_sinks_sql(service: ServiceLogging, rule: LoggerRule) -> str:
        return f"cast(array({', '.join(map(string_literal, service.sinks_reached(rule)))}) AS array<string>)"

    matched_df = records.withColumn(
        "rule",
        _matched_rule_value(services, lambda _, rule: string_literal(rule.prefix)),
    )
    return matched_df.withColumn(
        "sink", explode(_matched_rule_value(services, build_sinks_sql))
    )


def _logger_prefix_sql(prefix: str) -> str:
    return f"(logger = {string_literal(prefix)} OR startswith(logger, {string_literal(prefix + '.')}))"


def _matched_rule_value(
    services: Mapping[str, ServiceLogging],
    to_sql: Callable[[ServiceLogging, LoggerRule], str],
) -> Column:
    """Return the `to_sql` value for each record's rule. Rules are configuration, so they are inlined in the plan."""
    if not services:
        raise ValueError("no service has logger rules")
    cases = []
    for name, service in services.items():
        is_service = f"service = {string_literal(name)}"
        for rule in service.most_specific_first():
            cases.append(
                f"WHEN {is_service} AND {_logger_prefix_sql(rule.prefix)} THEN {to_sql(service, rule)}"
            )
        cases.append(f"WHEN {is_service} THEN {to_sql(service, service.root)}")
    default_service = ServiceLogging()
    return expr(
        f"CASE {' '.join(cases)} ELSE {to_sql(default_service, default_service.root)} END"
    )
