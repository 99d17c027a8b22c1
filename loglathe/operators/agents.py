"""Operating system and device detection from user agent strings, using a table of prioritized rules.

The table has `rule_id`, `attribute` (`os` or `device`), `priority`, `pattern` and `label`. For
each attribute, the matching rule with the lowest `priority` applies, with ties broken by the lowest `rule_id`.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, create_map, expr, lit, try_element_at

from loglathe.functions.regex_literals import is_valid_regex
from loglathe.functions.sql import string_literal
from loglathe.operators.catalogue import RuleCatalogue
from loglathe.operators.patterns import regex_errors
from loglathe.plans.joins import broadcast_if_small
from loglathe.plans.lineage import materialize
from loglathe.plans.parallelism import spread

ATTRIBUTES = ("os", "device")
UNKNOWN = "Other"
MAX_INLINED_RULES = 500


def add_useragent(
    events: DataFrame,
    rules: DataFrame,
    agent_field: str = "agent",
    max_inlined: int = MAX_INLINED_RULES,
) -> DataFrame:
    """Add a `useragent` struct with `os` and `device`, each defaulting to `Other` if no rule matches.

    Patterns are evaluated in a single pass, once per distinct user agent rather than per event. Up to `max_inlined`
    rules are inlined into the query plan; larger tables are joined as a `RuleCatalogue`. Invalid patterns never match.
    """
    agent = col(agent_field)
    agents = spread(
        events.select(agent.alias("_agent")).filter("_agent IS NOT NULL").distinct()
    )
    top_rules = rules.orderBy("priority", "rule_id").take(max_inlined + 1)
    if len(top_rules) <= max_inlined:
        errors = regex_errors(rules.sparkSession, [rule.pattern for rule in top_rules])
        valid_rules = [rule for rule in top_rules if rule.pattern not in errors]
        labelled = agents.withColumns(
            {
                f"_{name}": _first_matching_label(name, valid_rules)
                for name in ATTRIBUTES
            }
        )
    else:
        best_label_sql = "min_by(label, struct(priority, rule_id)) FILTER (WHERE attribute = '{0}') AS _{0}"
        matches = RuleCatalogue(rules).matches(
            materialize(agents), "_agent", ["_agent"]
        )
        labelled = matches.groupBy("_agent").agg(
            *(expr(best_label_sql.format(name)) for name in ATTRIBUTES)
        )
    labels = ", ".join(
        f"coalesce(_{name}, '{UNKNOWN}') AS {name}" for name in ATTRIBUTES
    )
    return (
        events.join(broadcast_if_small(labelled), agent == col("_agent"), "left")
        .withColumn("useragent", expr(f"struct({labels})"))
        .drop(*labelled.columns)
    )


def rule_usage(
    events: DataFrame, rules: DataFrame, agent_field: str = "agent"
) -> DataFrame:
    """Add the number of `events` and distinct `agents` that each rule labels.

    A rule with zero counts never matches or is shadowed by higher-precedence rules, and is a candidate for removal.
    """
    agent_counts = materialize(events.groupBy(col(agent_field).alias("agent")).count())
    usage_counts = (
        add_useragent(
            agent_counts, rules.withColumn("label", rules["rule_id"].cast("string"))
        )
        .selectExpr("count", "explode(array(useragent.*)) AS label")
        .groupBy(expr("try_cast(label AS bigint) AS rule_id"))
        .agg(expr("sum(count) AS events"), expr("count(*) AS agents"))
    )
    return rules.join(usage_counts, "rule_id", "left").fillna(0, ["events", "agents"])


def invalid_rules(rules: DataFrame) -> DataFrame:
    """Return the rules whose pattern is not a valid regex, with the error message in `problem`."""
    invalid_patterns = (
        rules.filter(~is_valid_regex("pattern")).select("pattern").dropna()
    )
    errors = regex_errors(
        rules.sparkSession, [pattern for pattern, in invalid_patterns.collect()]
    )
    error_map = create_map(
        *(lit(text) for error in errors.items() for text in error)
    ).cast("map<string, string>")
    return rules.withColumn("problem", try_element_at(error_map, "pattern")).filter(
        "problem IS NOT NULL"
    )


def _first_matching_label(attribute: str, rules: list[Row]) -> Column:
    when_clauses = "".join(
        f" WHEN _agent RLIKE {string_literal(rule.pattern)} THEN {string_literal(rule.label)}"
        for rule in rules
        if rule.attribute == attribute
    )
    return expr(f"CASE{when_clauses} END" if when_clauses else "string(NULL)")
