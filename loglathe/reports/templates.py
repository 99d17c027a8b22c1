"""Mine recurring log message templates as a basis for new extraction patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    format_string,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from loglathe.plans.joins import broadcast_if_small
from loglathe.plans.lineage import materialize

SLOT = "<*>"

_SLOT_REGEX = r"<\*>"
# Matches a token containing a digit, plus any delimited segments that follow: numbers, addresses, times and IDs.
_VALUE = r"(?<![\p{L}\p{N}_])[\p{L}_]*+\d[\p{L}\p{N}_]*+(?:[.:/-][\p{L}\p{N}_]++)*+"


def mine_templates(
    events: DataFrame, min_support: int = 3, min_support_ratio: float = 0.2
) -> DataFrame:
    """Group non-null `message` values by `template`, where `<*>` marks the variable slots.

    Tokens containing digits are always slots. Other tokens are classified by support: the number of lines
    with the same token count that have the token at the same position. A template's constant tokens have
    similar support, while its variables have far less. A token is therefore a slot if its support is below
    `min_support`, or below `min_support_ratio` times the median for its line. Templates that match fewer
    than `min_support` lines are merged into the catch-all template `<*>`.

    Also returns `slots`, `lines`, an `example` and a `pattern` for `PatternSet` that captures the
    slots. Lines are never compared pairwise, and identical masked messages are aggregated first.
    """
    masked = trim(regexp_replace(regexp_replace("message", _VALUE, SLOT), r"\s+", " "))
    masked_counts = materialize(
        events.filter("message IS NOT NULL")
        .groupBy(masked.alias("shape"))
        .agg(expr("count(*) AS lines"), expr("min(message) AS example"))
        .selectExpr(
            "monotonically_increasing_id() AS shape_id",
            "split(shape, ' ') AS words",
            "lines",
            "example",
        )
    )
    token_keys = ["length", "position", "word"]
    tokens = masked_counts.selectExpr(
        "shape_id", "lines", "size(words) AS length", "words"
    ).selectExpr("shape_id", "lines", "length", "posexplode(words) AS (position, word)")
    token_support = (
        tokens.filter(f"word != '{SLOT}'")
        .groupBy(*token_keys)
        .agg(expr("sum(lines) AS support"))
        .filter(f"support >= {min_support:d}")
    )
    templates = (
        tokens.join(broadcast_if_small(token_support), token_keys, "left")
        .groupBy("shape_id")
        .agg(
            expr("sort_array(collect_list(struct(position, word, support))) AS words"),
            expr(
                "get(sort_array(collect_list(support)), int(count(support) DIV 2)) AS median"
            ),
        )
        .selectExpr(
            "shape_id",
            f"array_join(transform(words, w -> if(w.support >= {min_support_ratio}D * median, w.word, '{SLOT}')), ' ') AS text",
        )
    )
    collapsed_template = regexp_replace(
        "text", f"{_SLOT_REGEX}(?: {_SLOT_REGEX})++", SLOT
    )
    agg_exprs = (expr("sum(lines) AS lines"), expr("min(example) AS example"))
    return (
        masked_counts.join(templates, "shape_id")
        .groupBy(collapsed_template.alias("template"))
        .agg(*agg_exprs)
        .groupBy(expr(f"if(lines >= {min_support:d}, template, '{SLOT}') AS template"))
        .agg(*agg_exprs)
        .select(
            "template",
            regexp_count("template", lit(_SLOT_REGEX)).alias("slots"),
            "lines",
            "example",
            _template_to_pattern("template").alias("pattern"),
        )
    )


def _template_to_pattern(template_col: str) -> Column:
    """Build a pattern that matches the template's messages and captures `slot1`, `slot2` and so on."""

    def segment_to_pattern(segment: Column, index: Column) -> Column:
        escaped = replace(
            regexp_replace(segment, r"[\\^$.|?*+()\[\]{}]", r"\\$0"),
            lit(" "),
            lit(r"\s+"),
        )
        return when(
            index > 0, format_string("%%{DATA:slot%d}%s", index, escaped)
        ).otherwise(escaped)

    body = array_join(
        transform(split(template_col, _SLOT_REGEX), segment_to_pattern), ""
    )
    return concat(lit(r"(?s)\A\s*"), body, lit(r"\s*\z"))
