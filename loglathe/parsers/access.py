"""Parser for web access logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loglathe.functions.time import http_time
from loglathe.operators.patterns import PatternSet, extract
from loglathe.parsers.failures import line_failure
from loglathe.plans.barrier import compute_once

# Full-line log formats: COMBINED adds referrer and user agent to COMMON; EXTENDED adds trailing text.
COMMON = (
    r"%{TOKEN:clientip} %{TOKEN:ident} %{TOKEN:auth} \[%{IN_BRACKETS:time}\] "
    r'"%{QUOTED_TOKEN:verb} %{QUOTED_TOKEN:request} HTTP/%{VERSION:httpversion}" '
    r"%{STATUS:response:int} (?:%{SIZE:bytes:long}|-)"
)
COMBINED = COMMON + r' "%{IN_QUOTES:referrer}" "%{IN_QUOTES:agent}"'
EXTENDED = COMBINED + " %{REST}"

_PARTS = {
    "QUOTED_TOKEN": r'(?:[^ "\\]+|\\[^ ])++',
    "VERSION": r"[0-9.]+",
    "STATUS": r"\d{3}",
    "SIZE": r"\d{1,18}",
}
_DASH_AS_NULL_FIELDS = ("ident", "auth", "referrer", "agent")


def parse_access(
    lines: DataFrame,
    log_formats: Sequence[str] = (COMBINED,),
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Parse each line's `message` into typed fields, without decoding or unescaping values.

    Adds `ts` and `failure`, plus `clientip`, `ident`, `auth`, `verb`, `request`, `httpversion`,
    `response`, `bytes`, `referrer` and `agent`, or the subset given in `fields`. The raw line is
    kept as `original`.
    """
    patterns = PatternSet(
        [rf"\A{log_format}\r?\z" for log_format in log_formats],
        _PARTS,
        keep_empty=("referrer", "agent"),
        only=None if fields is None else ("time", *fields),
    )
    extracted_df = extract(lines, lines["message"], patterns)
    optional_cols = {
        name: expr(
            f"nullif({name}, '-')" if name in patterns.field_types else "string(NULL)"
        )
        for name in _DASH_AS_NULL_FIELDS
        if fields is None or name in fields
    }
    return (
        compute_once(extracted_df, "ts", http_time().parse(extracted_df["time"]))
        .withColumns({**optional_cols, "failure": line_failure()})
        .withColumnRenamed("message", "original")
        .drop("pattern_no", "time")
    )
