"""Failure reasons for lines that cannot be parsed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

PARSE_FAILURE = "parse_failure"
DATE_FAILURE = "date_failure"
JSON_FAILURE = "Error while parsing JSON"


def line_failure(malformed_condition: str = "pattern_no IS NULL") -> Column:
    """Return `PARSE_FAILURE` if the SQL condition is true, `DATE_FAILURE` if `ts` is null, otherwise null."""
    return expr(
        f"CASE WHEN {malformed_condition} THEN '{PARSE_FAILURE}' WHEN ts IS NULL THEN '{DATE_FAILURE}' END"
    )


def keep_original_on_failure(parsed_df: DataFrame) -> DataFrame:
    """Set `original` to null on successfully parsed rows, where it is redundant."""
    return parsed_df.withColumn("original", expr("if(failure IS NULL, NULL, original)"))
