"""Helpers for event tags, an array of labels used in downstream conditions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    concat,
    expr,
    lit,
    sort_array,
)


def with_tags(tags: Column | str, *new_tags: Column) -> Column:
    """Merge existing and new tags into a sorted, deduplicated array, ignoring nulls."""
    existing_tags = coalesce(tags, expr("cast(array() AS array<string>)"))
    return sort_array(
        array_except(
            concat(existing_tags, array(*new_tags)), expr("array(string(NULL))")
        )
    )


def has_tag(tag: str, tags: Column | str = "tags") -> Column:
    """Check whether the event has the given tag. The result is never null."""
    return coalesce(array_contains(tags, tag), lit(False))
