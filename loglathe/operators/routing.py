"""Conditional routing of each event to a single destination."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when


@dataclass(frozen=True, eq=False)
class Routes:
    """Route each event by the first matching condition, falling back to `default`.

    `conditions` maps each destination to a Column or SQL expression. Null is treated as false.
    """

    default: str
    conditions: Mapping[str, Column | str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return list(dict.fromkeys([*self.conditions, self.default]))

    def assign(self, events: DataFrame) -> DataFrame:
        """Add a `route` column with each event's destination."""
        route = lit(self.default)
        for name, condition in reversed(list(self.conditions.items())):
            route = when(
                expr(condition) if isinstance(condition, str) else condition, name
            ).otherwise(route)
        return events.withColumn("route", route)
