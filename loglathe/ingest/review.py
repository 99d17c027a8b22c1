"""Classification of log messages as known or needing manual review."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from loglathe.operators.catalogue import RuleCatalogue
from loglathe.operators.combine import union_all
from loglathe.operators.routing import Routes
from loglathe.sinks.warehouse import Warehouse

_ROUTES = Routes("known", {"unexplained": "matches = 0"})

_log = logging.getLogger(__name__)


class MessageReview:
    """Uses a `RuleCatalogue` to route lines to the `known` and `unexplained` tables in the `path` directory.

    Only unmatched lines keep their message text. Rules with an invalid pattern are written to `invalid_rules`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tables = Warehouse(spark, path)
        self.known, self.unexplained, self.invalid_rules = (
            self._tables.table(name, partition_by=())
            for name in ("known", "unexplained", "invalid_rules")
        )

    def scan(
        self,
        lines: DataFrame,
        rules: DataFrame,
        load_id: str,
        keys: Sequence[str] = ("file_id", "line_no"),
    ) -> None:
        """Write each line, identified by `keys`, with its rule match count (`matches`) and lowest matched `rule_id`."""
        catalogue = RuleCatalogue(rules.select("rule_id", "pattern"))
        self.invalid_rules.append(catalogue.invalid_rules, load_id)
        if invalid_count := catalogue.invalid_rules.count():
            _log.warning(
                "%d invalid patterns match nothing; they are in %s",
                invalid_count,
                self.invalid_rules.folder.path,
            )
        matches_by_line = catalogue.matches(lines, "message", keys).groupBy(*keys)
        match_counts = matches_by_line.agg(
            count("*").alias("matches"), F.min("rule_id").alias("rule_id")
        )
        classified = lines.join(match_counts, list(keys), "left").withColumns(
            {
                "matches": expr("coalesce(matches, 0)"),
                "message": expr("if(matches IS NULL, message, NULL)"),
            }
        )
        self._tables.append_routed(
            _ROUTES.assign(classified), _ROUTES.names, load_id, partition_by=()
        )

    def verdicts(self) -> DataFrame:
        """Return all scanned lines with their match results."""
        return union_all([self.known.read(), self.unexplained.read()])
