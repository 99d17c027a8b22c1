"""PageRank over the links that visitors follow within a site."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substr

from loglathe.functions.text import url_path
from loglathe.plans.joins import broadcast_if_small
from loglathe.plans.lineage import materialize
from loglathe.session import configured

LINKS_PER_TASK = 100_000

_STEPS_PER_CHECK = 6


def followed_links(hits: DataFrame, site_prefix: str) -> DataFrame:
    """Build edges from `source` to `target` pages, where `weight` is the number of times the link was followed.

    `site_prefix` is the URL prefix of internal referrers, up to and including the first slash of the path.
    """
    referrer = hits["referrer"]
    return (
        hits.filter(referrer.startswith(site_prefix) & hits["request"].isNotNull())
        .groupBy(
            url_path(substr(referrer, lit(len(site_prefix)))).alias("source"),
            url_path("request").alias("target"),
        )
        .agg(expr("count(*) AS weight"))
    )


def page_rank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Compute each page's `links_in`, `links_out` and PageRank `score`, with relative error at most `tolerance`.

    The scores are the normalised solution of `rank = 1 + damping * inflow`. Dangling pages (those with
    no outgoing links) propagate no rank, so they are excluded until the final step.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    out_weights = links.groupBy("source").agg(expr("sum(weight) AS total"))
    transitions = materialize(
        links.join(out_weights, "source").withColumn(
            "share", expr(f"{damping}D * weight / total")
        )
    )
    ranks = _source_ranks(
        materialize(_inner_edges(transitions)), tolerance, links_per_task
    )
    contributions = transitions.join(ranks, "source").selectExpr("""inline(array(
            struct(target AS page, weight AS links_in, 0L AS links_out, share * rank AS inflow),
            struct(source AS page, 0L AS links_in, weight AS links_out, 0D AS inflow)
        ))""")
    pages = materialize(
        contributions.groupBy("page").agg(
            expr("sum(links_in) AS links_in"),
            expr("sum(links_out) AS links_out"),
            expr("1 + sum(inflow) AS score"),
        )
    )
    return pages.withColumn("score", col("score") / pages.agg(F.sum("score")).scalar())


def _inner_edges(transitions: DataFrame) -> DataFrame:
    """Return the edges between pages that have outgoing links.

    Adds a zero-weight self-loop to each page so that every iteration retains the page and its previous rank.
    """
    sources = transitions.select("source").distinct()
    inner_edges = transitions.join(
        sources.toDF("target"), "target", "left_semi"
    ).select("source", "target", "share")
    return inner_edges.unionByName(
        sources.selectExpr("source", "source AS target", "0D AS share")
    )


def _source_ranks(edges: DataFrame, tolerance: float, links_per_task: int) -> DataFrame:
    """Compute source page ranks iteratively, partitioning the edges once and salting hub pages to reduce skew."""
    out_degrees = edges.groupBy("source").count()
    num_edges, max_degree = out_degrees.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    join_keys, hubs = ["source"], None
    if max_degree > links_per_task:
        salt_counts = out_degrees.selectExpr(
            "source", f"ceil(count / {links_per_task:d}) AS parts"
        )
        join_keys, hubs = ["source", "part"], broadcast_if_small(
            salt_counts.filter("parts > 1")
        )
        salt = expr("pmod(xxhash64(target), coalesce(parts, 1))")
        edges = (
            edges.join(hubs, "source", "left").withColumn("part", salt).drop("parts")
        )
    aggs = (
        expr("1 + sum(share * rank) AS rank"),
        expr("max(if(source = target, rank, NULL)) AS before"),
    )

    def update_ranks(ranks: DataFrame) -> DataFrame:
        if hubs is not None:
            explode_salts = "explode(sequence(0L, coalesce(parts, 1) - 1)) AS part"
            ranks = ranks.join(hubs, "source", "left").selectExpr(
                "source", "rank", explode_salts
            )
        return (
            edges.hint("merge")
            .join(ranks, join_keys)
            .groupBy("target")
            .agg(*aggs)
            .withColumnRenamed("target", "source")
        )

    # Disable AQE so the materialized edges keep their partitioning and each iteration shuffles only ranks.
    num_partitions = num_edges // links_per_task + 2
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    with configured(edges.sparkSession, static_plan_conf):
        edges = materialize(
            edges.repartition(*join_keys).sortWithinPartitions(*join_keys)
        )
        return _iterate_to_convergence(
            edges.filter("share = 0").selectExpr("source", "1D AS rank"),
            update_ranks,
            tolerance,
        )


def _iterate_to_convergence(
    ranks: DataFrame, update_ranks: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Apply `update_ranks` until no rank changes by more than a threshold derived from `tolerance`.

    Every page receives 1 from teleportation, so the threshold also bounds each rank's relative error,
    and normalising can at most double that error. Between convergence checks, ranks are rescaled so
    that total outflow equals total inflow, which removes the slowest-decaying error component.
    """
    threshold = tolerance / (2 + tolerance)
    while True:
        for _ in range(_STEPS_PER_CHECK):
            ranks = update_ranks(ranks)
        ranks = materialize(ranks)
        max_delta, mean_delta = ranks.selectExpr(
            "max(abs(rank - before))", "avg(rank - before)"
        ).first()
        if max_delta is None or max_delta <= threshold:
            return ranks.select("source", "rank")
        ranks = ranks.select("source", (ranks["rank"] / (1 - mean_delta)).alias("rank"))
