"""Distributed connected components for graphs of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from loglathe.llm.corpus import Store


def connected_components(edges_df: DataFrame, store: Store) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges_df` has two node columns. In each iteration, every node takes its smallest neighbour as its parent. The
    edge to the parent is redirected to the grandparent (pointer jumping), and every other edge is redirected to the
    parents of its endpoints, so path lengths halve until only stars remain. Neighbours are aggregated rather than
    collected into a list, and both sides of each join are materialized tables, which lets adaptive query execution
    split the skewed partitions of high-degree nodes.
    """
    edges_df = store(
        _orient_edges(
            edges_df, *(col(name) for name in edges_df.columns), moved=lit(True)
        )
    )
    while True:
        non_loop_df = edges_df.filter("node > other")
        parents_df = store(
            non_loop_df.groupBy("node").agg(F.min("other").alias("root"))
        )
        joined_df = non_loop_df.join(parents_df, "node").join(
            parents_df.toDF("other", "other_root"), "other", "left"
        )
        is_parent_edge = col("other") == col("root")
        src = when(is_parent_edge, col("node")).otherwise(col("root"))
        moved = ~is_parent_edge | col("other_root").isNotNull()
        edges_df = store(
            _orient_edges(joined_df, src, coalesce("other_root", "other"), moved)
        )
        if edges_df.filter("moved").isEmpty():
            return parents_df


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    """Orient each edge from its larger endpoint (`node`) to its smaller one (`other`) and deduplicate."""
    edges_df = df.select(greatest(src, dst), least(src, dst), moved).toDF(
        "node", "other", "moved"
    )
    return edges_df.groupBy("node", "other").agg(F.max("moved").alias("moved"))
