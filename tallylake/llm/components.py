"""Scalable connected components using the alternating large-star/small-star algorithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.runtime import discard, prepare_for_skew_join, materialize


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr("node", "true AS child").union(
        edges.selectExpr("parent", "false")
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(child) AND count(*) > 1").alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children (large-star), then its other parents (small-star), to its minimum parent."""
    min_grandparents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("root")
    )
    large_star_edges = edges.join(
        prepare_for_skew_join(min_grandparents), "parent", "left"
    ).selectExpr("node", "nvl(root, parent) AS parent")
    min_parents = prepare_for_skew_join(
        large_star_edges.groupBy("node").agg(F.min("parent").alias("root"))
    )
    child_node = F.when(F.col("parent") == F.col("root"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        large_star_edges.join(min_parents, "node")
        .select(child_node.alias("node"), F.col("root").alias("parent"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from a two-column edge list and return (node, component) rows.

    Each component is labeled with its minimum node ID, and that node has no row of its own. To handle skew,
    high-degree nodes only pass through partial aggregations and joins that Spark can split. The number of
    iterations grows logarithmically with component size.
    """
    canonical_edges = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    current_edges = materialize(canonical_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges, previous_edges = (
            materialize(_contract_stars(current_edges)),
            current_edges,
        )
        discard(previous_edges)
    return current_edges.withColumnRenamed("parent", "component")
