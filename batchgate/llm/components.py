"""Connected components of a graph stored as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from batchgate.llm.frames import CheckpointFn
from batchgate.llm.joins import prepare_for_skew_join


def connected_components(edge_list: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edge_list`` has two columns of node ids. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until the graph is a star forest, which takes few iterations even for long chains. Each step is an
    aggregation and a join, so no task has to collect the neighbours of a high-degree node.
    """
    edges = checkpoint(_orient_edges(edge_list))
    while not _is_star_forest(edges):
        min_roots = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("lowest")
        )
        large_star = edges.join(
            prepare_for_skew_join(min_roots), "root", "left"
        ).selectExpr("node", "coalesce(lowest, root) AS root")
        min_roots = large_star.groupBy("node").agg(F.min("root").alias("lowest"))
        small_star = large_star.join(
            prepare_for_skew_join(min_roots), "node"
        ).selectExpr("if(root = lowest, node, root) AS node", "lowest")
        edges = checkpoint(_orient_edges(small_star))
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    directed_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    return directed_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("points").alias("points")
    )
    return degrees.filter("points AND degree > 1").count() == 0
