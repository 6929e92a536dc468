"""Distributed connected components using the alternating large-star/small-star algorithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    least,
    posexplode,
    when,
)

from sparkscore.llm.corpus import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to ``root``, the smallest id in its component.

    Each step is a per-node minimum and a join, so the neighbours of a high-degree node are never collected in one
    place. The number of iterations is logarithmic in the length of the longest path.
    """
    pairs = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    edges = materialize(_small_star(pairs.filter("node <> root")))
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = edges.join(_min_neighbours(edges), "node")
    return joined_df.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    nodes = edges.select(posexplode(array("root", "node")).alias("is_leaf", "id"))
    return (
        nodes.groupBy("id")
        .agg(expr("max(is_leaf) = 1 AND count(*) > 1 AS inner"))
        .filter("`inner`")
        .count()
        == 0
    )
