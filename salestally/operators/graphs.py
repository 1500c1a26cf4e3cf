"""Distributed connected components for graphs of any size, such as chains of remade orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, when

from salestally.operators.joins import salted_join
from salestally.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Each input edge is a row (``node``, ``root``) where ``root`` is the smaller endpoint. The large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    alternate until convergence. The edge count never increases, and a chain converges in a number
    of iterations logarithmic in its length.
    """
    edges = checkpoint(edges.distinct())
    while True:
        # The small-star step is a no-op unless a node has multiple smaller neighbours.
        needs_small_star = (
            not edges.groupBy("node").count().filter(col("count") > 1).isEmpty()
        )
        if needs_small_star:
            edges = checkpoint(_small_star(edges))
        updated_edges = checkpoint(_large_star(edges))
        edges = updated_edges.drop("moved")
        if not needs_small_star and updated_edges.filter("moved").isEmpty():
            return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint, flagging changed edges as ``moved``."""
    return (
        salted_join(
            edges,
            _min_neighbours(edges).withColumnRenamed("node", "root"),
            ["root"],
            "left",
        )
        .groupBy("node", coalesce("lowest", "root").alias("root"))
        .agg(bool_or(isnotnull("lowest")).alias("moved"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to the node's minimum neighbour."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = salted_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(node.alias("node"), col("lowest").alias("root")).distinct()
