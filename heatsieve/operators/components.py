"""Distributed connected components for graphs too large for a single machine.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, and a path graph converges
in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsieve.operators.skew import lookup_join
from heatsieve.storage.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node ID in its component.

    Roots and isolated nodes have no row in the result.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    edges = materialize(
        edges.filter(F.col("node") != F.col("root")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to the node's minimum neighbour."""
    child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(child.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("degree") > 1)).isEmpty()
