"""Connected components of a graph of ids.

Alternating large-star and small-star steps reduce each component to a star rooted at its smallest
id (Kiveris et al., "Connected components in MapReduce and beyond", 2014). Long chains converge in a
logarithmic number of iterations. Each iteration is materialized to shared storage, so losing an
executor requires recomputing at most one iteration.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanfold.operators.joins import skew_aware_join
from loanfold.session import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its smallest reachable ``root``."""
    non_loop_edges = edges.toDF("one", "other").where("one != other")
    edges = non_loop_edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    while True:
        edges = materialize(edges.distinct(), "components")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node of an in-memory graph."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "neighbour").union(edges.select("root", "node"))


def _find_min_neighbours(neighbours: DataFrame) -> DataFrame:
    return neighbours.groupBy("node").agg(
        F.min(F.least("node", "neighbour")).alias("root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    larger_neighbours = edges.selectExpr("root AS node", "node AS neighbour")
    joined = skew_aware_join(
        larger_neighbours, _find_min_neighbours(_symmetrize_edges(edges)), ["node"]
    )
    return joined.selectExpr("neighbour AS node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = edges.toDF("node", "neighbour")
    min_neighbours = _find_min_neighbours(smaller_neighbours)
    joined = skew_aware_join(smaller_neighbours, min_neighbours, ["node"])
    return joined.selectExpr("if(neighbour = root, node, neighbour) AS node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    neighbours = _symmetrize_edges(edges).groupBy("node")
    node_stats = neighbours.agg(
        F.count("*").alias("n"), F.min("neighbour").alias("low")
    )
    return node_stats.where("n > 1 AND low < node").count() == 0
