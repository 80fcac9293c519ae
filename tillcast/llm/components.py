"""Connected components, computed on Spark for an edge table or in memory for the edges within one task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.frames import salted_join
from tillcast.runtime import materialize


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the union-find ``roots`` (each node's smallest reachable node) after adding ``left``-``right`` edges."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``: the minimum neighbour of each edge's ``endpoint_col`` node, or null if none is smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias(endpoint_col)).agg(
        F.min("root").alias("lowest")
    )
    return salted_join(edges, min_neighbours, [endpoint_col])


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    rewired = _with_min_neighbour(edges, "root").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )
    return materialize(rewired.distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    rewired = _with_min_neighbour(edges, "node").select(
        node.alias("node"), F.col("lowest").alias("root")
    )
    return materialize(rewired.distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("is_larger"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_larger") == 1) & (F.col("links") > 1)).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge table to ``root``, the smallest node in its component.

    Roots have no row of their own. Self-loops and edges with a null endpoint are ignored. The large-star and
    small-star steps of Kiveris et al. (2014) never increase the edge count and shorten long paths geometrically.
    Each step is checkpointed, and joins are salted to handle skew at the centre of a giant component.
    """
    endpoint_cols = edges.columns
    oriented = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = materialize(oriented.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges
