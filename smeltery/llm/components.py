"""Connected components of a graph with 64-bit integer node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from smeltery.llm.frames import store, with_group_extreme
from smeltery.session import Stage


def connected_components(pairs: DataFrame, checkpoint: Stage = store) -> DataFrame:
    """Map each connected ``node`` to its component's ``root`` (minimum node). Roots have no row.

    ``pairs`` is a two-column edge list. Uses the large-star and small-star algorithm of Kiveris
    et al. (2014), whose iteration count grows logarithmically with component size. Each iteration
    is materialised with ``checkpoint``, and no task has to collect all the neighbours of a node.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges = checkpoint(edges.filter(col("node") != col("root")).distinct(), "links")
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)).distinct(), "links")
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_group_extreme(
            _symmetrize_edges(edges), "centre", "neighbour", F.min, "least"
        )
        .filter(col("neighbour") > col("centre"))
        .select(col("neighbour").alias("node"), least("centre", "least").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return with_group_extreme(edges, "node", "root", F.min, "least").select(
        source_node.alias("node"), col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
        .filter((col("least") < col("centre")) & (col("degree") > 1))
        .isEmpty()
    )


def reduce_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one (node, root) edge per non-root node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
