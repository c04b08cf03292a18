"""Connected components using the large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond".
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least

from ratemill.operators.joins import lookup_join
from ratemill.scratch import Scratch, materialize


def local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node (0 to `n_nodes` - 1) of a task-local graph with the smallest node in its component."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    neighbours = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.max("other").alias("most"))
    )
    return neighbours.filter("least < node AND least < most").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = _symmetrise_edges(edges)
    min_nodes = adjacency.groupBy("node").agg(
        least("node", F.min("other")).alias("least")
    )
    return lookup_join(adjacency.filter("other > node"), min_nodes, "node").selectExpr(
        "other AS node", "least AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum. Every edge must have `node` > `other`."""
    min_nodes = edges.groupBy("node").agg(F.min("other").alias("least"))
    new_edges = lookup_join(edges, min_nodes, "node").selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    )
    return new_edges.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute (node, component) rows from (node, other) edges.

    `component` is the smallest node in the component; that node gets no row of its own.

    The number of iterations is logarithmic in component size, regardless of diameter. No iteration
    collects a node's adjacency list, and each is checkpointed to shared storage.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = edges.filter("node != other")
        while not _is_star_forest(edges):
            edges = scratch.keep(_small_star(_large_star(edges)))
        components = edges.selectExpr(
            "greatest(node, other) AS node", "least(node, other) AS component"
        )
        return materialize(components.distinct())
