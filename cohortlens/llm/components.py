"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohortlens.operators.skew import lookup_join
from cohortlens.sources.storage import checkpoint

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Given ``node``-``root`` edges, return each node with the minimum id in its component as ``root``.

    The minimum node of each component is omitted from the output. Before each iteration, the edges are
    coalesced into partitions of about ``links_in_memory`` edges and contracted locally. This never adds
    edges and saves most iterations, or all of them if the graph fits within that limit. High-degree nodes
    are handled with partial aggregation and salted joins, so no task needs all of a node's edges.
    """
    while True:
        edges = checkpoint(edges.select("node", "root"))
        num_partitions = edges.count() // links_in_memory + 1
        edges = checkpoint(
            _contract_partitions(edges.coalesce(num_partitions), links_in_memory)
        )
        if num_partitions == 1 or _is_star_forest(edges):
            return edges
        edges = _small_star(checkpoint(_large_star(edges))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, true AS below), struct(root AS id, false AS below)))"
    )
    return (
        endpoints.groupBy("id")
        .agg(expr("any(below) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node to the minimum neighbour of its root."""
    min_roots = _compute_min_roots(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_roots, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all of its other roots, to its minimum root."""
    joined_df = lookup_join(edges, _compute_min_roots(edges), "node")
    return joined_df.selectExpr("if(root = least, node, root) AS node", "least AS root")


def _compute_min_roots(edges: DataFrame) -> DataFrame:
    return checkpoint(edges.groupBy("node").agg(F.min("root").alias("least")))


def _contract_partitions(edges: DataFrame, links_in_memory: int) -> DataFrame:
    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [column.to_numpy() for column in batch.columns]]
            )
            while buffer.shape[1] >= links_in_memory:
                yield _compute_local_components(buffer[:, :links_in_memory])
                buffer = buffer[:, links_in_memory:]
        if buffer.size:
            yield _compute_local_components(buffer)

    return edges.mapInArrow(contract_batches, "node long, root long")


def _compute_local_components(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its minimum reachable node, using hooking and pointer jumping."""
    ids, node_indices = np.unique(edges, return_inverse=True)
    node_indices = node_indices.reshape(edges.shape)
    parent = np.arange(len(ids))
    while ((roots := parent[node_indices])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    is_child = ids != ids[parent]
    return pa.record_batch({"node": ids[is_child], "root": ids[parent][is_child]})
