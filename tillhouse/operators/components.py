"""Connected components of a graph with integer node ids.

Implements the alternating star contraction of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), with the small-star step extended to all edges available to a task. The number
of iterations is logarithmic in the length of the longest path.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.operators.joins import join_lookup
from tillhouse.workers import Batches, map_batches

# Number of edges a task contracts at a time, to bound its memory use.
_EDGE_BATCH_SIZE = 4_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for each non-root node, where `root` is its component's smallest id.

    `edges` must have two bigint columns. Edge direction is ignored.
    """
    current_edges = edges.toDF("node", "root")
    while True:
        current_edges = scratch.materialize(
            _contract_within_partitions(current_edges).distinct()
        )
        if _is_star_forest(current_edges):
            return current_edges
        # Each node now has at most one edge per task, so partitioning by node is never skewed.
        current_edges = _compress_paths(current_edges).repartition("node")


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of in-memory edges and each node's smallest reachable id."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    left, right = np.split(endpoint_indices, 2)
    parents = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        left, right = parents[left], parents[right]
    return nodes, nodes[parents]


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce in-memory edges to a minimal set of `(node, root)` edges with the same components."""
    nodes, roots = find_component_roots(left, right)
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node has exactly one root and no root points to another node."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, roots)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Point each node to the smallest root of its current root, if there is one."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "next_root")
    joined = join_lookup(edges, min_roots, ["root"], "left")
    return joined.select("node", F.coalesce("next_root", "root").alias("root"))


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with one edge per node to its smallest locally reachable id."""

    def contract_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        return build_star_edges(table["node"].to_numpy(), table["root"].to_numpy())

    def contract_partition(batches: Batches) -> Batches:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += len(batch)
            if edge_count >= _EDGE_BATCH_SIZE:
                yield contract_batches(buffer)
                buffer, edge_count = [], 0
        if buffer:
            yield contract_batches(buffer)

    return map_batches(edges, contract_partition, "node bigint, root bigint")
