"""Cluster near-duplicates with connected components, without enumerating all pairs in a cluster."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least

from reelkin.llm.files import Batches
from reelkin.scaling.sizing import broadcast_if_small, estimate_task_count
from reelkin.sources.scratch import write_scratch_table

EDGES_SCHEMA = "node bigint, parent bigint"

_EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Vectorized union-find over the integers 0 to n - 1.

    Attributes:
        roots: The root of each element, which is the smallest element in its set.
    """

    def __init__(self, n: int) -> None:
        self.roots = np.arange(n)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(compressed := self.roots[self.roots], self.roots):
                self.roots = compressed

    def links(self, node_ids: np.ndarray) -> pa.RecordBatch:
        """Return an edge from each non-root element to its root, mapping indices to ``node_ids``."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(node_ids)))
        return pa.record_batch(
            {"node": node_ids[non_roots], "parent": node_ids[self.roots[non_roots]]}
        )


def _contract_edges(batches: Batches) -> Batches:
    """Contract each component within a partition into a star rooted at its smallest node."""
    edge_arrays = [
        np.column_stack([batch["node"], batch["parent"]]) for batch in batches
    ]
    if edge_arrays:
        node_ids, indices = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        union_find = UnionFind(len(node_ids))
        union_find.link(indices[0::2], indices[1::2])
        yield union_find.links(node_ids)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list to its ``root``, the smallest node in its component.

    Each iteration contracts the edges within partitions, where all smaller neighbours of a node are
    co-located, then repoints each edge to its parent's smallest parent. Edges are partitioned by
    their larger endpoint to avoid skew on the root of a very large component.
    """
    endpoints = ["node", "parent"]
    edges = write_scratch_table(
        edges.select(greatest(*endpoints), least(*endpoints)).toDF(*endpoints)
    )
    n_tasks = estimate_task_count(edges.sparkSession, edges.count(), _EDGES_PER_TASK)
    while True:
        partitioned = edges.repartitionById(n_tasks, F.hash("node"))
        edges = write_scratch_table(
            partitioned.mapInArrow(_contract_edges, EDGES_SCHEMA)
        )
        parent_nodes = edges.select(col("parent").alias("node"))
        nodes = write_scratch_table(
            edges.unionByName(parent_nodes, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.min("parent").alias("lowest"),
                F.max("parent").alias("highest"),
                bool_or(col("parent").isNull()).alias("is_parent"),
            )
            .coalesce(n_tasks)
        )
        children = nodes.filter(col("lowest").isNotNull())
        if children.filter(
            col("is_parent") | (col("lowest") != col("highest"))
        ).isEmpty():
            return nodes.select("node", coalesce("lowest", "node").alias("root"))
        grandparents = children.filter("is_parent").select(
            col("node").alias("parent"), "lowest"
        )
        edges = edges.join(broadcast_if_small(grandparents), "parent", "left").select(
            "node", coalesce("lowest", "parent").alias("parent")
        )


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Materialize ``node, root, component_id`` for components that cover more than one row.

    Args:
        nodes: A materialized table with one row per distinct value: ``node``, the value's row count
            ``n_rows``, and the smallest id among those rows, ``first_id``.
        edges: Node pairs matching :data:`EDGES_SCHEMA`.
    """
    members = write_scratch_table(
        nodes.join(broadcast_if_small(connected_components(edges)), "node", "left")
        .filter(col("root").isNotNull() | (col("n_rows") > 1))
        .select("node", coalesce("root", "node").alias("root"), "first_id")
    )
    labels = write_scratch_table(
        members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return write_scratch_table(
        members.join(broadcast_if_small(labels), "root").select(
            "node", "root", "component_id"
        )
    )
