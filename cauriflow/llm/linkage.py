"""Cluster similarity join links into near-duplicate classes without materializing pairs.

A node is one distinct text or vector, with its `key`, its row count `copies` and its smallest id,
`first_id`. After comparing a set of nodes, each task emits one row per linked node with the number
of rows it links to and the `root` of its connected component within that set.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    size,
    sort_array,
    struct,
)

from cauriflow.graph.components import find_connected_components
from cauriflow.operators.joins import Measured, lookup_join
from cauriflow.sources.scratch import Scratch

LINK_SCHEMA = "key binary, first_id long, n_links long, root binary"
BRIDGES_PER_TASK = 200_000


class LinkCollector:
    """Accumulates link counts and component roots for the groups in one batch of nodes."""

    def __init__(self, nodes: pa.RecordBatch):
        self._nodes = nodes
        self._copies = nodes["copies"].to_numpy()
        self._key_ranks = pc.rank(nodes["key"]).to_numpy()
        self._n_links = np.zeros(len(nodes), np.int64)
        self._roots = np.full(len(nodes), -1)

    def add(self, offset: int, adjacency: np.ndarray) -> None:
        """Add links from the triangular adjacency matrix of the group starting at row `offset`."""
        adjacency = adjacency | adjacency.T
        group = slice(offset, offset + len(adjacency))
        self._n_links[group] = np.einsum("ij,j->i", adjacency, self._copies[group])
        roots = self._roots[group]
        linked_indices = np.flatnonzero(self._n_links[group])
        # Use the smallest key as the root so that most tasks choose the same one.
        for root in linked_indices[
            np.argsort(self._key_ranks[group][linked_indices])
        ].tolist():
            frontier = [root] if roots[root] < 0 else []
            while len(frontier):
                roots[frontier] = offset + root
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))

    def rows(self) -> pa.RecordBatch:
        """Return one `LINK_SCHEMA` row per linked node."""
        linked_indices = np.flatnonzero(self._n_links)
        return pa.record_batch(
            {
                "key": self._nodes["key"].take(linked_indices),
                "first_id": self._nodes["first_id"].take(linked_indices),
                "n_links": self._n_links[linked_indices],
                "root": self._nodes["key"].take(self._roots[linked_indices]),
            }
        )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[bytes, bytes] = {}

    def find(node: bytes) -> bytes:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node], node = parents[parent], parent
        return node

    for edges in batches:
        for source, target in zip(
            edges["source"].to_pylist(), edges["target"].to_pylist()
        ):
            parents[find(source)] = find(target)
    yield pa.record_batch({"root": list(parents), "group": list(map(find, parents))})


def _with_components(node_totals: Measured, scratch: Scratch) -> DataFrame:
    """Add each node's global `component`. Only nodes with multiple roots connect local components.

    Uses union-find in a single task when there are few enough edges between roots, and distributed
    connected components otherwise.
    """
    with_root = node_totals.rows.withColumn("root", col("roots")[0])
    if not node_totals.metrics["bridges"]:
        return with_root.withColumn("component", col("root"))
    other_root = explode(array_remove("roots", col("root")))
    edges = with_root.select(col("root").alias("source"), other_root.alias("target"))
    if node_totals.metrics["bridges"] <= BRIDGES_PER_TASK:
        groups = edges.repartition(1).mapInArrow(
            _union_find, "root binary, group binary"
        )
    else:
        groups = find_connected_components(edges, scratch).toDF("root", "group", "size")
    with_group = lookup_join(with_root, scratch.keep(groups), "root")
    return with_group.withColumn("component", coalesce("group", "root"))


def compute_link_classes(
    nodes: DataFrame, partial_links: DataFrame, result_scratch: Scratch
) -> Measured:
    """Return `key`, `n_links`, `class_id` and `class_key` for each node with links or duplicates.

    Exact duplicates count as linked to each other. Each class is represented by its node with the
    smallest `first_id`, with nulls last and ties broken by key.
    """
    duplicate_links = nodes.where(col("copies") > 1).select(
        "key",
        "first_id",
        (col("copies") - 1).alias("n_links"),
        col("key").alias("root"),
    )
    with Scratch(nodes.sparkSession, "classes") as scratch:
        by_node = partial_links.unionByName(duplicate_links).groupBy("key", "first_id")
        roots = sort_array(collect_set("root"))
        node_totals = scratch.keep(
            by_node.agg(F.sum("n_links").alias("n_links"), roots.alias("roots")),
            bridges=F.sum(size("roots") - 1),
        )
        members = _with_components(node_totals, scratch)

        sort_key = struct(col("first_id").isNull().alias("nameless"), "first_id", "key")
        representatives = scratch.keep(
            members.groupBy("component").agg(F.min(sort_key).alias("leader"))
        )
        return result_scratch.keep(
            lookup_join(members, representatives, "component", "inner").select(
                "key",
                "n_links",
                col("leader.first_id").alias("class_id"),
                col("leader.key").alias("class_key"),
            )
        )
