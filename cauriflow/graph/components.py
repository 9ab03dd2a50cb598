"""Connected components of the wallet transfer network.

Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each node is assigned to the
node with the smallest hash among itself and its neighbours, and the resulting groups become the
nodes of a smaller graph. The number of iterations is logarithmic in the number of wallets,
regardless of graph diameter.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, min_by, when, xxhash64

from cauriflow.graph.network import (
    map_edges_to_groups,
    symmetrize_edges,
    resolve_group_hierarchy,
    build_transfer_edges,
)
from cauriflow.operators.skew import HotKeys
from cauriflow.sources.parquet import read_raw
from cauriflow.sources.scratch import Scratch


def _distinct_links(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    canonical_edges = edges.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    )
    return canonical_edges.where(col("source") != col("target")).distinct()


def _assign_groups(neighbours: DataFrame, seed: int) -> DataFrame:
    source_hash, target_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ("source", "target")
    )
    min_hash_node = when(source_hash <= target_hash, col("source")).otherwise(
        col("target")
    )
    return neighbours.groupBy(col("source").alias("node")).agg(
        min_by(min_hash_node, least(source_hash, target_hash)).alias("group")
    )


def find_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each node's component ID (the smallest node ID in it) and component size."""
    current_edges = scratch.keep(_distinct_links(edges))
    levels = []
    while current_edges.count or not levels:
        neighbours = symmetrize_edges(current_edges.rows)
        assignments = scratch.keep(_assign_groups(neighbours, seed=len(levels)))
        contracted = map_edges_to_groups(
            current_edges.rows, assignments, HotKeys(neighbours, "source")
        )
        previous_edges = current_edges
        current_edges = scratch.keep(_distinct_links(contracted))
        scratch.release(previous_edges)
        levels.append(assignments)
    return resolve_group_hierarchy(levels, scratch, "id_groupe", "taille_groupe")


def wallet_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's connected component in the transfer network and the component size.

    Transfers are treated as undirected. The component ID is the smallest wallet ID in it.
    """
    with Scratch(spark, "contractions") as scratch:
        components = find_connected_components(
            build_transfer_edges(read_raw(spark, data_dir)), scratch
        )
        return Scratch(spark, "components").store(components)
