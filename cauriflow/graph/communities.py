"""Detect communities of wallets that transfer mostly among themselves.

Implements the Louvain method (Blondel et al., 2008) with joins and aggregations. In each sweep,
nodes move to the neighbouring community with the highest modularity gain. After convergence, the
communities become the nodes of the next level. Only a subset of nodes may move in each sweep,
because neighbours that all move simultaneously would oscillate between communities.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when, xxhash64

from cauriflow.functions.measures import total
from cauriflow.graph.network import (
    map_edges_to_groups,
    symmetrize_edges,
    resolve_group_hierarchy,
    build_transfer_edges,
)
from cauriflow.operators.joins import Measured, lookup_join
from cauriflow.operators.skew import HotKeys
from cauriflow.sources.parquet import read_raw
from cauriflow.sources.scratch import Scratch

TOLERANCE = 0.01
MOVE_PROBABILITY = 0.7

_MAX_STALLED_SWEEPS = 4


def _materialize_edges(edges: DataFrame, scratch: Scratch) -> Measured:
    """Merge parallel edges. Self-loops hold the previous level's intra-community weight."""
    return scratch.keep(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight")),
        weight=total("weight"),
        inside=total("weight", col("source") == col("target")),
    )


def _materialize_singletons(edges: Measured, scratch: Scratch) -> Measured:
    degrees = edges.rows.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    singletons = degrees.withColumn("group", col("node"))
    return scratch.keep(singletons, squares=F.sum(F.pow("degree", 2)))


def _compute_modularity(edges: Measured, singletons: Measured) -> float:
    total_weight = edges.metrics["weight"]
    return (
        edges.metrics["inside"] / total_weight
        - singletons.metrics["squares"] / total_weight**2
    )


def _is_move_eligible(level: int, sweep: int) -> Column:
    """Return a predicate for the nodes allowed to move in this sweep.

    In the first sweep, all communities are singletons and nodes may only move to a smaller ID.
    Later sweeps use a hash-based sample of nodes.
    """
    if not sweep:
        return col("best") < col("current")
    return xxhash64(lit(level), lit(sweep), "node") / 2.0**64 + 0.5 < MOVE_PROBABILITY


def _run_sweep(
    edges: Measured, assignments: Measured, hot_keys: HotKeys, can_move: Column
) -> DataFrame:
    """Select each node's best community from its current and neighbouring communities.

    A node with a better community is flagged as `restless`, and is reassigned if `can_move` holds.
    """
    community_degrees = assignments.rows.groupBy("group").agg(
        F.sum("degree").alias("mass")
    )
    nodes = lookup_join(
        assignments.rows, assignments.bounding(community_degrees), "group", "inner"
    )
    neighbours = assignments.bounding(
        nodes.select(col("node").alias("target"), "group", "mass")
    )
    non_loop_edges = edges.rows.where(col("source") != col("target"))
    neighbour_candidates = lookup_join(
        non_loop_edges, neighbours, "target", "inner", hot_keys
    ).select(
        col("source").alias("node"),
        "group",
        "mass",
        "weight",
        lit(False).alias("stays"),
    )
    current_candidates = nodes.select(
        "node", "group", col("mass") - col("degree"), lit(0), lit(True)
    )
    candidates = (
        neighbour_candidates.union(current_candidates)
        .groupBy("node", "group")
        .agg(
            F.sum("weight").alias("weight"),
            F.min("mass").alias("mass"),
            F.max("stays").alias("stays"),
        )
    )
    gain = col("weight") - col("degree") / edges.metrics["weight"] * col("mass")
    current_assignments = assignments.renamed(
        node="node", degree="degree", group="current"
    )
    return (
        lookup_join(candidates, current_assignments, "node", "inner", hot_keys)
        .groupBy("node", "degree", "current")
        .agg(F.max(struct(gain, "stays", "group"))["group"].alias("best"))
        .select(
            "node",
            "degree",
            when(can_move, col("best")).otherwise(col("current")).alias("group"),
            (col("best") != col("current")).alias("restless"),
        )
    )


def _run_local_moving(
    graph: Measured,
    assignments: Measured,
    hot_keys: HotKeys,
    level: int,
    tolerance: float,
    scratch: Scratch,
) -> Measured | None:
    """Run sweeps until the number of unstable nodes is within tolerance or stops decreasing.

    A node is unstable if moving it would increase modularity. Returns the community assignments,
    or None if the first sweep finds no unstable nodes.
    """
    unstable_counts: list[int] = []
    for sweep in count():
        updated = _run_sweep(
            graph, assignments, hot_keys, _is_move_eligible(level, sweep)
        )
        previous = assignments
        assignments = scratch.keep(updated, restless=count_if("restless"))
        if sweep:
            scratch.release(previous)
        unstable_counts.append(assignments.metrics["restless"])
        is_stalled = (
            sweep - unstable_counts.index(min(unstable_counts)) >= _MAX_STALLED_SWEEPS
        )
        if is_stalled or unstable_counts[-1] <= tolerance * assignments.count:
            return assignments if unstable_counts[0] else None


def find_communities(
    edges: DataFrame, scratch: Scratch, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the community ID and community size for each node in `edges`.

    Edges are treated as undirected with unit weight. A level has converged when the fraction of
    nodes with an improving move is at most `tolerance`. Levels are added until no community
    benefits from merging with another, or modularity stops increasing.
    """
    graph = _materialize_edges(
        symmetrize_edges(edges).withColumn("weight", lit(1)), scratch
    )
    singletons = _materialize_singletons(graph, scratch)
    levels: list[Measured] = []
    while graph.metrics["inside"] < graph.metrics["weight"]:
        hot_keys = HotKeys(graph.rows, "source")
        assignments = _run_local_moving(
            graph, singletons, hot_keys, len(levels), tolerance, scratch
        )
        if assignments is None:
            break
        coarse_graph = _materialize_edges(
            map_edges_to_groups(graph.rows, assignments, hot_keys), scratch
        )
        coarse_singletons = _materialize_singletons(coarse_graph, scratch)
        if _compute_modularity(coarse_graph, coarse_singletons) <= _compute_modularity(
            graph, singletons
        ):
            break
        scratch.release(graph)
        levels.append(assignments)
        graph = coarse_graph
        singletons = coarse_singletons
    return resolve_group_hierarchy(
        levels or [singletons], scratch, "id_communaute", "taille"
    )


def wallet_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's community in the transfer network and the community size.

    Edges are weighted by the number of transfers between the wallets. The community ID is the
    smallest wallet ID in the community.
    """
    with Scratch(spark, "community-levels") as scratch:
        communities = find_communities(
            build_transfer_edges(read_raw(spark, data_dir)), scratch
        )
        return Scratch(spark, "communities").store(communities)
