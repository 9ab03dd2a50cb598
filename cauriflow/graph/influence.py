"""PageRank over the wallet transfer graph, weighted by transfer amount.

Teleportation and the rank of dangling nodes (wallets that send nothing) are both distributed
uniformly, so they only scale the solution. It is enough to solve
`weight = 1 + damping * inflow(weight)` and normalize at the end. This avoids a global aggregation
per iteration, so many iterations can run in one Spark job.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from cauriflow.graph.network import build_transfer_edges
from cauriflow.operators.joins import Measured, lookup_join
from cauriflow.operators.skew import HotKeys, salted_join
from cauriflow.sources.parquet import read_raw
from cauriflow.sources.scratch import Scratch

DAMPING = 0.85
RELATIVE_TOLERANCE = 1e-3
ITERATIONS_PER_JOB = 12


def _materialize_transition_weights(
    edges: DataFrame, scratch: Scratch
) -> tuple[Measured, Measured]:
    """Materialize the wallets and each edge's share of its source's total outflow.

    Every wallet also gets a zero-weight self-loop so that no iteration drops it.
    """
    flows = scratch.keep(
        edges.groupBy("source", "target").agg(F.sum("amount").alias("amount"))
    )
    endpoints = flows.rows.select("source", "amount").union(
        flows.rows.select("target", lit(0))
    )
    wallets = scratch.keep(
        endpoints.groupBy("source").agg(F.sum("amount").alias("sent"))
    )
    transitions = lookup_join(flows.rows, wallets, "source", "inner").select(
        "source", "target", (col("amount") / col("sent")).alias("share")
    )
    transitions = scratch.keep(
        transitions.union(wallets.rows.select("source", "source", lit(0.0)))
    )
    scratch.release(flows)
    return wallets, transitions


def _propagate_weights(
    weights: DataFrame, transitions: Measured, hot_keys: HotKeys, damping: float
) -> DataFrame:
    """Run one iteration, carrying each wallet's old weight into `previous` via its self-loop."""
    if transitions.fits_broadcast:
        contributions = weights.join(broadcast(transitions.rows), "source")
    else:
        contributions = salted_join(
            transitions.rows, weights, ["source"], "inner", hot_keys
        )
    return (
        contributions.groupBy("target")
        .agg(
            (1 + damping * F.sum(col("weight") * col("share"))).alias("weight"),
            F.max(when(col("source") == col("target"), col("weight"))).alias(
                "previous"
            ),
        )
        .withColumnRenamed("target", "source")
    )


def compute_page_rank(
    edges: DataFrame,
    scratch: Scratch,
    damping: float = DAMPING,
    tolerance: float = RELATIVE_TOLERANCE,
) -> DataFrame:
    """Compute PageRank, iterating until every score's relative error is bounded by `tolerance`.

    If no weight changes by more than `e * (1 + weight / horizon)` in an iteration, each has a
    relative error of at most `2 * e`, where `horizon` is the number of iterations that damps the
    total weight to below 1. The error of the total is at most the sum of the absolute changes
    divided by `1 - damping`.
    """
    wallets, transitions = _materialize_transition_weights(edges, scratch)
    hot_keys = HotKeys(transitions.rows, "source")
    horizon = 1 + math.log((1 - damping) ** 2 / max(wallets.count, 1), damping)
    delta = F.abs(col("weight") - col("previous"))
    current = wallets.select("source", lit(1.0).alias("weight"))
    weight_sum = 1.0
    error = math.inf if wallets.count else 0.0
    while error > tolerance:
        weights = current.rows
        for _ in range(ITERATIONS_PER_JOB):
            weights = _propagate_weights(weights, transitions, hot_keys, damping)
        previous = current
        current = scratch.keep(
            weights,
            worst=F.max(delta / (1 + col("weight") / horizon)),
            changes=F.sum(delta),
            weights=F.sum("weight"),
        )
        scratch.release(previous)
        weight_sum = current.metrics["weights"]
        normalization_error = current.metrics["changes"] / (1 - damping) / weight_sum
        error = 2 * current.metrics["worst"] + normalization_error
    return current.rows.select(
        col("source").alias("id_portefeuille"),
        (col("weight") / weight_sum).alias("score"),
    )


def wallet_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's PageRank in the transfer graph, weighted by amount.

    The scores sum to 1, and each is within 0.1% of the exact solution.
    """
    return compute_page_rank(
        build_transfer_edges(read_raw(spark, data_dir)), Scratch(spark, "influence")
    )
