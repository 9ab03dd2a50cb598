"""Transfer graph construction and helpers shared by the graph algorithms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, struct

from cauriflow.operators.joins import Measured, lookup_join
from cauriflow.operators.skew import HotKeys
from cauriflow.plans.cleaning import successes
from cauriflow.schemas import TRANSFER
from cauriflow.sources.scratch import Scratch


def build_transfer_edges(transactions: DataFrame) -> DataFrame:
    """Return successful transfers between distinct non-null wallets: `source`, `target`, `amount`."""
    has_distinct_wallets = col("id_expediteur") != col("id_beneficiaire")
    is_transfer = col("type_transaction") == TRANSFER
    return successes(transactions.where(is_transfer & has_distinct_wallets)).select(
        col("id_expediteur").alias("source"),
        col("id_beneficiaire").alias("target"),
        col("montant_fcfa").alias("amount"),
    )


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Emit every edge and its reverse in a single pass."""
    reverse_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(
        inline(array(struct("source", "target"), reverse_edge)), *extra_cols
    )


def map_edges_to_groups(
    edges: DataFrame, node_groups: Measured, hot_keys: HotKeys
) -> DataFrame:
    """Replace each edge endpoint with its group. `node_groups` has `node` and `group` columns."""
    for endpoint in ("source", "target"):
        joined = lookup_join(
            edges,
            node_groups.renamed(node=endpoint, group="group"),
            endpoint,
            "inner",
            hot_keys,
        )
        edges = joined.withColumn(endpoint, col("group")).drop("group")
    return edges


def resolve_group_hierarchy(
    levels: Sequence[Measured], scratch: Scratch, id_col: str, size_col: str
) -> DataFrame:
    """Map each wallet to its top-level group, identified by the group's smallest wallet ID.

    Levels are resolved top-down, so the wallet level is joined to the hierarchy only once.
    """
    resolved = levels[-1].select("node", "group")
    for level in reversed(levels[:-1]):
        root_lookup = resolved.renamed(node="group", group="top")
        joined = lookup_join(level.rows, root_lookup, "group")
        resolved = scratch.keep(
            joined.select("node", coalesce("top", "group").alias("group"))
        )
    groups = resolved.rows.groupBy("group").agg(
        F.min("node").alias(id_col), count("*").alias(size_col)
    )
    labeled = lookup_join(resolved.rows, scratch.keep(groups), "group", "inner")
    return labeled.select(col("node").alias("id_portefeuille"), id_col, size_col)
