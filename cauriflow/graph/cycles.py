"""Detect three-wallet transfer cycles, which inflate volume.

Each edge is oriented from its lower-degree endpoint, the `owner`. Hubs therefore own almost no
edges, and no wallet owns more than the square root of twice the edge count (Schank and Wagner,
2005). Each triangle is found once by intersecting the adjacency lists of an edge's endpoints,
which avoids enumerating all pairs of a wallet's neighbours.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    inline,
    least,
    struct,
    when,
)

from cauriflow.functions.measures import total
from cauriflow.graph.network import build_transfer_edges
from cauriflow.operators.joins import Measured, lookup_join
from cauriflow.operators.skew import NO_HOT_KEYS, HotKeys
from cauriflow.sources.parquet import read_raw
from cauriflow.sources.scratch import Scratch


def _materialize_oriented_links(edges: DataFrame, scratch: Scratch) -> Measured:
    """Materialise one edge per connected pair, from the lower-degree `owner` to its `partner`.

    `out` and `back` hold the amounts sent and received by the owner.
    """
    endpoints = ("source", "target")
    is_low_to_high = col("source") < col("target")
    pairs = scratch.keep(
        edges.groupBy(
            least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
        ).agg(
            total("amount", is_low_to_high).alias("up"),
            total("amount", ~is_low_to_high).alias("down"),
        )
    )
    wallets = pairs.rows.select(explode(array("low", "high")).alias("wallet"))
    degrees = scratch.keep(wallets.groupBy("wallet").agg(count("*").alias("degree")))
    joined = pairs.rows
    for endpoint in ("low", "high"):
        endpoint_degrees = degrees.renamed(wallet=endpoint, degree=f"{endpoint}_degree")
        joined = lookup_join(
            joined, endpoint_degrees, endpoint, "inner", HotKeys(pairs.rows, endpoint)
        )

    def select_by_owner(if_low_owns: str, if_high_owns: str) -> Column:
        low_is_owner = col("low_degree") <= col("high_degree")
        return when(low_is_owner, col(if_low_owns)).otherwise(col(if_high_owns))

    return scratch.keep(
        joined.select(
            select_by_owner("low", "high").alias("owner"),
            select_by_owner("high", "low").alias("partner"),
            select_by_owner("up", "down").alias("out"),
            select_by_owner("down", "up").alias("back"),
        )
    )


def _find_triangles(oriented_edges: Measured, scratch: Scratch) -> DataFrame:
    """Return one row per edge and `third` wallet found in both endpoints' adjacency lists.

    `near` and `far` hold the edges to that wallet from the owner and the partner, respectively.
    """
    adjacency_lists = scratch.keep(
        oriented_edges.rows.groupBy("owner").agg(
            collect_list(struct("partner", "out", "back")).alias("links")
        )
    )
    partner_adjacency = adjacency_lists.renamed(owner="partner", links="far")
    owner_adjacency = adjacency_lists.renamed(owner="owner", links="near")
    joined = lookup_join(oriented_edges.rows, partner_adjacency, "partner", "inner")
    joined = lookup_join(joined, owner_adjacency, "owner", "inner", NO_HOT_KEYS)

    def get_edge_to_third(adjacency_col: str) -> Column:
        position = array_position(f"{adjacency_col}.partner", col("third")).cast("int")
        return element_at(adjacency_col, position)

    return joined.withColumn(
        "third", explode(array_intersect("near.partner", "far.partner"))
    ).withColumns({"near": get_edge_to_third("near"), "far": get_edge_to_third("far")})


def find_three_cycles(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per directed three-wallet cycle, starting from its smallest wallet ID."""

    def build_cycle(wallet_cols: tuple[str, ...], flow_cols: tuple[str, ...]) -> Column:
        rotations = (
            array(*wallet_cols[start:], *wallet_cols[:start]) for start in range(3)
        )
        return struct(
            least(*rotations).alias("wallets"),
            sum(map(col, flow_cols)).alias("volume_fcfa"),
            least(*flow_cols).alias("volume_circulaire_fcfa"),
        )

    candidate_cycles = array(
        build_cycle(("owner", "partner", "third"), ("out", "far.out", "near.back")),
        build_cycle(("owner", "third", "partner"), ("near.out", "far.back", "back")),
    )
    wallet_ids = (
        col("wallets")[i].alias(name) for i, name in enumerate(("id_a", "id_b", "id_c"))
    )
    return (
        _find_triangles(_materialize_oriented_links(edges, scratch), scratch)
        .select(inline(candidate_cycles))
        .where(col("volume_circulaire_fcfa") > 0)
        .select(*wallet_ids, "volume_fcfa", "volume_circulaire_fcfa")
    )


def transfer_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all three-wallet cycles with their total volume and circular (minimum edge) volume.

    Money flows from `id_a`, the smallest wallet ID, to `id_b`, to `id_c` and back, regardless of
    transfer timing. A cycle that runs in both directions produces two rows.
    """
    return find_three_cycles(
        build_transfer_edges(read_raw(spark, data_dir)), Scratch(spark, "cycles")
    )
