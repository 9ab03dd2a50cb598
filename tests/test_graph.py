"""Tests for the graph algorithms against Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from cauriflow.graph import communities, components, influence, tracing
from cauriflow.graph.network import build_transfer_edges
from cauriflow.plans.cleaning import filter_dated_successes
from cauriflow.schemas import INVESTIGATIONS, TRANSFER, WITHDRAWAL
from cauriflow.sources.parquet import read_raw, read_table
from tests.rows import (
    START,
    collect_multiset,
    payment,
    raw_table,
    table,
    treat_tables_as_large,
    collect_tuples,
)

EDGE_SCHEMA = "source bigint, target bigint, amount bigint"


def make_edge_case_graph() -> list[tuple]:
    """Build a graph with a long shuffled chain, a hub, a two-node rank sink and random edges."""
    rng = random.Random(1)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*pairwise(chain), *((spoke, 100) for spoke in range(101, 250))]
    edges += [(100, 300), (300, 301), (301, 300), (300, 301), (2**62, 2**62 + 1)]
    edges += [tuple(rng.sample(range(400, 500), 2)) for _ in range(60)]
    return [(*edge, rng.choice([1, 500, 10**10])) for edge in edges]


def groups_of(edges: list[tuple]) -> dict[int, set[int]]:
    groups: dict[int, set[int]] = {}
    for source, target, _ in edges:
        merged = groups.get(source, {source}) | groups.get(target, {target})
        groups.update(dict.fromkeys(merged, merged))
    return groups


def test_connected_components_handle_long_chains(spark, scratch, any_size):
    edges = make_edge_case_graph()
    result_df = components.find_connected_components(
        table(spark, EDGE_SCHEMA, edges), scratch
    )
    assert collect_multiset(result_df) == collect_multiset(
        [(node, min(g), len(g)) for node, g in groups_of(edges).items()]
    )


def test_page_rank_approximates_exact_solution(spark, scratch, any_size):
    edges = make_edge_case_graph()
    node_index = {node: index for index, node in enumerate(groups_of(edges))}
    num_nodes = len(node_index)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, amount in edges:
        weights[node_index[target], node_index[source]] += amount
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0)
    exact_scores = np.linalg.solve(coefficients, np.full(num_nodes, 0.15 / num_nodes))

    scores = dict(
        collect_tuples(
            influence.compute_page_rank(table(spark, EDGE_SCHEMA, edges), scratch)
        )
    )
    assert scores == pytest.approx(
        dict(zip(node_index, exact_scores, strict=True)), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


def modularity(edges: list[tuple], membership: dict[int, int]) -> float:
    num_internal_edges = sum(
        membership[source] == membership[target] for source, target, _ in edges
    )
    degrees = Counter(membership[node] for edge in edges for node in edge[:2])
    return num_internal_edges / len(edges) - sum(
        (degree / 2 / len(edges)) ** 2 for degree in degrees.values()
    )


def test_sample_data_communities_have_high_modularity(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    communities_df = communities.wallet_communities(spark, data_dir)
    membership = dict(
        collect_tuples(communities_df, "id_portefeuille", "id_communaute")
    )
    assert (
        modularity(
            collect_tuples(build_transfer_edges(read_raw(spark, data_dir))), membership
        )
        >= 0.7
    )


def test_communities_are_deterministic_and_stay_within_components(
    spark, scratch, monkeypatch
):
    edges = make_edge_case_graph()
    assignments = collect_tuples(
        communities.find_communities(table(spark, EDGE_SCHEMA, edges), scratch)
    )
    members = defaultdict(set)
    for wallet, community, size in assignments:
        members[community, size].add(wallet)
    groups = groups_of(edges)
    assert len(assignments) == len(groups)
    for (community, size), wallets in members.items():
        assert (community, size) == (min(wallets), len(wallets)) and wallets <= groups[
            community
        ]

    treat_tables_as_large(monkeypatch)
    rerun_df = communities.find_communities(
        table(spark, EDGE_SCHEMA, edges[::-1]), scratch
    )
    assert collect_multiset(rerun_df) == collect_multiset(assignments)


def test_isolated_pairs_produce_no_singleton_communities(spark, scratch):
    pairs = [(2 * i, 2 * i + 1, 1) for i in range(2_000)]
    result_df = communities.find_communities(table(spark, EDGE_SCHEMA, pairs), scratch)
    assert collect_multiset(result_df) == collect_multiset(
        [(wallet, wallet - wallet % 2, 2) for wallet in range(4_000)]
    )


def brute_force_fraud_trace(rows: list, fraud_ids: set[str]) -> list[tuple]:
    def is_next_hop(later, earlier) -> bool:
        return (
            earlier.type_transaction == TRANSFER
            and later.id_expediteur is not None
            and later.id_expediteur == earlier.id_beneficiaire
            and timedelta(0)
            < later.date_heure - earlier.date_heure
            <= timedelta(days=1)
        )

    frontier = {
        row: row.id_transaction for row in rows if row.id_transaction in fraud_ids
    }
    unvisited, visits_by_id, depth = set(rows), defaultdict(list), 0
    while frontier:
        unvisited -= set(frontier)
        for row, origin in frontier.items():
            visits_by_id[row.id_transaction].append((depth, origin))
        origins = {
            row: [o for r, o in frontier.items() if is_next_hop(row, r)]
            for row in unvisited
        }
        frontier, depth = {
            row: min(origin_ids) for row, origin_ids in origins.items() if origin_ids
        }, depth + 1
    return [
        (transaction_id, *min(visits))
        for transaction_id, visits in visits_by_id.items()
    ]


def test_tracing_matches_brute_force_search(spark, awkward_dir, any_size):
    rows = [
        row
        for row in filter_dated_successes(read_raw(spark, awkward_dir)).collect()
        if row.id_transaction and row.type_transaction in (TRANSFER, WITHDRAWAL)
    ]
    cases = read_table(spark, awkward_dir, INVESTIGATIONS).collect()
    expected = brute_force_fraud_trace(
        rows, {case.id_transaction for case in cases if case.fraude}
    )
    assert max(depth for _, depth, _ in expected) > 1
    assert collect_multiset(
        tracing.fraud_funds_trace(spark, awkward_dir)
    ) == collect_multiset(expected)


def test_tracing_has_no_depth_limit_but_stops_at_gap_over_one_day(spark, scratch):
    def make_hop(index: int, delay_seconds: int = 0) -> dict:
        timestamp = START + timedelta(days=index, seconds=delay_seconds)
        return payment(
            f"T{index}", timestamp, id_expediteur=index, id_beneficiaire=index + 1
        )

    chain_df = raw_table(
        spark, *map(make_hop, range(12)), make_hop(12, delay_seconds=1)
    )
    cases_df = table(
        spark, INVESTIGATIONS, [(1, "T0", START, False), (2, "T0", START, True)]
    )
    traced_df = tracing.trace_funds(chain_df, cases_df, scratch)
    assert collect_multiset(traced_df) == collect_multiset(
        [(f"T{depth}", depth, "T0") for depth in range(12)]
    )
