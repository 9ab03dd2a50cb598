"""Validate sketch estimates and samples against exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from cauriflow.analytics import estimates
from cauriflow.plans.cleaning import clean, filter_dated_successes, successes
from cauriflow.risk.sampling import audit_sample, stratified_sample
from cauriflow.schemas import SUCCESS
from cauriflow.sources.parquet import read_raw
from cauriflow.star.model import Star
from tests.rows import collect_multiset, payment, raw_table, collect_tuples


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return f"{data_root}/sf0.1" if request.param == "sample" else awkward_dir


def distinct_values_by_group(rows: list[tuple]) -> dict[tuple, set]:
    """Return the distinct values of the last column, grouped by the other columns."""
    groups = defaultdict(set)
    for *key, value in rows:
        groups[tuple(key)].add(value)
    return groups


def test_active_sender_estimates_are_within_five_percent(spark, data_dir):
    df = filter_dated_successes(read_raw(spark, data_dir))
    activity_df = df.select(
        "operateur", col("date_heure").cast("date"), "id_expediteur"
    ).dropna()
    senders = distinct_values_by_group(collect_tuples(activity_df))
    estimated = collect_tuples(estimates.approx_active_senders(spark, data_dir))
    assert sorted(row[:2] for row in estimated) == sorted(senders)
    for operator, day, _, daily, monthly in estimated:
        window_senders = (
            s
            for (o, d), s in senders.items()
            if o == operator and 0 <= (day - d).days < 30
        )
        exact = len(senders[operator, day]), len(set().union(*window_senders))
        assert (daily, monthly) == pytest.approx(exact, rel=0.05, abs=2)


def test_overlap_error_is_within_five_percent_of_union_size(spark, data_dir):
    df = (
        successes(read_raw(spark, data_dir))
        .select("operateur", "id_expediteur")
        .dropna()
    )
    senders = {
        operator: wallets
        for (operator,), wallets in distinct_values_by_group(collect_tuples(df)).items()
    }
    estimated = collect_tuples(estimates.approx_operator_overlap(spark, data_dir))
    assert sorted(row[:2] for row in estimated) == list(
        combinations(sorted(senders), 2)
    )
    for left, right, union_size, intersection_size in estimated:
        exact = len(senders[left] | senders[right]), len(senders[left] & senders[right])
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )
        assert 0 <= intersection_size <= union_size


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    facts_df = (
        Star.in_folder(spark, data_dir).labelled_facts().where(col("statut") == SUCCESS)
    )
    amounts = defaultdict(list)
    for day, operator, amount in collect_tuples(
        facts_df["jour", "nom_operateur", "montant_fcfa"].dropna()
    ):
        amounts[f"{day:%Y-%m}", operator].append(amount)
    estimated = collect_tuples(estimates.approx_amount_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimated} == {
        key: len(amounts[key]) for key in amounts
    }
    for month, operator, count, *quantiles in estimated:
        values = sorted(amounts[month, operator])
        tolerance = 0.005 * count + 1
        for level, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= level * count <= max_rank + tolerance
            )


def assert_heavy_recipients(transactions_df) -> None:
    valid_df = transactions_df.where("montant_fcfa > 0 AND id_beneficiaire IS NOT NULL")
    counts = Counter(dict(collect_tuples(valid_df.groupBy("id_beneficiaire").count())))
    total = counts.total()
    heavy_hitters = collect_tuples(estimates.find_heavy_hitters(transactions_df))
    assert {wallet for wallet in counts if counts[wallet] >= 0.005 * total} <= {
        r[0] for r in heavy_hitters
    }
    for wallet, estimate, reported_total in heavy_hitters:
        assert counts[wallet] >= 0.004 * total and reported_total == total
        assert abs(estimate - counts[wallet]) <= 0.001 * total


def test_finds_all_heavy_hitters(spark, data_dir):
    assert_heavy_recipients(read_raw(spark, data_dir))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    wallet = (
        when(bucket < 50, -1)
        .when(bucket < 89, -2)
        .when(bucket < 3_000, -3)
        .otherwise(col("id"))
    )
    df = spark.range(300_000).withColumns(
        {"id_beneficiaire": wallet, "montant_fcfa": lit(1)}
    )
    assert_heavy_recipients(df)


def test_sample_has_expected_size_and_weight_per_stratum(spark, data_dir):
    df = clean(read_raw(spark, data_dir)).dropna(subset=["id_transaction"])
    strata = distinct_values_by_group(
        collect_tuples(df, "operateur", "statut", "id_transaction")
    )
    samples_by_stratum = defaultdict(list)
    for row in audit_sample(spark, data_dir).collect():
        samples_by_stratum[row.operateur, row.statut].append(row)
    assert samples_by_stratum.keys() == strata.keys()
    for stratum, ids in strata.items():
        sample, size = samples_by_stratum[stratum], min(50, len(ids))
        assert sorted(row.rang for row in sample) == list(range(1, size + 1))
        assert len({row.id_transaction for row in sample} & ids) == size
        assert {(row.taille_strate, row.poids) for row in sample} == {
            (len(ids), len(ids) / size)
        }


def test_sample_depends_on_seed_but_not_on_row_order_or_duplicates(spark):
    rows = [payment(f"{i:04d}") for i in range(2_000)]

    def draw_sample(payments: list[dict], seed: int):
        return collect_multiset(
            stratified_sample(raw_table(spark, *payments), 400, seed), "id_transaction"
        )

    sample = draw_sample(rows, seed=1)
    assert (
        sample
        == draw_sample(rows[::-1] + rows[:500] * 3, seed=1)
        != draw_sample(rows, seed=2)
    )
    quartile_counts = Counter(int(txn_id) // 500 for (txn_id,) in sample)
    assert all(70 <= quartile_counts[quartile] <= 130 for quartile in range(4))
