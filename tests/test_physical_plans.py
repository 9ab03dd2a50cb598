"""Tests for the physical plan properties that the jobs rely on at scale."""

import pytest

from cauriflow.analytics.agents import top_agents_per_zone
from cauriflow.analytics.networks import get_booked_payments, operator_settlement
from cauriflow.operators.joins import lookup_join, measure
from cauriflow.operators.skew import NO_HOT_KEYS
from cauriflow.plans.cleaning import clean
from cauriflow.plans.reporting import compute_report_metrics
from cauriflow.risk.sampling import audit_sample
from cauriflow.risk.wallets import sender_velocity, wallet_statement
from cauriflow.schemas import WALLETS
from cauriflow.sources.csv_lines import scan_text, number_scanned_lines
from cauriflow.sources.parquet import read_raw, read_table
from cauriflow.sources.scratch import Scratch
from cauriflow.star.model import Star
from cauriflow.star.reports import operator_market_share, top_sender_zones
from tests.rows import collect_multiset, treat_tables_as_large


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_cleaning_has_no_shuffle_or_python_udf(spark, awkward_dir, plan):
    plan_text = plan(clean(read_raw(spark, awkward_dir)))
    assert "Exchange" not in plan_text and "Python" not in plan_text


def test_report_scan_is_pruned_to_two_columns(spark, awkward_dir, plan):
    plan_text = plan(compute_report_metrics(read_raw(spark, awkward_dir)), "formatted")
    assert "ReadSchema: struct<montant_fcfa:bigint,statut:string>" in plan_text


def test_market_share_pushes_down_filter_and_aggregates_before_join(
    spark, awkward_dir, plan
):
    shares_df = operator_market_share(spark, awkward_dir)
    assert "EqualTo(statut,Succès)" in plan(shares_df, "formatted")
    plan_text = plan(shares_df)
    assert plan_text.rindex("Join") < plan_text.rindex("partial_count(id_transaction")


def test_top_sender_zones_avoids_global_sort(spark, awkward_dir, plan):
    assert "TakeOrderedAndProject" in plan(top_sender_zones(spark, awkward_dir))


@pytest.mark.parametrize("job", [audit_sample, top_agents_per_zone])
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, plan, job):
    plan_lines = plan(job(spark, awkward_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


@pytest.mark.parametrize("job", [wallet_statement, sender_velocity])
def test_wallet_jobs_shuffle_once_without_hot_keys(spark, awkward_dir, plan, job):
    assert plan(job(spark, awkward_dir)).count("Exchange") == 1


def test_dimensions_are_broadcast_only_when_small(
    spark, awkward_dir, plan, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    star = Star.in_folder(session, awkward_dir)
    assert plan(star.labelled_facts()).count("BroadcastHashJoin") == 3

    treat_tables_as_large(monkeypatch)
    plan_text = plan(star.labelled_facts())
    assert "Broadcast" not in plan_text and "_salt" in plan_text


@pytest.mark.parametrize("salted", [False, True])
def test_large_wallet_table_in_small_files_is_not_broadcast(
    spark, awkward_dir, plan, monkeypatch, salted
):
    treat_tables_as_large(monkeypatch)
    wallets = measure(read_table(spark, awkward_dir, WALLETS))
    network_lookup = wallets.renamed(
        id_portefeuille="id_expediteur", operateur="reseau"
    )
    hot_keys = None if salted else NO_HOT_KEYS
    plan_text = plan(
        lookup_join(
            read_raw(spark, awkward_dir), network_lookup, "id_expediteur", hot=hot_keys
        )
    )
    assert "Broadcast" not in plan_text and ("_salt" in plan_text) == salted


def test_settlement_broadcasts_wallet_table_only_when_small(
    spark, awkward_dir, plan, monkeypatch
):
    def store_spy(scratch, df):
        broadcast_counts.append(plan(df).count("BroadcastHashJoin"))
        return original_store(scratch, df)

    broadcast_counts = []
    original_store = Scratch.store
    monkeypatch.setattr(Scratch, "store", store_spy)
    expected = collect_multiset(operator_settlement(spark, awkward_dir))
    monkeypatch.setattr("cauriflow.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    assert collect_multiset(operator_settlement(spark, awkward_dir)) == expected
    assert broadcast_counts == [2, 0]


def test_booked_payments_avoid_sort_before_shuffle(spark, awkward_dir, plan):
    plan_text = plan(get_booked_payments(read_raw(spark, awkward_dir)))
    assert (
        plan_text.count("Exchange") == 1
        and "Sort" not in plan_text.partition("Exchange")[2]
    )


def test_header_detection_does_not_sort_lines(spark, tmp_path, plan):
    (tmp_path / "a.csv").write_text("montant_fcfa\n1\n")
    plan_text = plan(
        number_scanned_lines(scan_text(spark.read, str(tmp_path))).stretches
    )
    assert (
        "SortAggregate" not in plan_text
        and "Sort" not in plan_text.partition("partial_count")[2]
    )
