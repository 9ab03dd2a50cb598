"""Tests for the models: holdout accuracy, data leakage and edge-case inputs."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from cauriflow.models import anomalies, failures, forecast, fraud, imputation, segments
from cauriflow.schemas import FAILURE, INVESTIGATIONS, RAW, SUCCESS
from cauriflow.sources.parquet import read_raw
from tests.awkward import generate_edge_case_tables
from tests.rows import payment, raw_table, collect_tuples, write_tables

TRAINING_END = datetime(2024, 5, 1)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def clean_edge_case_payments() -> list[dict]:
    return [
        row
        for row in generate_edge_case_tables()[RAW]
        if (row["montant_fcfa"] or 0) > 0
    ]


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.6), ("sf0.1", 0.64)])
def test_failure_model_meets_min_auc_and_is_calibrated(
    spark, data_root, scale, least_area
):
    holdout = to_pandas(failures.failure_prediction(spark, f"{data_root}/{scale}"))
    assert area_under_roc(holdout.echec, holdout.probabilite) >= least_area
    assert holdout.probabilite.mean() == pytest.approx(holdout.echec.mean(), abs=0.03)


def test_saved_failure_model_scores_unseen_values_and_ignores_status(spark, tmp_path):
    train_rows = [payment(operateur="Shaky", statut=FAILURE)] * 200 + [payment()] * 200
    failures.train_failure_model(raw_table(spark, *train_rows), str(tmp_path / "model"))
    test_df = raw_table(
        spark,
        payment(operateur="Shaky", statut=SUCCESS),
        payment(operateur="Shaky", statut=FAILURE),
        payment(operateur="Unseen", date_heure=None, zone_expediteur=None),
        payment(),
    )
    scored_df = failures.predict_failures(
        PipelineModel.load(str(tmp_path / "model")), test_df
    )
    high_risk_success, high_risk_failure, unseen, low_risk = to_pandas(
        scored_df
    ).probabilite
    assert 1 > high_risk_success == high_risk_failure > unseen > low_risk > 0


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.75), ("sf0.1", 0.85)])
def test_fraud_model_meets_min_auc_on_holdout(spark, data_root, scale, least_area):
    holdout = to_pandas(
        fraud.fraud_scoring(spark, f"{data_root}/{scale}").where("jeu = 'test'")
    )
    assert area_under_roc(holdout.fraude, holdout.score) >= least_area


def test_fraud_model_scores_every_id_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    tables[INVESTIGATIONS] = [
        (*case, label if label is None or case[2] < TRAINING_END else not label)
        for *case, label in tables[INVESTIGATIONS]
    ]
    scores, flipped_label_scores = (
        collect_tuples(fraud.fraud_scoring(spark, data_dir), "id_transaction", "score")
        for data_dir in (awkward_dir, write_tables(tmp_path, tables))
    )
    ids = {row["id_transaction"] for row in clean_edge_case_payments()} - {None, ""}
    assert sorted(transaction_id for transaction_id, _ in scores) == sorted(ids)
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores) == pytest.approx(dict(flipped_label_scores), abs=1e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_fee_imputation_is_accurate_on_holdout(spark, data_root, scale):
    fees = to_pandas(imputation.missing_fee_estimate(spark, f"{data_root}/{scale}"))
    error = (fees.frais_connus - fees.frais_estimes).abs().sum()
    assert error <= 0.25 * fees.frais_connus.abs().sum()


def test_missing_and_holdout_fees_get_finite_estimates(spark, awkward_dir):
    def is_training_row(row: dict) -> bool:
        return not pd.isna(row["frais_fcfa"]) and row["recu_le"] < TRAINING_END

    fees = to_pandas(imputation.missing_fee_estimate(spark, awkward_dir))
    assert len(fees) == sum(
        not is_training_row(row) for row in clean_edge_case_payments()
    )
    assert fees.frais_estimes.between(0, math.inf, inclusive="left").all()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_zone_imputation_is_accurate_on_holdout(spark, data_root, scale):
    zones = to_pandas(imputation.recipient_zone_estimate(spark, f"{data_root}/{scale}"))
    labelled = zones.dropna(subset="zone_connue")
    assert (labelled.zone_connue == labelled.zone_estimee).mean() >= 0.85


def test_zone_imputation_falls_back_from_recipient_to_sender_zone_to_global_mode(
    spark, scratch, any_size
):
    def make_payment(recipient, sender_zone, recipient_zone=None) -> dict:
        zones = {"zone_expediteur": sender_zone, "zone_beneficiaire": recipient_zone}
        return payment(
            f"{recipient} from {sender_zone}", id_beneficiaire=recipient, **zones
        )

    train_rows = [
        make_payment(1, "A", "X"),
        *[make_payment(2, "A", "Y")] * 2,
        *[make_payment(3, "B", "Z")] * 3,
    ]
    train_rows += [make_payment(1, "A", "Inconnu")] * 9
    model = imputation.fit_recipient_zone_model(raw_table(spark, *train_rows), scratch)
    test_df = raw_table(
        spark, make_payment(1, "B", "W"), make_payment(9, "A"), make_payment(None, None)
    )
    estimates_df = imputation.estimate_recipient_zones(model, test_df)
    assert dict(collect_tuples(estimates_df, "id_transaction", "zone_estimee")) == {
        "1 from B": "X",
        "9 from A": "Y",
        "None from None": "Z",
    }


@pytest.mark.parametrize(
    ("scale", "history_rows", "most_error"),
    [("sf0.01", 3_000, 0.6), ("sf0.1", 30_000, 0.2)],
)
def test_forecast_is_accurate_for_large_operators(
    spark, data_root, scale, history_rows, most_error
):
    data_dir = f"{data_root}/{scale}"
    daily = to_pandas(forecast.daily_volumes(read_raw(spark, data_dir)))
    payment_counts = (
        daily[daily.jour < date(2024, 6, 1)].groupby("operateur").payments.sum()
    )
    predictions = to_pandas(forecast.daily_volume_forecast(spark, data_dir))
    assert predictions.groupby("operateur").jour.nunique().to_dict() == dict.fromkeys(
        payment_counts.index, 30
    )
    predictions["error"] = (
        predictions.volume_prevu_fcfa - predictions.volume_reel_fcfa
    ).abs()
    totals = predictions.groupby("operateur")[["error", "volume_reel_fcfa"]].sum()[
        payment_counts >= history_rows
    ]
    assert len(totals) and (totals.error <= most_error * totals.volume_reel_fcfa).all()


def test_forecast_uses_full_history_but_ignores_wrong_year(spark):
    def forecast_with(*extra_rows: dict) -> list[float]:
        baseline_rows = [
            payment(at=datetime(2024, 1, 1) + timedelta(offset))
            for offset in range(152)
        ]
        daily_df = forecast.daily_volumes(raw_table(spark, *baseline_rows, *extra_rows))
        return sorted(
            to_pandas(
                forecast.forecast_volumes(daily_df, date(2024, 6, 1))
            ).volume_prevu_fcfa
        )

    flat_forecast = pytest.approx([1_000] * 30)
    assert forecast_with(payment(date_heure="2023-01-08 10:00:00")) == flat_forecast
    assert forecast_with(payment(at=datetime(2024, 1, 2))) != flat_forecast


def test_forecast_ignores_future_rows_outlier_amount_and_wrong_year(spark):
    baseline_rows = [
        payment(at=datetime(2024, 3, 1) + timedelta(offset)) for offset in range(92)
    ]
    edge_case_rows = [
        payment(at=datetime(2024, 5, 20), montant_fcfa=10**10),
        payment(at=datetime(2024, 6, 5), montant_fcfa=10**10),
        payment(at=datetime(2023, 4, 1), operateur="Once"),
        payment(at=datetime(2024, 6, 2), operateur="Newcomer"),
    ]
    daily_df = forecast.daily_volumes(raw_table(spark, *baseline_rows, *edge_case_rows))
    predictions = to_pandas(forecast.forecast_volumes(daily_df, date(2024, 6, 1)))
    assert predictions.volume_prevu_fcfa.between(0, 10_000).all()
    means = predictions.groupby("operateur").volume_prevu_fcfa.mean().to_dict()
    assert means == pytest.approx({"Alpha": 1_000, "Once": 0}, abs=150)


def test_segments_are_compact_and_deterministic(spark, data_root):
    first, second = (
        to_pandas(
            segments.sender_segments(spark, f"{data_root}/sf0.01").orderBy(
                "id_expediteur"
            )
        )
        for _ in range(2)
    )
    assert first.equals(second) and set(first.segment) == set(range(5))
    features = np.c_[
        np.log(first.nb_lignes), np.log(first.montant_moyen), first.part_inter_ville
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[first.segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == first.segment).mean() >= 0.95
    assert ((features - centroids[first.segment]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()


@pytest.mark.parametrize("amounts", [[5], [5, 5], [5, 5, 900]])
def test_fewer_than_k_sender_profiles_get_one_segment_each(spark, scratch, amounts):
    rows = [
        payment(id_expediteur=wallet, montant_fcfa=a)
        for wallet, a in enumerate(amounts)
    ]
    senders = to_pandas(segments.segment_senders(raw_table(spark, *rows), scratch))
    assert (len(senders), senders.segment.nunique()) == (
        len(amounts),
        len(set(amounts)),
    )


def test_injected_anomalies_rank_highest_with_correct_cause(spark, scratch, any_size):
    other_zone_fields = {"zone_expediteur": "Estville", "id_agent": "A2"}
    normal_rows = [payment("ordinary")] * 300 + [
        payment("ordinary", **other_zone_fields)
    ] * 100
    anomalous_rows = [
        payment("montant", montant_fcfa=90_000_000, frais_fcfa=900_000.0),
        payment("frais", frais_fcfa=900.0),
        payment("heure", datetime(2024, 1, 8, 3)),
        payment("zones", zone_beneficiaire=None),
        payment("agent", id_agent="A2"),
    ]
    scored_df = anomalies.score_anomalies(
        raw_table(spark, *normal_rows, *anomalous_rows), scratch
    )
    scores = to_pandas(scored_df).sort_values("score", ascending=False)
    assert len(scores) == 405 and scores.score.notna().all()
    assert list(scores.id_transaction[:5]) == list(scores.cause[:5])
