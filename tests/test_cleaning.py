"""Tests for the raw-to-clean transformation and the run report."""

import json
import math
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from cauriflow.errors import DataError
from cauriflow.plans.cleaning import DERIVED_COLUMNS, clean, write_clean_stage
from cauriflow.plans.metrics import read_metrics
from cauriflow.plans.reporting import (
    compute_daily_metrics,
    publish_daily_reports,
    publish_report,
)
from cauriflow.schemas import FAILURE
from cauriflow.sources.parquet import read_raw
from tests.rows import collect_multiset, payment, raw_table, collect_tuples


def test_fills_missing_values_and_derives_columns(spark):
    raw_df = raw_table(
        spark,
        payment(
            "friday", datetime(2024, 1, 5, 23, 59, 59), montant_fcfa=800, frais_fcfa=1.0
        ),
        payment(
            "saturday",
            datetime(2024, 1, 6),
            frais_fcfa=math.nan,
            zone_expediteur="Sudville",
        ),
        payment("cut", frais_fcfa=-12.9, zone_expediteur=""),
        payment(
            "dear", frais_fcfa=1_200.0, zone_expediteur="Inconnu", zone_beneficiaire=""
        ),
        payment("undated", date_heure="2024-02-30 10:00:00", frais_fcfa=None),
        *(payment("dropped", montant_fcfa=amount) for amount in (0, -1, None)),
    )
    assert collect_tuples(
        clean(raw_df), "id_transaction", "frais_fcfa", *DERIVED_COLUMNS
    ) == [
        ("friday", 1, 23, 1, False, 799, 0.12, 1),
        ("saturday", 0, 0, 1, True, 1_000, 0.0, 0),
        ("cut", -12, 10, 1, False, 1_012, -1.2, 1),
        ("dear", 1_200, 10, 1, False, -200, 120.0, 0),
        ("undated", 0, None, None, False, 1_000, 0.0, 1),
    ]


def test_preserves_extra_columns_and_nullifies_only_empty_strings(spark):
    raw_df = raw_table(spark, payment(id_agent="", motif=" ")).withColumn(
        "canal.v2", lit("")
    )
    assert clean(raw_df).columns == [*raw_df.columns, *DERIVED_COLUMNS]
    assert collect_tuples(clean(raw_df), "id_agent", "motif", "`canal.v2`") == [
        ("SANS_AGENT", " ", None)
    ]


def test_drops_rows_with_nan_amount(spark):
    assert clean(
        raw_table(spark, payment()).withColumn("montant_fcfa", lit(math.nan))
    ).isEmpty()


def test_cleaning_is_idempotent(spark, awkward_dir):
    clean_df = clean(read_raw(spark, awkward_dir))
    assert collect_multiset(clean(clean_df)) == collect_multiset(clean_df)


def test_strict_mode_raises_on_unparseable_timestamp(spark, tmp_path):
    raw_path = str(tmp_path / "raw")
    clean_path = str(tmp_path / "clean")
    times = ("2024-01-08 10:00:00", "09/01/2024 11:30", "", None)
    raw_table(spark, *(payment(date_heure=time) for time in times)).write.parquet(
        raw_path
    )
    with pytest.raises(DataError, match="09/01/2024"):
        write_clean_stage(spark, raw_path, clean_path, strict=True)
    assert not (tmp_path / "clean").exists()

    stage = write_clean_stage(
        spark, raw_path, clean_path, strict=True, time_format="dd/MM/yyyy HH:mm"
    )
    assert collect_multiset(stage.rows, "heure") == collect_multiset(
        [(10,), (11,), (None,), (None,)]
    )
    assert read_metrics(spark, clean_path) == {
        "nb_lignes_propres": 4,
        "nb_colonnes": 20,
    }


def test_out_of_range_fee_is_not_treated_as_missing(spark, tmp_path):
    raw_df = raw_table(
        spark, *(payment(frais_fcfa=fee) for fee in (math.inf, -1e19, math.nan, None))
    )
    assert collect_tuples(clean(raw_df), "frais_fcfa") == [(None,), (None,), (0,), (0,)]
    raw_df.write.parquet(f"{tmp_path}/raw")
    with pytest.raises(DataError, match="frais_fcfa"):
        write_clean_stage(spark, f"{tmp_path}/raw", f"{tmp_path}/clean", strict=True)


def test_report_overwrites_previous_file_with_indented_json(spark, tmp_path):
    path = tmp_path / "report.json"
    all_failed_report = publish_report(
        raw_table(spark, payment(statut=FAILURE)), str(path)
    )
    assert list(all_failed_report.values())[1:] == [1, 1, 0, 0, 0.0, None]

    rows = [payment(montant_fcfa=amount) for amount in (1, 2, 0)] + [
        payment(statut="succès")
    ]
    publish_report(raw_table(spark, *rows), str(path), datetime(2024, 8, 1, 6))
    expected = {
        "date_generation": "2024-08-01 06:00",
        "nb_lignes_brutes": 4,
        "nb_lignes_propres": 3,
        "nb_anomalies": 1,
        "volume_total_fcfa": 3,
        "taux_succes_pct": 66.7,
        "montant_moyen_fcfa": 1,
    }
    assert path.read_text() == json.dumps(expected, indent=2)


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    def backfill(*days: int) -> None:
        raw_df = raw_table(spark, *(payment(at=datetime(2024, 1, day)) for day in days))
        publish_daily_reports(compute_daily_metrics(raw_df), str(tmp_path))

    backfill(1, 2)
    backfill(2, 2)
    reports = [
        json.loads(file.read_text()) for file in sorted(tmp_path.glob("jour=*/part-*"))
    ]
    counts = [(report["jour"], report["nb_lignes_brutes"]) for report in reports]
    assert counts == [("2024-01-01", 1), ("2024-01-02", 2)]
