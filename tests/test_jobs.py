"""Tests for the job registry and the CLI."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from cauriflow.cli import main
from cauriflow.jobs import JOB_PACKAGES, get_all_jobs, discover_jobs, get_job_summary
from cauriflow.schemas import (
    CANCELLED,
    DATES,
    FACTS,
    INVESTIGATIONS,
    NOTICES,
    OPERATORS,
    RAW,
    REGIONS,
)
from cauriflow.sources.parquet import table_path
from cauriflow.sources.warehouse import ADDRESS_ENV_VAR, create_catalog_database
from tests.rows import payment, raw_table, table, collect_tuples

DELIVERY_CSV = """\
id_transaction,date_heure,operateur,montant_fcfa,frais_fcfa,zone_expediteur,statut
T1,2024-01-05 10:00:00,Alpha,3000,30,Nordville,Succès
T2,2024-02-06 11:00:00,Béta,1000,,Sudville,Succès
T3,2024-02-07 12:00:00,Béta,-5,0,Sudville,Succès
"""


def test_list_jobs_shows_each_job_once_with_summary(capsys):
    assert len(get_all_jobs()) == sum(
        len(discover_jobs(package)) for package in JOB_PACKAGES
    )
    main(["list-jobs"])
    output = capsys.readouterr().out
    assert all(
        name in output and get_job_summary(job) in output
        for name, job in get_all_jobs().items()
    )


def test_run_prints_or_writes_job_output(spark, awkward_dir, tmp_path, capsys):
    main(["run", "quality_checks", awkward_dir])
    assert "id_unique" in capsys.readouterr().out
    main(["run", "quality_checks", awkward_dir, "--output", f"{tmp_path}/checks"])
    assert spark.read.parquet(f"{tmp_path}/checks").count() == 5


def test_missing_warehouse_address_exits_with_error(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(ADDRESS_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=ADDRESS_ENV_VAR):
        main(
            [
                "daily",
                *(
                    f"--{name}={tmp_path}/{name}"
                    for name in ("source", "stages", "report")
                ),
            ]
        )


def test_cli_runs_end_to_end_from_csv_to_reports(spark, tmp_path, monkeypatch, capsys):
    def run_cli(command: str, *args: str, **paths: str) -> None:
        main(
            [
                command,
                *args,
                *(f"--{option}={tmp_path}/{path}" for option, path in paths.items()),
            ]
        )

    monkeypatch.setenv(
        ADDRESS_ENV_VAR, create_catalog_database(spark, f"{tmp_path}/warehouse")
    )
    (tmp_path / "day.csv").write_text(DELIVERY_CSV, encoding="utf-8")
    table(spark, REGIONS, [("Nordville", "Nord")]).write.parquet(f"{tmp_path}/regions")
    raw_table(spark, payment("T4", montant_fcfa=4_000)).write.parquet(
        f"{tmp_path}/further"
    )
    issued_at = datetime(2024, 3, 1)
    table(spark, NOTICES, [(1, "T1", CANCELLED, issued_at, issued_at)]).write.parquet(
        f"{tmp_path}/avis"
    )

    run_cli(
        "daily",
        "--run-time=2024-02-08",
        source="day.csv",
        stages="stages",
        report="day.json",
    )
    assert json.loads((tmp_path / "day.json").read_text())["nb_anomalies"] == 1
    run_cli("load", "--connections=2", stage="stages/clean")
    run_cli("ingest", source="day*.csv", folder="ingested")
    run_cli("build-star", transactions="further", regions="regions", star="star")
    run_cli("upsert-facts", "--run=day", transactions="stages/clean", star="star")
    run_cli("merge-statuses", notices="avis", star="star")
    run_cli("sql-reports", star="star", output="reports")
    for _ in range(2):
        run_cli("load-star", star="star")
    run_cli("export", output="snapshot")

    shares_df = spark.read.parquet(f"{tmp_path}/reports/operator_market_share")
    assert dict(collect_tuples(shares_df, "nom_operateur", "part_marche_pct")) == {
        "Alpha": 80,
        "Béta": 20,
    }
    assert len(list((tmp_path / "snapshot").glob("annee_mois=*"))) == 2
    assert spark.read.parquet(f"{tmp_path}/snapshot").count() == 3
    capsys.readouterr()
    run_cli("superseded", folder="star")
    rewritten_tables = {
        Path(folder).parent.name for folder in capsys.readouterr().out.splitlines()
    }
    assert rewritten_tables == {FACTS, OPERATORS, DATES}


def test_streaming_job_consumes_delivered_rows(spark, tmp_path):
    raw_table(spark, payment(), payment()).write.parquet(f"{tmp_path}/rows")
    feed_arg = f"--feed={tmp_path}/feed"
    folder_arg = f"--folder={tmp_path}/job"
    main(["deliver", f"--rows={tmp_path}/rows", feed_arg, "--sent-until=2024-02-01"])
    main(["stream", "sender-sessions", feed_arg, folder_arg])
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/job/sessions"), "nb_lignes"
    ) == [(2,)]
    with pytest.raises(SystemExit, match="--regions"):
        main(["stream", "star-load", feed_arg, folder_arg])


@pytest.mark.parametrize(
    ("kind", "column"), [("failure", "probabilite"), ("fraud", "score")]
)
def test_train_and_score_use_given_model_path(
    spark, awkward_dir, tmp_path, kind, column
):
    common_args = [
        kind,
        f"--transactions={table_path(awkward_dir, RAW)}",
        f"--model={tmp_path}/model",
    ]
    main(["train", *common_args, f"--cases={table_path(awkward_dir, INVESTIGATIONS)}"])
    main(["score", *common_args, f"--output={tmp_path}/scores"])
    scores = [
        score
        for (score,) in collect_tuples(spark.read.parquet(f"{tmp_path}/scores"), column)
    ]
    assert 0 <= min(scores) < max(scores) <= 1
