"""Micro-batch tests for streaming jobs. Each run restarts from the checkpoint."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from cauriflow.schemas import (
    FACTS,
    NOTICES,
    OPERATORS,
    RAW,
    REGIONS,
)
from cauriflow.streaming import ingestion
from cauriflow.streaming.job import StreamJob, await_all
from tests.rows import START, collect_multiset, table, collect_tuples


def after(**offset: float) -> datetime:
    return START + timedelta(**offset)


def stop(batch_id: int) -> None:
    raise InterruptedError


@pytest.fixture
def job(spark, tmp_path) -> StreamJob:
    return StreamJob(spark, str(tmp_path / "job"))


def test_each_csv_file_is_ingested_once(job, tmp_path):
    landing_dir = tmp_path / "deliveries"
    landing_dir.mkdir()

    def ingest() -> int:
        await_all(ingestion.start_csv_ingestion(job, str(landing_dir)))
        return job.tables.read(ingestion.CLEAN_STAGE).count()

    (landing_dir / "a.csv").write_text("montant_fcfa\n1\n1\n0\nx\n")
    assert ingest() == 2
    (landing_dir / "b.csv").write_text("canal,montant_fcfa\nUSSD,2\n")
    assert (ingest(), ingest()) == (3, 3)
    stage_df = job.tables.read(ingestion.CLEAN_STAGE)
    assert collect_multiset(stage_df, "montant_fcfa", "canal") == collect_multiset(
        [(1, None), (1, None), (2, "USSD")]
    )
    assert collect_tuples(
        job.tables.read(ingestion.QUARANTINE), "num_ligne", "ligne"
    ) == [(5, "x")]


def backdate(*files: Path) -> None:
    month_ago = (datetime.now() - timedelta(days=30)).timestamp()
    for file in files:
        os.utime(file, (month_ago, month_ago))


def test_backdated_file_is_ingested_once_and_hidden_file_is_quarantined_once(
    job, tmp_path
):
    landing_dir = tmp_path / "deliveries"
    landing_dir.mkdir()
    for amount, filename in enumerate(["a.csv", "old.csv", "_d.csv", "c.csv"], start=1):
        (landing_dir / filename).write_text(f"montant_fcfa\n{amount}\n")
        if filename == "old.csv":
            backdate(landing_dir / filename)
        await_all(
            ingestion.start_csv_ingestion(job, str(landing_dir), bytes_per_batch=1)
        )
    assert collect_multiset(
        job.tables.read(ingestion.CLEAN_STAGE), "montant_fcfa"
    ) == collect_multiset([(1,), (2,), (4,)])
    assert collect_tuples(job.tables.read(ingestion.QUARANTINE), "raison") == [
        ("nom_masque",)
    ]
