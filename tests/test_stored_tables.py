"""Tests for tables persisted across runs: batches, current versions and the monthly summary."""

import re
from datetime import date, datetime

import pytest

from cauriflow.plans import batches, versions
from cauriflow.plans.cleaning import clean
from cauriflow.quality import gate
from cauriflow.schemas import FAILURE, PENDING, SUCCESS
from cauriflow.sources.parquet import read_raw, write_table
from cauriflow.sources.table_set import TableSet
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    collect_multiset,
    with_read_counter,
    payment,
    raw_table,
    collect_tuples,
)

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 10) for month in (1, 2, 3))


def test_batch_reload_overwrites_only_that_batch(spark, tmp_path):
    def load_payments(*payments: dict) -> None:
        batches.load_batches(clean(raw_table(spark, *payments)), str(tmp_path))

    load_payments(
        payment("T1", JANUARY), payment("T1", JANUARY), payment("T2", FEBRUARY)
    )
    load_payments(payment("T3", FEBRUARY))
    stored_df = spark.read.parquet(str(tmp_path))
    assert collect_multiset(stored_df, "id_transaction") == collect_multiset(
        [("T1",), ("T1",), ("T3",)]
    )


def test_compaction_preserves_rows_and_splits_duplicate_heavy_month(
    spark, awkward_dir, tmp_path
):
    stage_df = write_table(
        clean(read_raw(spark, awkward_dir)), str(tmp_path / "stage")
    ).rows
    tables = TableSet(spark, str(tmp_path / "months"))
    batches.compact_by_month(stage_df, tables, rows_per_file=200)
    assert collect_multiset(tables.read(batches.CLEAN_BY_MONTH)) == collect_multiset(
        stage_df
    )
    assert (
        len(tables.current().read(batches.CLEAN_BY_MONTH, ["2024-03"]).inputFiles()) > 2
    )

    batches.compact_by_month(tables.read(batches.CLEAN_BY_MONTH), tables)
    assert collect_multiset(tables.read(batches.CLEAN_BY_MONTH)) == collect_multiset(
        stage_df
    )
    assert (
        len(tables.current().read(batches.CLEAN_BY_MONTH, ["2024-03"]).inputFiles())
        == 1
    )


def test_compaction_uses_one_task_per_file(spark, tmp_path):
    rows = [payment(at=datetime(2024, month, 10)) for month in range(1, 13)] * 200
    stage_df = write_table(clean(raw_table(spark, *rows)), str(tmp_path / "stage")).rows
    tables = TableSet(spark, str(tmp_path / "months"))
    batches.compact_by_month(stage_df, tables, rows_per_file=100)
    files = tables.read(batches.CLEAN_BY_MONTH).inputFiles()
    task_ids = {re.search(r"/part-(\d+)", path)[1] for path in files}
    assert len(files) == len(task_ids) == 24


def test_compaction_splits_by_bytes_and_respects_min_rows_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MIN_ROWS_PER_FILE", 50)
    widths = {JANUARY: 1, FEBRUARY: 1_000, MARCH: 10_000}
    rows = [
        payment(at=timestamp, motif="x" * width) for timestamp, width in widths.items()
    ] * 200
    stage_df = write_table(clean(raw_table(spark, *rows)), str(tmp_path / "stage")).rows
    tables = TableSet(spark, str(tmp_path / "months"))
    batches.compact_by_month(stage_df, tables, bytes_per_file=100_000)
    monthly_dfs = [
        tables.current().read(batches.CLEAN_BY_MONTH, [f"{timestamp:%Y-%m}"])
        for timestamp in widths
    ]
    assert [len(df.inputFiles()) for df in monthly_dfs] == [1, 3, 4]
    assert collect_multiset(tables.read(batches.CLEAN_BY_MONTH)) == collect_multiset(
        stage_df
    )


def test_compaction_job_returns_monthly_statistics(spark, awkward_dir):
    expected = run_sql(
        """SELECT strftime(try_strptime(date_heure, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS annee_mois,
                  count(*) AS nb_lignes, sum(montant_fcfa)::BIGINT AS volume_fcfa,
                  count(DISTINCT recu_le::DATE) AS nb_lots, 1::BIGINT AS nb_fichiers
           FROM transactions_brutes WHERE montant_fcfa > 0 GROUP BY ALL""",
        awkward_dir,
    )
    assert_same_rows(batches.clean_stage_compaction(spark, awkward_dir), expected)


@pytest.mark.parametrize("order", ["abca", "cbab"])
def test_upsert_keeps_latest_version_regardless_of_run_order(spark, tmp_path, order):
    runs = {
        "a": [
            payment("T1", JANUARY, statut=PENDING),
            payment("T2", JANUARY),
            payment(None),
        ],
        "b": [
            payment("T1", FEBRUARY, statut=None),
            payment("T3", FEBRUARY),
            payment(""),
        ],
        "c": [
            payment("T1", FEBRUARY, montant_fcfa=7),
            payment("T2", MARCH, montant_fcfa=0),
        ],
    }
    tables = TableSet(spark, str(tmp_path))
    for run_id in order:
        versions.upsert_transactions(tables, raw_table(spark, *runs[run_id]), run_id)
    current_df = tables.read(versions.CURRENT)
    assert collect_multiset(
        current_df, "id_transaction", "statut", "montant_fcfa"
    ) == collect_multiset(
        [("T1", SUCCESS, 7), ("T2", SUCCESS, 1_000), ("T3", SUCCESS, 1_000)]
    )
    assert len(current_df.columns) == 20
    assert tables.read(versions.WITHOUT_ID).count() == 2


def make_valid_payments(prefix: str, count: int, timestamp: datetime) -> list[dict]:
    return [payment(f"{prefix}{i}", timestamp) for i in range(count)]


def test_upsert_scans_input_once_for_ids_and_once_for_rows(spark, tmp_path):
    rows = [*make_valid_payments("T", 98, JANUARY), payment("T1", MARCH), payment(None)]
    incoming_df, read_counter = with_read_counter(raw_table(spark, *rows))
    versions.upsert_transactions(TableSet(spark, str(tmp_path)), incoming_df, "monday")
    assert read_counter.value == 2 * len(rows)


def test_hot_key_is_written_once_despite_later_inserts_into_partition(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    versions.upsert_transactions(
        tables, raw_table(spark, *[payment("T1")] * 100), "monday"
    )
    versions.upsert_transactions(tables, raw_table(spark, payment("T2")), "tuesday")
    written_df = spark.read.parquet(
        str(tmp_path / versions.CURRENT), recursiveFileLookup=True
    )
    assert collect_multiset(written_df, "id_transaction") == collect_multiset(
        [("T1",), ("T2",)]
    )


@pytest.mark.parametrize("others", [0, 200])
def test_upsert_handles_edge_cases_regardless_of_batch_size(
    spark, tmp_path, others, any_size
):
    tables = TableSet(spark, str(tmp_path))
    first_batch = [
        payment("moved", JANUARY),
        payment("kept", MARCH),
        *[payment("copied", MARCH)] * 2,
    ]
    second_batch = [
        payment("moved", FEBRUARY, statut=None, motif="a"),
        payment("moved", FEBRUARY, statut="", motif="b"),
        payment("kept", JANUARY, motif="older"),
        *[payment(None, frais_fcfa=float("inf"))] * 2,
        payment("", frais_fcfa=None),
        payment(None, montant_fcfa=0),
    ]
    runs = {
        "empty": raw_table(spark),
        "first": raw_table(
            spark, *first_batch, *make_valid_payments("A", others, MARCH)
        ).selectExpr("*", "'USSD' AS `canal.v2`"),
        "second": raw_table(
            spark, *second_batch, *make_valid_payments("B", others, MARCH)
        ),
    }
    for run_id, incoming_df in runs.items():
        versions.upsert_transactions(tables, incoming_df, run_id)

    current_df = tables.read(versions.CURRENT)
    assert collect_multiset(
        current_df, "id_transaction", "mois", "motif", "`canal.v2`"
    ) == collect_multiset(
        [
            ("moved", 2, "b", None),
            ("kept", 3, None, "USSD"),
            ("copied", 3, None, "USSD"),
            *((f"A{i}", 3, None, "USSD") for i in range(others)),
            *((f"B{i}", 3, None, None) for i in range(others)),
        ]
    )
    assert set(tables.current().folders(versions.CURRENT)) == {"2024-02", "2024-03"}
    missing_id_df = tables.read(versions.WITHOUT_ID)
    assert collect_multiset(
        missing_id_df, "id_transaction", "frais_fcfa"
    ) == collect_multiset([(None, None)] * 2 + [(None, 0)])
    assert missing_id_df.columns == current_df.columns


def test_correction_moves_transaction_and_recomputes_only_affected_months(
    spark, tmp_path
):
    tables = TableSet(spark, str(tmp_path))
    initial_df = raw_table(spark, payment("T1", JANUARY), payment("T2", MARCH))
    correction_df = raw_table(spark, payment("T1", FEBRUARY, statut=FAILURE))
    versions.refresh_monthly_summary(tables, initial_df)
    march_folders = tables.current().folders(versions.MONTHLY_SUMMARY)["2024-03"]

    assert versions.refresh_monthly_summary(tables, correction_df) == {
        "2024-01",
        "2024-02",
    }
    assert versions.refresh_monthly_summary(tables, correction_df) <= {"2024-02"}
    assert collect_multiset(tables.read(versions.MONTHLY_SUMMARY)) == collect_multiset(
        [("2024-02", "Alpha", 1, 1, 0), ("2024-03", "Alpha", 1, 0, 1_000)]
    )
    assert (
        tables.current().folders(versions.MONTHLY_SUMMARY)["2024-03"] == march_folders
    )


def test_quality_gate_holds_failed_batch_until_redelivery(spark, tmp_path, scratch):
    tables = TableSet(spark, str(tmp_path))

    def make_batch(timestamp: datetime, valid_count: int) -> list[dict]:
        return [payment(at=timestamp)] * valid_count + [
            payment(at=timestamp, montant_fcfa=None)
        ]

    def get_row_counts() -> list[int]:
        return [
            tables.read(name).count()
            for name in (gate.PUBLISHED, gate.HELD, gate.QUARANTINED)
        ]

    raw_df = raw_table(spark, *make_batch(JANUARY, 49), *make_batch(FEBRUARY, 48))
    results_df = gate.gate_batches(raw_df, tables, scratch).orderBy("jour_lot")
    assert collect_tuples(results_df, "jour_lot", "taux_anomalies_pct", "publie") == [
        (date(2024, 1, 10), 2.0, True),
        (date(2024, 2, 10), 2.04, False),
    ]
    assert get_row_counts() == [49, 48, 2]
    assert collect_multiset(
        tables.read(gate.QUARANTINED), "raison"
    ) == collect_multiset([("montant_absent",)] * 2)

    gate.gate_batches(raw_table(spark, *make_batch(FEBRUARY, 60)), tables, scratch)
    assert get_row_counts() == [109, 0, 2]
