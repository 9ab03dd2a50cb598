"""Tests for CSV ingestion into the raw stage. All malformed lines are synthetic."""

from pathlib import Path

import pytest

from cauriflow.errors import DataError
from cauriflow.plans.extraction import RawStage, write_raw_stage
from cauriflow.plans.metrics import read_metrics
from cauriflow.sources.csv_lines import restore_files
from cauriflow.sources.csv_records import (
    HIDDEN_NAME,
    MISSING_VALUE_TOKENS,
    UNUSABLE_HEADER,
)
from tests.rows import collect_multiset, collect_tuples


def extract(spark, base_dir: Path, files: dict[str, str], **options) -> RawStage:
    (base_dir / "in").mkdir(exist_ok=True)
    for name, text in files.items():
        (base_dir / "in" / name).write_bytes(text.encode())
    paths = (str(base_dir / name) for name in ("in", "raw", "quarantine"))
    return write_raw_stage(spark, *paths, **options)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "a.csv": '\ufeffid_transaction,montant_fcfa,motif\r\nT1,150.0,"a ""b"", c\\"\r\n\r\nT2\r\n',
        "b.csv": 'montant_fcfa,"canal.v2",id_transaction,Statut\n-3, USSD ,T3,x\n',
        "c.csv": "id_transaction\n",
    }
    raw_df = extract(spark, tmp_path, files).rows
    columns = (
        "id_transaction",
        "montant_fcfa",
        "motif",
        "`canal.v2`",
        "statut",
        "Statut_",
    )
    assert collect_multiset(raw_df, *columns) == collect_multiset(
        [
            ("T1", 150, 'a "b", c\\', None, None, None),
            ("T2", None, None, None, None, None),
            ("T3", -3, None, " USSD ", None, "x"),
        ]
    )


def test_quoted_and_unquoted_missing_value_tokens_parse_as_null(spark, tmp_path):
    lines = [f'{token},"{token}",{token}' for token in MISSING_VALUE_TOKENS]
    text = "\n".join(["statut,montant_fcfa,frais_fcfa", *lines, " ,,", "na,,"])
    raw_df = extract(spark, tmp_path, {"a.csv": text}).rows
    assert collect_multiset(
        raw_df, "statut", "montant_fcfa", "frais_fcfa"
    ) == collect_multiset(
        [(None, None, None)] * len(lines) + [(" ", None, None), ("na", None, None)]
    )


def test_malformed_lines_are_quarantined_with_line_number_and_first_error(
    spark, tmp_path
):
    reason_by_line = {
        "x,x,": "champs_en_trop",
        '"1",2,3,4,5': "champs_en_trop",
        "12 500,x": "montant_illisible",
        "99999999999999999999,1": "montant_illisible",
        "montant_fcfa,frais_fcfa": "montant_illisible",
        "1250.5,x": "montant_fractionnaire",
        '1,"12,5"': "frais_illisible",
    }
    extract(
        spark,
        tmp_path,
        {"a.csv": "\n".join(["montant_fcfa,frais_fcfa", "", "1,2", *reason_by_line])},
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_multiset(
        quarantine_df, "num_ligne", "ligne", "raison"
    ) == collect_multiset(
        [
            (line_number, *rejection)
            for line_number, rejection in enumerate(reason_by_line.items(), start=4)
        ]
    )
    metrics = read_metrics(spark, str(tmp_path / "raw"))
    assert metrics == {"nb_lignes_rejetees": len(reason_by_line), "nb_lignes_brutes": 1}


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    amounts = [
        f"{number}.5" if number % 100 == 0 else str(number)
        for number in range(2, 3_001)
    ]
    stage = extract(session, tmp_path, {"a.csv": "\n".join(["montant_fcfa", *amounts])})
    assert stage.metrics["nb_lignes_brutes"] == 2_969
    assert collect_multiset(
        session.read.parquet(str(tmp_path / "quarantine")), "num_ligne", "ligne"
    ) == collect_multiset(
        [(number, f"{number}.5") for number in range(100, 3_001, 100)]
    )


def test_strict_mode_raises_and_preserves_previous_stage(spark, tmp_path):
    extract(spark, tmp_path, {"a.csv": "montant_fcfa\n1\n"}, strict=True)
    with pytest.raises(DataError, match="montant_illisible in line 3"):
        extract(spark, tmp_path, {"a.csv": "montant_fcfa\n2\nx\n"}, strict=True)
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "raw")), "montant_fcfa"
    ) == [(1,)]
    assert collect_tuples(extract(spark, tmp_path, {}).rows, "montant_fcfa") == [(2,)]


def test_parses_multiline_records_when_enabled(spark, tmp_path):
    text = 'motif,montant_fcfa\n"one\n""two""",5\nNA,6\n"three\nfour",x\n'
    stage = extract(spark, tmp_path, {"a.csv": text}, multiline=True)
    assert collect_multiset(
        stage.rows, "motif", "montant_fcfa", "statut"
    ) == collect_multiset([('one\n"two"', 5, None), (None, 6, None)])
    assert stage.metrics["nb_lignes_rejetees"] == 1


def read_quarantined_rows(spark, base_dir: Path) -> list[tuple]:
    quarantine_df = spark.read.parquet(f"{base_dir}/quarantine")
    rejected_rows = collect_tuples(quarantine_df, "nom_fichier", "num_ligne", "raison")
    return sorted((name.rpartition("/in/")[2], *rest) for name, *rest in rejected_rows)


def test_invalid_header_quarantines_only_affected_file(spark, tmp_path):
    def make_header(prefix: str, count: int) -> str:
        return ",".join(f"{prefix}{i}" for i in range(count))

    files = {
        "good.csv": f"montant_fcfa,{make_header('extra', 3)}\n5,a\n",
        "wide.csv": f"montant_fcfa,{make_header('c', 600)}\n6\n7\n",
        "headerless.csv": f"{make_header('v', 499)}\n8\n",
    }
    raw_df = extract(spark, tmp_path, files).rows
    assert (
        collect_tuples(raw_df, "montant_fcfa", "extra0") == [(5, "a")]
        and len(raw_df.columns) == 12
    )
    lines = [("headerless.csv", 2), ("wide.csv", 2), ("wide.csv", 3)]
    assert read_quarantined_rows(spark, tmp_path) == [
        (*line, UNUSABLE_HEADER) for line in lines
    ]


def test_hidden_csv_file_skipped_by_spark_is_reported(spark, tmp_path):
    (tmp_path / "in" / "week").mkdir(parents=True)
    files = dict.fromkeys(
        ["a.csv", "week/_d.csv", "_SUCCESS", ".partial"], "montant_fcfa\n1\n"
    )
    assert extract(spark, tmp_path, files).metrics["nb_lignes_brutes"] == 1
    assert read_quarantined_rows(spark, tmp_path) == [
        ("week/_d.csv", None, HIDDEN_NAME)
    ]
    with pytest.raises(DataError, match="_d.csv"):
        extract(spark, tmp_path, {}, strict=True)


def test_restored_lines_keep_original_file_name_and_line_number(spark, tmp_path):
    file_name = "week 1/big+50%.csv"
    archive_df = spark.range(1, 250_010).selectExpr(
        f"'{file_name}' AS nom_fichier",
        "id AS num_ligne",
        "if(id = 1, 'montant_fcfa', if(id IN (9, 250005), 'x', '1')) AS ligne",
    )
    restore_files(archive_df, str(tmp_path / "in"))
    assert len(list((tmp_path / "in").glob("*/*/part-*"))) == 2
    assert extract(spark, tmp_path, {}).metrics["nb_lignes_brutes"] == 250_006
    assert read_quarantined_rows(spark, tmp_path) == [
        (file_name, line_number, "montant_illisible") for line_number in (9, 250_005)
    ]
