"""Tests for table sets, scratch directories and warehouses."""

import uuid
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, spark_partition_id

from cauriflow.errors import ConcurrentRunError, SettingError
from cauriflow.plans.cleaning import clean
from cauriflow.plans.loading import load_clean_stage
from cauriflow.schemas import FACTS, OPERATORS
from cauriflow.sources.scratch import Scratch, get_checkpoint_dir
from cauriflow.sources.table_set import TableSet
from cauriflow.sources.warehouse import (
    ADDRESS_ENV_VAR,
    CatalogWarehouse,
    connect,
    create_catalog_database,
)
from cauriflow.star.model import Star
from cauriflow.star.publishing import load_star
from cauriflow.star.reports import failure_rates
from tests.rows import collect_multiset, with_read_counter, payment, raw_table, table

SCHEMA = "month string, amount bigint"


@pytest.fixture
def tables(spark, tmp_path) -> TableSet:
    tables = TableSet(spark, str(tmp_path))
    with tables.update() as update:
        df = table(spark, SCHEMA, [("a", 1), ("b/c: d", 2), (None, 3)])
        update.replace("sums", df, col("month"))
    return tables


def test_update_overwrites_only_target_partitions(spark, tables):
    before = tables.current()
    with tables.update() as update:
        df = table(spark, SCHEMA, [("b/c: d", 9)])
        update.replace_slices("sums", df, col("month"), ["b/c: d"])
    assert collect_multiset(tables.read("sums")) == collect_multiset(
        [("a", 1), ("b/c: d", 9), (None, 3)]
    )
    assert tables.current().folders("sums")["a"] == before.folders("sums")["a"]
    assert collect_multiset(before.read("sums"), "amount") == collect_multiset(
        [(1,), (2,), (3,)]
    )


def test_failed_update_is_not_committed(spark, tables):
    with pytest.raises(ZeroDivisionError), tables.update() as update:
        update.replace("sums", table(spark, SCHEMA, []))
        raise ZeroDivisionError
    assert tables.read("sums").count() == 3
    assert len(tables.superseded_folders()) == 1


def test_concurrent_update_rejects_second_commit(spark, tables):
    with pytest.raises(ConcurrentRunError), tables.update() as stale_update:
        with tables.update() as concurrent_update:
            concurrent_update.replace("sums", table(spark, SCHEMA, [("a", 7)]))
        stale_update.replace("sums", table(spark, SCHEMA, [("a", 8)]))
    assert collect_multiset(tables.read("sums")) == collect_multiset([("a", 7)])


def test_appended_columns_are_null_in_existing_rows(spark, tables):
    with tables.update() as update:
        update.append(
            "sums", table(spark, "amount bigint, channel string", [(4, "USSD")])
        )
    assert collect_multiset(tables.read("sums"), "channel") == collect_multiset(
        [(None,)] * 3 + [("USSD",)]
    )
    assert tables.superseded_folders() == []


def test_compaction_merges_only_partitions_with_appends(spark, tables):
    with tables.update() as update:
        update.append("sums", table(spark, SCHEMA, [(None, 4)]), col("month"))
        update.notes["kept"] = True
    before = tables.current()
    tables.compact()
    after = tables.current()
    assert collect_multiset(after.read("sums")) == collect_multiset(
        before.read("sums")
    ) and after.notes == {"kept": True}
    assert [len(folders) for folders in after.folders("sums").values()] == [1, 1, 1]
    assert after.folders("sums")["a"] == before.folders("sums")["a"]


def test_auto_compaction_keeps_manifest_small_across_appends(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cauriflow.sources.table_set.FOLDERS_PER_MERGE", 3)
    tables = TableSet(spark, str(tmp_path))
    folder_counts = []
    for i in range(10):
        with tables.update() as update:
            update.append("sums", table(spark, SCHEMA, [("a", i)]), col("month"))
        folder_counts.append(len(tables.current().folders("sums")["a"]))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_multiset(tables.read("sums")) == collect_multiset(
        [("a", i) for i in range(10)]
    )


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    other_checkpoint = Scratch(spark, "neighbour").keep(spark.range(2))
    with Scratch(spark, "job") as scratch:
        checkpoint = scratch.keep(spark.range(5), largest=F.max("id"))
        scratch_dir = Path(scratch.path(""))
        assert scratch_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert (
            checkpoint.count,
            checkpoint.metrics["largest"],
            checkpoint.rows.count(),
        ) == (5, 4, 5)
    assert not scratch_dir.exists() and other_checkpoint.rows.count() == 2


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "address", [None, "", "  ", "catalog:", "somewhere", "postgresql:"]
)
def test_connect_rejects_invalid_address(spark, monkeypatch, address):
    monkeypatch.delenv(ADDRESS_ENV_VAR, raising=False)
    with pytest.raises(SettingError):
        connect(spark, address)


def test_connect_reads_address_from_env_var(spark, monkeypatch):
    monkeypatch.setenv(ADDRESS_ENV_VAR, "catalog:payments")
    assert connect(spark) == CatalogWarehouse(spark, "payments")


def test_warehouse_repr_hides_password(spark):
    # The address and password are dummy test values.
    assert "made-up" not in repr(
        connect(spark, "jdbc:postgresql://host/db?password=made-up")
    )


# These addresses and passwords are dummy test values.
@pytest.mark.parametrize(
    ("address", "url", "login"),
    [
        (
            "postgresql://ada:made-up@host/db",
            "host/db",
            {"user": "ada", "password": "made-up"},
        ),
        ("postgres://ada@[::1]:6543", "[::1]:6543/", {"user": "ada"}),
        (
            "postgresql+psycopg2://ada.b:made-up%2F@x@host:5432/db?sslmode=require",
            "host:5432/db?sslmode=require",
            {"user": "ada.b", "password": "made-up/@x"},
        ),
    ],
)
def test_postgresql_address_is_parsed_into_jdbc_url_and_credentials(
    spark, address, url, login
):
    database = connect(spark, address, connections=3)
    assert (database.url, database.options) == (f"jdbc:postgresql://{url}", login)
    assert database.connections == 3 and "made-up" not in repr(database)


@pytest.fixture(params=["parquet", "catalog", "jdbc"])
def warehouse(request, spark, tmp_path):
    """Return a warehouse for each backend. JDBC uses in-memory Derby, which ships with Spark."""
    if request.param == "parquet":
        return connect(spark, f"parquet:{tmp_path}")
    if request.param == "jdbc":
        return connect(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    return connect(spark, create_catalog_database(spark, str(tmp_path / "it's here")))


def test_warehouse_round_trips_rows_across_appends(spark, warehouse):
    dst_gap_timestamp = datetime(2024, 3, 31, 2, 30)
    df = clean(
        raw_table(
            spark,
            payment("T1", dst_gap_timestamp, motif='é🙏"\n' * 7_000),
            payment(None, montant_fcfa=2**40, operateur=None),
            payment("T3", date_heure=None),
        )
    )
    warehouse.append(df, "payments")
    warehouse.append(df, "payments")
    assert collect_multiset(warehouse.read("payments")) == collect_multiset(
        df.union(df)
    )
    assert collect_multiset(
        warehouse.read("payments", split_on="heure")
    ) == collect_multiset(df.union(df))


@pytest.mark.parametrize("warehouse", ["parquet", "catalog"], indirect=True)
def test_append_allows_new_and_missing_columns(spark, warehouse):
    warehouse.append(
        table(spark, "memo string, amount bigint", [("rent", 1)]), "payments"
    )
    warehouse.append(
        table(spark, "amount bigint, channel string", [(2, "USSD")]), "payments"
    )
    stored_rows = collect_multiset(
        warehouse.read("payments"), "amount", "memo", "channel"
    )
    assert stored_rows == collect_multiset([(1, "rent", None), (2, None, "USSD")])


def test_loaded_star_matches_source_facts_and_reports(spark, awkward_dir, warehouse):
    star = Star.in_folder(spark, awkward_dir)
    for _ in range(2):
        load_star(star, warehouse)
    loaded_star = Star.in_warehouse(warehouse)
    assert collect_multiset(loaded_star.labelled_facts()) == collect_multiset(
        star.labelled_facts()
    )
    assert collect_multiset(failure_rates(loaded_star)) == collect_multiset(
        failure_rates(star)
    )


def test_load_is_visible_only_after_commit_and_commit_is_idempotent(spark, warehouse):
    warehouse.append(spark.range(1), "numbers")
    staged_load = warehouse.prepare(spark.range(3), "numbers")
    assert warehouse.read("numbers").count() == 1
    for _ in range(2):
        warehouse.commit(staged_load, "numbers")
    assert collect_multiset(warehouse.read("numbers")) == collect_multiset(
        [(0,), (0,), (1,), (2,)]
    )


def test_commit_resumes_after_partial_file_move(spark, tmp_path):
    warehouse = connect(spark, f"parquet:{tmp_path}")
    staged_load = warehouse.prepare(spark.range(4, numPartitions=4), "numbers")
    (tmp_path / "numbers.parquet").mkdir()
    part_file = next(Path(staged_load).glob("part-*"))
    part_file.rename(tmp_path / "numbers.parquet" / part_file.name)
    warehouse.commit(staged_load, "numbers")
    assert collect_multiset(warehouse.read("numbers")) == collect_multiset(
        spark.range(4)
    )


def test_load_conforms_stage_to_existing_table_schema(spark, warehouse, tmp_path):
    warehouse.append(
        table(spark, "wallet bigint, memo string", [(1, "rent")]), "payments"
    )
    stage_df = table(
        spark, "channel string, Wallet string", [("USSD", "2"), ("app", "unknown")]
    )
    stage_df.write.parquet(f"{tmp_path}/clean")
    metrics = load_clean_stage(spark, f"{tmp_path}/clean", warehouse, "payments")
    assert metrics == {"nb_lignes_chargees": 2, "colonnes_non_chargees": ["channel"]}
    assert collect_multiset(warehouse.read("payments")) == collect_multiset(
        [(1, "rent"), (2, None), (None, None)]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "rent"), (1, "rent"), (2, ""), (None, None)]]
)
def test_load_row_count_handles_duplicates_nulls_and_empty_input(
    spark, warehouse, tmp_path, rows
):
    table(spark, "wallet bigint, memo string", rows).write.parquet(f"{tmp_path}/clean")
    for _ in range(2):
        metrics = load_clean_stage(spark, f"{tmp_path}/clean", warehouse, "payments")
        assert metrics["nb_lignes_chargees"] == len(rows)
    assert collect_multiset(warehouse.read("payments")) == collect_multiset(rows * 2)


@pytest.mark.parametrize("warehouse", ["parquet", "catalog"], indirect=True)
def test_load_scans_stage_once(spark, warehouse, monkeypatch):
    stage_df, read_counter = with_read_counter(spark.range(3))
    monkeypatch.setattr(
        "pyspark.sql.DataFrameReader.parquet", lambda reader, path: stage_df
    )
    metrics = load_clean_stage(spark, "clean", warehouse, "numbers")
    assert metrics["nb_lignes_chargees"] == read_counter.value == 3


def test_failed_star_load_preserves_existing_tables(spark, awkward_dir, warehouse):
    star = Star.in_folder(spark, awkward_dir)
    load_star(star, warehouse)
    failing_df = star.facts.withColumn(
        "statut", raise_error("unreadable").cast("string")
    )
    failing_star = Star(
        lambda name: failing_df if name == FACTS else star.read(name).limit(1)
    )
    with pytest.raises(Exception, match="unreadable"):
        load_star(failing_star, warehouse)
    for name in (FACTS, OPERATORS):
        assert warehouse.read(name).count() == star.read(name).count()


def test_outlier_keys_do_not_skew_jdbc_read_partitions(spark):
    database = connect(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    keys = [(key,) for key in [*range(320), -(10**15), 10**15, None]]
    database.append(table(spark, "day bigint", keys), "days")
    df = database.read("days", split_on="day")
    assert collect_multiset(df) == collect_multiset(keys)
    assert max(collect_multiset(df.select(spark_partition_id())).values()) <= 25
