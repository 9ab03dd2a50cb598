"""Tests for building, maintaining and publishing the star schema."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from cauriflow.functions.times import MONTH_NAMES
from cauriflow.operators.skew import salted_join
from cauriflow.plans.metrics import read_metrics
from cauriflow.plans.versions import WITHOUT_ID
from cauriflow.schemas import (
    CANCELLED,
    DATES,
    FACTS,
    FAILURE,
    NOTICES,
    OPERATORS,
    PENDING,
    REGIONS,
    SUCCESS,
    ZONES,
)
from cauriflow.sources.table_set import TableSet
from cauriflow.star import maintenance, payment_types, publishing, reports
from cauriflow.star.model import Star
from cauriflow.star.refresh import refresh_star
from tests.rows import (
    START,
    collect_multiset,
    with_read_counter,
    payment,
    raw_table,
    table,
    treat_tables_as_large,
    collect_tuples,
)


def make_star(spark, **rows: list) -> Star:
    return Star(lambda name: table(spark, name, rows.get(name, [])))


@pytest.fixture
def stored(spark, tmp_path) -> TableSet:
    """Store a star schema with two valid facts and many orphans using the next surrogate keys."""
    orphans = [("orphan", key, 20240108, key, 1, SUCCESS) for key in range(2, 300)]
    facts = [
        ("T1", 1, 20231201, 1, 5, PENDING),
        ("T2", 1, 20231101, 1, 6, SUCCESS),
        *orphans,
    ]
    days = [date(2023, 11, 1), date(2023, 12, 1)]
    rows_by_table = {
        FACTS: facts,
        OPERATORS: [(1, "Old")],
        DATES: [
            (int(f"{day:%Y%m%d}"), day.month, MONTH_NAMES[day.month - 1], day)
            for day in days
        ],
        ZONES: [(1, "Oldville", "Nord")],
    }
    tables = TableSet(spark, str(tmp_path / "star"))
    make_star(spark, **rows_by_table).copy_to(tables)
    return tables


def test_upsert_replaces_facts_and_leaves_orphans_unlabelled(spark, stored):
    november_folders = stored.current().folders(FACTS)["2311"]
    incoming_df = raw_table(
        spark, payment("T1"), payment("T3", operateur=""), payment(None)
    )
    for _ in range(2):
        maintenance.upsert_facts(stored, incoming_df, run="monday")
        facts_df = Star.in_tables(stored).labelled_facts()
        assert collect_multiset(
            facts_df, "id_transaction", "nom_operateur", "jour", "nom_zone"
        ) == collect_multiset(
            [
                ("T1", "Alpha", date(2024, 1, 8), "Nordville"),
                ("T2", "Old", date(2023, 11, 1), "Oldville"),
                ("T3", None, date(2024, 1, 8), "Nordville"),
                *[("orphan", None, None, None)] * 298,
            ]
        )
    assert stored.current().folders(FACTS)["2311"] == november_folders
    assert stored.read(WITHOUT_ID).count() == 1


def test_insert_only_partition_is_not_rewritten(spark, stored):
    (november_folder,) = stored.current().folders(FACTS)["2311"]
    late_df = raw_table(spark, payment("T3", datetime(2023, 11, 1)))
    maintenance.upsert_facts(stored, late_df, run="monday")
    assert november_folder in stored.current().folders(FACTS)["2311"]
    assert collect_multiset(
        stored.current().read(FACTS, ["2311"]), "id_transaction"
    ) == collect_multiset([("T2",), ("T3",)])


def test_upsert_checks_applied_versions_before_within_and_after_batch_window(
    spark, tmp_path, any_size
):
    tables = TableSet(spark, str(tmp_path))

    def upsert_batch(amount: int, **arrival_days: int | None) -> dict[str, int]:
        rows = [
            payment(txn_id, montant_fcfa=amount, recu_le=day and datetime(2024, 2, day))
            for txn_id, day in arrival_days.items()
        ]
        maintenance.upsert_facts(tables, raw_table(spark, *rows), f"run-{amount}")
        facts = collect_tuples(tables.read(FACTS), "id_transaction", "montant_fcfa")
        assert len(facts) == 6
        return dict(facts)

    upsert_batch(2, A=1, B=3, C=4, D=5, E=9, F=None)
    assert upsert_batch(1, A=3, B=3, C=5, D=5, E=4) == dict(
        A=1, B=2, C=1, D=2, E=2, F=2
    )
    assert upsert_batch(3, A=None, F=None) == dict(A=1, B=2, C=1, D=2, E=2, F=3)
    assert tables.read(maintenance.APPLIED_VERSIONS).count() == 9


def test_unmatched_notices_are_deferred_and_stale_notices_are_ignored(spark, stored):
    def apply_notices(*notices: tuple) -> dict[str, str]:
        rows = [
            (*notice, datetime(2024, 1, notice[0]), datetime(2024, 2, 1))
            for notice in notices
        ]
        maintenance.merge_statuses(stored, table(spark, NOTICES, rows))
        return dict(collect_tuples(stored.read(FACTS), "id_transaction", "statut"))

    assert (
        apply_notices((5, "T1", SUCCESS), (6, "T3", CANCELLED), (7, "T1", ""))["T1"]
        == SUCCESS
    )
    assert collect_tuples(
        stored.read(maintenance.PENDING_NOTICES), "id_transaction"
    ) == [("T3",)]

    maintenance.upsert_facts(stored, raw_table(spark, payment("T3")), run="monday")
    statuses = apply_notices((4, "T1", FAILURE))
    assert (statuses["T1"], statuses["T2"], statuses["T3"]) == (
        SUCCESS,
        SUCCESS,
        CANCELLED,
    )
    assert stored.read(maintenance.PENDING_NOTICES).isEmpty()


def test_upsert_retry_preserves_cancellations_and_corrections(spark, stored):
    def get_amount_and_status() -> list[tuple]:
        facts_df = stored.read(FACTS).where("id_transaction = 'T1'")
        return collect_tuples(facts_df, "montant_fcfa", "statut")

    initial_df = raw_table(spark, payment("T1"))
    issued_at = datetime(2024, 2, 1)
    maintenance.upsert_facts(stored, initial_df, "first")
    cancellation_df = table(
        spark, NOTICES, [(1, "T1", CANCELLED, issued_at, issued_at)]
    )
    maintenance.merge_statuses(stored, cancellation_df)
    maintenance.upsert_facts(stored, initial_df, "first")
    assert get_amount_and_status() == [(1_000, CANCELLED)]
    maintenance.upsert_facts(
        stored, raw_table(spark, payment("T1", issued_at, montant_fcfa=7)), "fix"
    )
    maintenance.upsert_facts(stored, initial_df, "first")
    assert get_amount_and_status() == [(7, CANCELLED)]


def test_large_batch_shuffles_only_candidate_facts(spark, tmp_path, monkeypatch):
    def spy_salted_join(rows, *args):
        shuffled_counts.append(rows.count())
        return salted_join(rows, *args)

    shuffled_counts = []
    tables = TableSet(spark, str(tmp_path))
    facts = [(f"T{i}", 1, 20231201, 1, 5, PENDING) for i in range(5_000)]
    make_star(spark, **{FACTS: facts}).copy_to(tables)
    treat_tables_as_large(monkeypatch)
    monkeypatch.setattr("cauriflow.operators.joins.salted_join", spy_salted_join)
    notices_df = table(spark, NOTICES, [(1, "T2", CANCELLED, START, START)])
    star = refresh_star(tables, "monday", raw_table(spark, payment("T1")), notices_df)
    history_df = maintenance.with_status_history(star.facts)
    assert collect_multiset(
        history_df, "montant_fcfa", "ancien_statut", "statut"
    ) == collect_multiset(
        [
            (1_000, SUCCESS, SUCCESS),
            (5, PENDING, CANCELLED),
            *[(5, PENDING, PENDING)] * 4_998,
        ]
    )
    assert 0 < sum(shuffled_counts) < 100


def test_bloom_filter_false_positives_leave_facts_unchanged(spark, stored, monkeypatch):
    treat_tables_as_large(monkeypatch)
    monkeypatch.setattr("cauriflow.operators.sieve.MAX_WORDS", 1)
    november_folders = stored.current().folders(FACTS)["2311"]
    txn_ids = ["T1", *(f"N{i}" for i in range(999))]
    notices_df = table(
        spark,
        NOTICES,
        [(*pair, CANCELLED, START, START) for pair in enumerate(txn_ids)],
    )
    star = refresh_star(
        stored, "monday", raw_table(spark, *map(payment, txn_ids)), notices_df
    )
    assert collect_multiset(star.facts, "id_transaction", "statut") == collect_multiset(
        [
            *((txn_id, CANCELLED) for txn_id in txn_ids),
            ("T2", SUCCESS),
            *[("orphan", SUCCESS)] * 298,
        ]
    )
    assert stored.current().folders(FACTS)["2311"] == november_folders


def test_in_order_batch_skips_version_comparison_scan(spark, stored):
    maintenance.upsert_facts(stored, raw_table(spark, payment("T1")), "monday")
    incoming_df, read_counter = with_read_counter(
        raw_table(spark, payment("T1", datetime(2024, 1, 9)))
    )
    maintenance.upsert_facts(stored, incoming_df, "tuesday")
    # One scan each for arrival times, versions and rows without an ID.
    assert read_counter.value == 3


def test_refresh_writes_each_fact_once_and_retry_writes_none(spark, stored, tmp_path):
    txn_ids = ["T1", "T2", "T3"]
    notices_df = table(
        spark,
        NOTICES,
        [(*pair, CANCELLED, START, START) for pair in enumerate(txn_ids)],
    )
    incoming_df = raw_table(spark, payment("T1", datetime(2023, 11, 1)), payment("T3"))
    facts_dir = tmp_path / "star" / FACTS
    existing_files = set(facts_dir.rglob("*.parquet"))
    refresh_star(stored, "monday", incoming_df, notices_df)
    refresh_star(stored, "monday", incoming_df)
    written_df = spark.read.parquet(
        *map(str, set(facts_dir.rglob("*.parquet")) - existing_files)
    )
    assert collect_multiset(written_df, "id_transaction", "statut") == collect_multiset(
        [(txn_id, CANCELLED) for txn_id in txn_ids]
    )


def test_refresh_preserves_null_and_duplicate_ids_and_retries_pending_notices(
    spark, tmp_path, any_size
):
    txn_ids = [None, None, "", "settled", "settled", "replaced", "replaced", "both"]
    tables = TableSet(spark, str(tmp_path))
    make_star(
        spark, **{FACTS: [(txn_id, 1, None, 1, 5, None) for txn_id in txn_ids]}
    ).copy_to(tables)
    notice_keys = enumerate(
        [None, "", "settled", "settled", "both", "new", "late", "never"]
    )
    notices_df = table(
        spark, NOTICES, [(*pair, CANCELLED, START, START) for pair in notice_keys]
    )
    incoming_rows = map(payment, [None, "", "replaced", "both", "new", "new"])
    refresh_star(tables, "monday", raw_table(spark, *incoming_rows), notices_df)
    star = refresh_star(
        tables, "tuesday", raw_table(spark, payment("late", recu_le=None))
    )

    history_df = maintenance.with_status_history(star.facts)
    assert collect_multiset(
        history_df, "id_transaction", "montant_fcfa", "ancien_statut", "statut"
    ) == collect_multiset(
        [
            *((txn_id, 5, None, None) for txn_id in (None, None, "")),
            *[("settled", 5, None, CANCELLED)] * 2,
            ("replaced", 1_000, SUCCESS, SUCCESS),
            *(
                (txn_id, 1_000, SUCCESS, CANCELLED)
                for txn_id in ("both", "new", "late")
            ),
        ]
    )
    applied_df = tables.read(maintenance.APPLIED_NOTICES)
    assert collect_multiset(applied_df, "id_transaction") == collect_multiset(
        [("settled",), ("both",), ("new",), ("late",)]
    )
    assert collect_tuples(
        tables.read(maintenance.PENDING_NOTICES), "id_transaction"
    ) == [("never",)]
    assert tables.read(WITHOUT_ID).count() == 2


def test_initial_refresh_with_empty_input_returns_empty_star(spark, tmp_path):
    star = refresh_star(TableSet(spark, str(tmp_path)), "monday", raw_table(spark))
    assert star.labelled_facts().isEmpty()


def test_repeated_type_backfill_preserves_surrogate_keys(spark, stored):
    payment_types.backfill_types(stored, raw_table(spark, payment("T1")))
    facts_before = collect_multiset(stored.read(FACTS))
    types_before = collect_multiset(stored.read(payment_types.TYPES))
    payment_types.backfill_types(
        stored, raw_table(spark, payment("T9", type_transaction="New"))
    )
    assert (
        collect_multiset(stored.read(FACTS)) == facts_before
        and collect_multiset(stored.read(payment_types.TYPES)) > types_before
    )
    assert len(collect_multiset(stored.read(payment_types.TYPES), "id_type")) == 3


def test_deduplication_records_removed_row_metrics(spark, tmp_path):
    duplicate_row = ("T1", 1, None, 1, 5, None)
    null_id_row = (None, 1, 1, 1, 7, SUCCESS)
    facts_df = table(spark, FACTS, [duplicate_row] * 3 + [null_id_row] * 2)
    deduplicated_df = maintenance.repair_duplicates(facts_df, str(tmp_path))
    assert collect_multiset(deduplicated_df) == collect_multiset(
        [(*duplicate_row, 3), (*null_id_row, 1), (*null_id_row, 1)]
    )
    metrics = read_metrics(spark, str(tmp_path))
    assert metrics == {"nb_lignes_retirees": 2, "volume_retire_fcfa": 10}


def test_top_zones_breaks_ties_by_name_and_computes_share_of_grand_total(spark):
    amounts = [None, *range(20, 12, -1), 4, 4, 4]
    rows_by_table = {
        FACTS: [
            ("T", 1, 1, key, amount, SUCCESS) for key, amount in enumerate(amounts)
        ],
        ZONES: [(key, f"Z{30 - key}", None) for key in range(12)],
    }
    top_zones = collect_tuples(
        reports.top_zones(make_star(spark, **rows_by_table)),
        "nom_zone",
        "part_volume_pct",
    )
    assert (len(top_zones), top_zones[0], top_zones[-1]) == (
        10,
        ("Z30", None),
        ("Z19", 2.78),
    )


def test_sql_reports_match_dataframe_reports(spark, awkward_dir, tmp_path):
    star = Star.in_folder(spark, awkward_dir)
    for _ in range(2):
        script = publishing.read_standard_script()
        published_reports = publishing.publish_sql_reports(
            spark, star, script, str(tmp_path)
        )
    assert len(published_reports) == 5
    for name, actual_df in published_reports.items():
        expected_df = getattr(reports, name)(spark, awkward_dir)
        assert (actual_df.dtypes, collect_multiset(actual_df)) == (
            expected_df.dtypes,
            collect_multiset(expected_df),
        )


def test_statements_are_split_outside_comments_and_quotes():
    script = (
        "-- it's; here\nSELECT ';' /* ; */;\n-- name: second\nSELECT `a;b`;\n-- the end"
    )
    statements = publishing.parse_named_statements(script)
    assert list(statements) == ["statement_1", "second"]
    assert statements["second"].endswith("SELECT `a;b`")


def test_invalid_statement_prevents_publishing_any_report(spark, tmp_path):
    script = "SELECT * FROM dim_zone; SELECT no_such_column FROM dim_zone"
    with pytest.raises(AnalysisException):
        publishing.publish_sql_reports(spark, make_star(spark), script, str(tmp_path))
    assert not any(tmp_path.iterdir())
