"""Incremental upserts that keep the latest version of each transaction as corrections arrive."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, count, count_if, when

from cauriflow.functions.columns import quoted
from cauriflow.functions.measures import has_id, is_failure, is_success, total, volume
from cauriflow.functions.times import month_label, month_start
from cauriflow.operators.joins import Measured, lookup_join
from cauriflow.operators.ranking import ROWS_PER_SORT, max_row_per_key
from cauriflow.operators.skew import NO_HOT_KEYS, HotKeys
from cauriflow.plans.arrivals import arrival_periods
from cauriflow.plans.cleaning import clean, filter_valid_times
from cauriflow.session import parallelism
from cauriflow.sources.parquet import read_raw, read_raw_stage
from cauriflow.sources.scratch import Scratch
from cauriflow.sources.table_set import TableSet, Update

CURRENT = "transactions_courantes"
WITHOUT_ID = "lignes_sans_id"
CONTRIBUTIONS = "contributions"
MONTHLY_SUMMARY = "resume_mensuel"

MAX_DEFERRED_FRACTION = 0.1

_DEFERRED = "held-back"
_VERSION_ORDER = ("recu_le", "statut", "montant_fcfa", "frais_fcfa")
_CONTRIBUTION_ORDER = ("recu_le", "statut", "montant_fcfa", "date_heure", "operateur")


def semi_join_on_id(
    rows: DataFrame, others: Measured, hot: HotKeys | None = None
) -> DataFrame:
    return lookup_join(
        rows, others.select("id_transaction"), "id_transaction", "left_semi", hot
    )


def without_id_in(
    rows: DataFrame, others: Measured, hot: HotKeys | None = None
) -> DataFrame:
    return lookup_join(
        rows, others.select("id_transaction"), "id_transaction", "left_anti", hot
    )


def store_rows_without_id(
    update: Update, transactions_df: DataFrame, run: str, is_clean: bool = False
) -> None:
    """Write a run's clean rows that have no id, overwriting those from any earlier attempt."""
    missing_id_df = transactions_df.where(~has_id())
    update.replace_slices(
        WITHOUT_ID, missing_id_df if is_clean else clean(missing_id_df), run, [run]
    )


def _get_latest_versions(
    rows: DataFrame, conflicts: Measured, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by id. If the conflicting ids can be broadcast, only their rows are shuffled."""
    if not conflicts.fits_broadcast:
        return max_row_per_key(rows, ["id_transaction"], order_by)
    latest_df = max_row_per_key(
        semi_join_on_id(rows, conflicts), ["id_transaction"], order_by
    )
    return without_id_in(rows, conflicts).unionByName(latest_df)


def _should_defer_rows(incoming_ids: Measured, conflicts: Measured) -> bool:
    """Return whether to write rows with conflicting or missing ids twice to avoid a full rescan.

    A write costs as much as several reads, and deferred rows are sorted in place. Deferring is
    therefore not worthwhile for a retried run or a hot key.
    """
    row_count = incoming_ids.metrics["rows"]
    max_deferred = (
        row_count - incoming_ids.metrics["single"] + 2 * conflicts.metrics["stored"]
    )
    sort_capacity = ROWS_PER_SORT * parallelism(incoming_ids.rows.sparkSession)
    return conflicts.fits_broadcast and max_deferred <= min(
        MAX_DEFERRED_FRACTION * row_count, sort_capacity
    )


@dataclass(frozen=True)
class _MergeResult:
    """The month partitions a merge changed, and the incoming rows it skipped for having no id."""

    months: set[str]
    unidentified: DataFrame


def _merge_latest(
    update: Update,
    table: str,
    incoming_df: DataFrame,
    order_by: Sequence[str],
    time_col: str,
) -> _MergeResult:
    """Upsert each id's latest version into a table partitioned by month of non-null `time_col`.

    Conflicts (ids with several versions) are detected by comparing ids only. If there are few, one
    pass writes all other rows and defers the conflicting ones to a temporary partition, which is
    then replaced by their latest versions. Only partitions that already contain an incoming id are
    rewritten; those that only gain rows are appended to.
    """

    def read_existing(months: set[str] | None = None) -> DataFrame:
        return update.read_or_empty(table, incoming_df.schema, months)

    def select_id_and_month(rows: DataFrame) -> DataFrame:
        return rows.select("id_transaction", month_start(time_col).alias("month"))

    old_partitions = update.folders(table) if update.has(table) else {}
    with Scratch(update.spark, "merge-versions") as scratch:
        # Pre-aggregate the incoming ids so that a hot key yields one row, not one per duplicate.
        incoming_ids = scratch.keep(
            incoming_df.groupBy("id_transaction").count(),
            rows=total("count"),
            single=count_if(has_id() & (col("count") == 1)),
            unidentified=total("count", ~has_id()),
        )
        matched_ids_df = semi_join_on_id(
            select_id_and_month(read_existing()), incoming_ids, NO_HOT_KEYS
        )
        duplicate_ids_df = incoming_ids.rows.where(has_id() & (col("count") > 1)).drop(
            "count"
        )
        conflicts = scratch.keep(
            matched_ids_df.unionByName(duplicate_ids_df, allowMissingColumns=True),
            months=collect_set(month_label("month")),
            stored=count("month"),
        )
        stale_partitions = set(conflicts.metrics["months"])
        versions_df = read_existing(stale_partitions).unionByName(
            incoming_df, allowMissingColumns=True
        )
        remaining_df = incoming_df
        if _should_defer_rows(incoming_ids, conflicts):
            conflict_ids_df = broadcast(conflicts.rows.select("id_transaction"))
            is_deferred = ~has_id() | col("id_transaction").isin(conflict_ids_df)
            partition_key = when(is_deferred, _DEFERRED).otherwise(
                month_label(time_col)
            )
            update.replace_slices(table, versions_df, partition_key, stale_partitions)
            versions_df, stale_partitions = read_existing({_DEFERRED}), {_DEFERRED}
            remaining_df = versions_df.select(*map(quoted, incoming_df.columns))
        merged_df = _get_latest_versions(
            versions_df.where(has_id()), conflicts, order_by
        )
        update.replace_slices(table, merged_df, month_label(time_col), stale_partitions)
    new_partitions = update.folders(table)
    changed_months = {
        month
        for month in old_partitions | new_partitions
        if old_partitions.get(month) != new_partitions.get(month)
    }
    missing_id_df = (
        remaining_df.where(~has_id())
        if incoming_ids.metrics["unidentified"]
        else remaining_df.limit(0)
    )
    return _MergeResult(changed_months, missing_id_df)


def upsert_transactions(tables: TableSet, transactions_df: DataFrame, run: str) -> None:
    """Upsert one run's transactions into the current-version table, partitioned by arrival month.

    An existing id is only replaced by a newer version, so runs are idempotent and can be applied
    in any order.
    """
    with tables.update() as update:
        result = _merge_latest(
            update, CURRENT, clean(transactions_df), _VERSION_ORDER, "recu_le"
        )
        store_rows_without_id(update, result.unidentified, run, is_clean=True)


def refresh_monthly_summary(tables: TableSet, transactions_df: DataFrame) -> set[str]:
    """Incrementally refresh the summary per month and operator; return the recomputed months.

    Each id's current contribution is stored in a table partitioned by month. A correction may move
    an id to another month, in which case both months are recomputed.
    """
    incoming_df = filter_valid_times(transactions_df.where(has_id())).select(
        "id_transaction", *_CONTRIBUTION_ORDER
    )
    with tables.update() as update:
        result = _merge_latest(
            update, CONTRIBUTIONS, incoming_df, _CONTRIBUTION_ORDER, "date_heure"
        )
        affected_months = result.months
        summary_df = (
            update.read(CONTRIBUTIONS, affected_months)
            .groupBy(month_label("date_heure").alias("annee_mois"), "operateur")
            .agg(
                count("*").alias("nb_transactions"),
                count_if(is_failure()).alias("nb_echecs"),
                volume(is_success()).alias("volume_fcfa"),
            )
        )
        update.replace_slices(
            MONTHLY_SUMMARY, summary_df, col("annee_mois"), affected_months
        )
    return affected_months


def transactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the transactions run by run and return the current version of each.

    The current version is the one that arrived last; ties are broken by status, amount and fee, in
    that order. Rows without an id are written to a separate table.
    """
    tables = TableSet(spark, Scratch(spark, "transactions-upsert").path("tables"))
    raw_df = read_raw_stage(spark, data_dir)
    for run_index, period in enumerate(arrival_periods(raw_df)):
        upsert_transactions(tables, raw_df.where(period), run=f"run-{run_index}")
    return tables.read(CURRENT).select("id_transaction", *_VERSION_ORDER)


def monthly_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored monthly summary run by run, in arrival order, and return it.

    It holds the transaction count, failure count and successful volume per payment month and
    operator. Only the latest version of an id counts, so a correction retracts the previous one.
    """
    tables = TableSet(spark, Scratch(spark, "monthly-summary").path("tables"))
    raw_df = read_raw(spark, data_dir)
    for period in arrival_periods(raw_df):
        refresh_monthly_summary(tables, raw_df.where(period))
    return tables.read(MONTHLY_SUMMARY)
