"""Incrementally refresh a star schema and its reports from transactions and status notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from cauriflow.functions.measures import volume
from cauriflow.functions.times import month_label
from cauriflow.plans.arrivals import arrival_periods
from cauriflow.schemas import NOTICES, TABLE_SCHEMAS
from cauriflow.sources.parquet import empty_table, read_raw, read_table
from cauriflow.sources.scratch import Scratch
from cauriflow.sources.table_set import TableSet
from cauriflow.star.maintenance import apply_deliveries
from cauriflow.star.model import Star
from cauriflow.star.publishing import publish_sql_reports, read_standard_script


def refresh_star(
    tables: TableSet,
    run: str,
    transactions: DataFrame,
    notices: DataFrame | None = None,
    reports: str | None = None,
) -> Star:
    """Atomically apply a run's transactions and notices, then publish to the `reports` path if set.

    Runs are idempotent and order-independent: the result depends only on the data ingested.
    """
    # Retry pending notices even if this run has no new ones.
    notices = (
        empty_table(tables.spark, TABLE_SCHEMAS[NOTICES])
        if notices is None
        else notices
    )
    with tables.update() as update:
        apply_deliveries(update, transactions, run, notices=notices)
    star = Star.in_tables(tables)
    if reports:
        publish_sql_reports(tables.spark, star, read_standard_script(), reports)
    return star


def star_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the star schema in batches, replay the first, and aggregate the facts.

    Returns one row per month, operator and status. The replay shows that a stale version neither
    overwrites a newer one nor reverts a settlement or cancellation.
    """
    scratch = Scratch(spark, "star-refresh")
    tables = TableSet(spark, scratch.path("star"))
    Star.in_folder(spark, data_dir).copy_to(tables)
    raw = read_raw(spark, data_dir)
    notices = read_table(spark, data_dir, NOTICES)
    period_filters = arrival_periods(
        raw.select("recu_le").union(notices.select("recu_le"))
    )
    for run_index, period_filter in enumerate(period_filters):
        refresh_star(
            tables,
            f"run-{run_index}",
            raw.where(period_filter),
            notices.where(period_filter),
        )
    star = refresh_star(
        tables, "run-0", raw.where(period_filters[0]), reports=scratch.path("reports")
    )
    month = month_label("jour").alias("annee_mois")
    return (
        star.labelled_facts()
        .groupBy(month, "nom_operateur", "statut")
        .agg(
            count("*").alias("nb_lignes"),
            count_distinct("id_transaction").alias("nb_ids"),
            volume().alias("volume_fcfa"),
        )
    )
