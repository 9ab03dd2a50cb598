"""Sender analytics: retention, operator switching, volume trends and recurring payments."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    expr,
    first,
    lag,
    lead,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from cauriflow.functions.columns import alias_columns
from cauriflow.functions.measures import is_success, total
from cauriflow.functions.numeric import percent, rounded_quotient
from cauriflow.functions.times import day_of, month_label, month_number, month_start
from cauriflow.operators.joins import lookup_join
from cauriflow.operators.ordered import (
    RunningAggregate,
    amount_block,
    with_running_aggregates,
)
from cauriflow.plans.cleaning import filter_dated_successes, successes
from cauriflow.quality.times import with_repaired_times
from cauriflow.sources.parquet import read_raw
from cauriflow.sources.scratch import Scratch

MIN_RECURRENCES = 4
MIN_PERIOD_DAYS = 5
# Payments are regular if the longest gap is at most this percentage of the shortest.
MAX_GAP_PERCENT = 135


def _drop_null_senders(transactions: DataFrame) -> DataFrame:
    return transactions.where(col("id_expediteur").isNotNull())


def _aggregate_monthly_volumes(transactions: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum volume by sender and month, reducing even the busiest sender to a few rows."""
    return (
        filter_dated_successes(_drop_null_senders(transactions))
        .groupBy("id_expediteur", month_start("date_heure").alias("month"), *extra_keys)
        .agg(F.sum("montant_fcfa").alias("volume"))
    )


def _sender_month_window(start: int, end: int) -> WindowSpec:
    """Return a per-sender range window between the calendar month offsets `start` and `end`."""
    sender_window = Window.partitionBy("id_expediteur").orderBy(month_number("month"))
    return sender_window.rangeBetween(start, end)


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute active senders, retention and volume by cohort and cohort age.

    A sender's cohort is the month of their first successful payment. Senders may become inactive
    and reactivate later.
    """
    age_months = month_number("month") - month_number("first")
    cohort_activity = (
        _aggregate_monthly_volumes(transactions)
        .withColumn("first", F.min("month").over(Window.partitionBy("id_expediteur")))
        .groupBy(
            month_label("first").alias("cohorte"), age_months.alias("anciennete_mois")
        )
        .agg(count("*").alias("nb_actifs"), F.sum("volume").alias("volume_fcfa"))
    )
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("nb_actifs").over(Window.partitionBy("cohorte"))
    return cohort_activity.withColumn("taille_cohorte", cohort_size).select(
        "cohorte",
        "anciennete_mois",
        "nb_actifs",
        "taille_cohorte",
        percent("nb_actifs", "taille_cohorte").alias("retention_pct"),
        "volume_fcfa",
    )


def compute_operator_transitions(transactions: DataFrame) -> DataFrame:
    """Aggregate senders by primary operator in each month and the next (null if inactive)."""
    primary_operator = F.min(struct(-col("volume"), "operateur"))["operateur"]
    return (
        _aggregate_monthly_volumes(transactions, "operateur")
        .where(col("operateur").isNotNull())
        .repartition("id_expediteur")
        .groupBy("id_expediteur", "month")
        .agg(primary_operator.alias("operateur_avant"), F.sum("volume").alias("volume"))
        .withColumn(
            "operateur_apres", first("operateur_avant").over(_sender_month_window(1, 1))
        )
        .groupBy(
            month_label("month").alias("annee_mois"),
            "operateur_avant",
            "operateur_apres",
        )
        .agg(count("*").alias("nb_expediteurs"), F.sum("volume").alias("volume_fcfa"))
    )


def decompose_volume_growth(transactions: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in volume into five signed, additive components.

    The components are new senders, reactivated senders, expansion and contraction among retained
    senders, and churned senders. Timestamps are repaired first, and every calendar month from the
    first to the last has a row, so the changes sum to the last month's volume.
    """
    previous_volume = col("before")
    change = col("change")
    components = {
        "nouveaux_fcfa": total("volume", col("is_new")),
        "retours_fcfa": total("volume", previous_volume.isNull() & ~col("is_new")),
        "hausses_fcfa": total("change", change > 0),
        "baisses_fcfa": total("change", change < 0),
    }
    monthly = (
        _aggregate_monthly_volumes(
            with_repaired_times(transactions.where(is_success()))
        )
        .withColumns(
            {
                "before": F.sum("volume").over(_sender_month_window(-1, -1)),
                "is_new": count("*").over(
                    _sender_month_window(Window.unboundedPreceding, -1)
                )
                == 0,
                "leaves": count("*").over(_sender_month_window(1, 1)) == 0,
            }
        )
        .withColumn("change", col("volume") - previous_volume)
        .groupBy("month")
        .agg(
            total("volume").alias("volume_fcfa"),
            *alias_columns(components),
            total("volume", col("leaves")).alias("leaving"),
        )
    )
    previous_month_window = Window.orderBy(month_number("month")).rangeBetween(-1, -1)
    next_active_month = lead("month").over(Window.orderBy("month"))
    span_end = coalesce(add_months(next_active_month, -1), "month")
    metric_cols = [name for name in monthly.columns if name != "month"]
    spans = monthly.withColumn(
        "span", sequence("month", span_end, expr("INTERVAL 1 MONTH"))
    )
    filled = spans.select(
        posexplode("span").alias("idle", "month"), *metric_cols
    ).withColumns(
        {name: when(col("idle") == 0, col(name)).otherwise(0) for name in metric_cols}
    )
    return filled.select(
        month_label("month").alias("annee_mois"),
        "volume_fcfa",
        *components,
        (-zeroifnull(F.sum("leaving").over(previous_month_window))).alias(
            "departs_fcfa"
        ),
    ).withColumn("variation_fcfa", sum(map(col, (*components, "departs_fcfa"))))


def find_recurring_pairs(transactions: DataFrame) -> DataFrame:
    """Find wallet pairs with regular payment intervals, aggregating to one row per pair and day."""
    pair_keys = ["id_expediteur", "id_beneficiaire"]
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy(*pair_keys).orderBy("day"))
    )
    min_gap, max_gap = F.min("gap"), F.max("gap")
    is_regular = (min_gap >= MIN_PERIOD_DAYS) & (
        max_gap * 100 <= min_gap * MAX_GAP_PERCENT
    )
    return (
        filter_dated_successes(
            transactions.where(col("id_expediteur") != col("id_beneficiaire"))
        )
        .groupBy(*pair_keys, day_of("date_heure").alias("day"))
        .agg(F.sum("montant_fcfa").alias("volume"))
        .withColumn("gap", gap_days)
        .groupBy(*pair_keys)
        .agg(
            count("*").alias("nb_jours"),
            F.sum("volume").alias("volume_fcfa"),
            rounded_quotient(F.sum("gap"), count("gap"))
            .cast("int")
            .alias("periode_jours"),
            F.max("day").alias("dernier_jour"),
            is_regular.alias("steady"),
        )
        .where(col("steady") & (col("nb_jours") >= MIN_RECURRENCES))
        .withColumn("prochain_jour", date_add("dernier_jour", "periode_jours"))
        .drop("steady")
    )


def concentration(transactions: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute each sender's rank and cumulative share without a single-partition sort.

    Both depend only on the sender's volume, so they are computed once per distinct volume.
    """
    senders = scratch.keep(
        successes(_drop_null_senders(transactions))
        .groupBy("id_expediteur")
        .agg(F.sum("montant_fcfa").alias("volume_fcfa")),
        volume=F.sum("volume_fcfa"),
    )
    volume_desc = -col("volume_fcfa")
    volume_ranks = with_running_aggregates(
        senders.rows.groupBy("volume_fcfa").agg(count("*").alias("tied")),
        [],
        [volume_desc],
        amount_block(volume_desc),
        senders_so_far=RunningAggregate("tied"),
        volume_so_far=RunningAggregate(col("tied") * col("volume_fcfa")),
    ).select(
        "volume_fcfa",
        (col("senders_so_far") - col("tied") + 1).alias("rang"),
        (col("volume_so_far") / (senders.metrics["volume"] or 1)).alias("part_cumulee"),
    )
    ranked = lookup_join(
        senders.rows, scratch.keep(volume_ranks), "volume_fcfa", "inner"
    )
    return ranked.select("id_expediteur", "volume_fcfa", "rang", "part_cumulee")


def sender_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sender retention for each monthly cohort.

    `anciennete_mois` counts calendar months since the cohort month, in which retention is 100%.
    """
    return compute_cohort_retention(read_raw(spark, data_dir))


def operator_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month sender retention, switching and churn by primary operator.

    A sender's primary operator is the one that handled their highest volume. These transitions
    explain changes in market share.
    """
    return compute_operator_transitions(read_raw(spark, data_dir))


def sender_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all senders by successful payment volume to measure concentration.

    `part_cumulee` is the fraction of total volume from senders with an equal or higher volume.
    Tied senders have the same rank and cumulative share.
    """
    return concentration(read_raw(spark, data_dir), Scratch(spark, "concentration"))


def volume_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly volume growth by new, reactivated, retained and churned senders.

    This separates growth due to customer acquisition from growth in volume per customer.
    """
    return decompose_volume_growth(read_raw(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect recurring payments, such as wages and bills, and estimate the next due date.

    A recurring series requires at least four payment dates, at least five days apart, with the
    longest gap at most 35% above the shortest.
    """
    return find_recurring_pairs(read_raw(spark, data_dir))
