"""Payment reliability metrics: outages, failure hotspots, retries, pending payments and reversals."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    try_divide,
)

from cauriflow.functions.measures import (
    has_id,
    is_failure,
    is_pending,
    is_success,
    total,
    volume,
)
from cauriflow.functions.numeric import percent, to_wide_decimal
from cauriflow.functions.times import (
    HOUR,
    MINUTE,
    epoch_second,
    from_epoch_second,
    month_label,
    period_number,
    seconds_between,
)
from cauriflow.operators.joins import lookup_join
from cauriflow.operators.ordered import as_of_join
from cauriflow.operators.proximity import mark_followed
from cauriflow.operators.ranking import max_row_per_key, min_row_per_key
from cauriflow.plans.cleaning import filter_valid_times
from cauriflow.schemas import CANCELLED, FAILURE, NOTICES, SUCCESS
from cauriflow.sources.parquet import read_raw, read_table
from cauriflow.sources.scratch import Scratch

MIN_FAILURES_PER_BAD_HOUR = 2
MIN_HOTSPOT_ROWS = 30
MIN_HOTSPOT_FACTOR = 2
RETRY_SECONDS = 10 * MINUTE

_HOTSPOT_COLUMNS = ("operateur", "type_transaction", "zone_expediteur", "heure")


def _with_hour_bucket(transactions: DataFrame) -> DataFrame:
    valid_rows = filter_valid_times(transactions).where(col("operateur").isNotNull())
    return valid_rows.withColumn(
        "hour", period_number(epoch_second("date_heure"), HOUR)
    )


def outages(transactions: DataFrame, scratch: Scratch) -> DataFrame:
    """Find runs of consecutive clock hours in which an operator's failure rate was at least 50%."""
    # Gaps and islands: the hour minus its row number is constant across consecutive hours.
    row_number = F.row_number().over(Window.partitionBy("operateur").orderBy("hour"))
    failure_count = col("failures")
    outage_hours = scratch.keep(
        _with_hour_bucket(transactions)
        .groupBy("operateur", "hour")
        .agg(count("*").alias("rows"), count_if(is_failure()).alias("failures"))
        .where(
            (failure_count >= MIN_FAILURES_PER_BAD_HOUR)
            & (failure_count * 2 >= col("rows"))
        )
        .withColumn("outage", col("hour") - row_number)
    )
    periods = outage_hours.rows.groupBy("operateur", "outage").agg(
        from_epoch_second(F.min("hour") * HOUR).alias("debut"),
        from_epoch_second((F.max("hour") + 1) * HOUR).alias("fin"),
        F.sum("rows").alias("nb_lignes"),
        F.sum(failure_count).alias("nb_echecs"),
    )
    failed_payments = _with_hour_bucket(transactions.where(is_failure())).select(
        "operateur", "hour", "montant_fcfa", "id_expediteur"
    )
    impact = (
        lookup_join(failed_payments, outage_hours, ["operateur", "hour"], "inner")
        .groupBy("operateur", "outage")
        .agg(
            volume().alias("volume_echoue_fcfa"),
            count_distinct("id_expediteur").alias("nb_expediteurs"),
        )
    )
    return periods.join(impact, ["operateur", "outage"]).drop("outage")


def hotspots(transactions: DataFrame, scratch: Scratch) -> DataFrame:
    """Find segments of one to three dimensions with at least twice the overall failure rate.

    Payments are pre-aggregated by all four dimensions, so the 14 grouping sets are expanded once
    per combination rather than once per payment.
    """
    base_counts = scratch.keep(
        filter_valid_times(transactions)
        .groupBy(*_HOTSPOT_COLUMNS)
        .agg(count("*").alias("rows"), count_if(is_failure()).alias("failures")),
        rows=total("rows"),
        failures=total("failures"),
    )
    total_rows, total_failures = (
        lit(base_counts.metrics[name]) for name in ("rows", "failures")
    )
    grouping_sets = [
        list(columns)
        for size in (1, 2, 3)
        for columns in combinations(_HOTSPOT_COLUMNS, size)
    ]
    null_count = sum(col(name).isNull().cast("int") for name in _HOTSPOT_COLUMNS)
    row_count = col("nb_lignes")
    failure_count = col("nb_echecs")
    return (
        base_counts.rows.groupingSets(grouping_sets, *_HOTSPOT_COLUMNS)
        .agg(
            F.sum("rows").alias("nb_lignes"),
            F.sum("failures").alias("nb_echecs"),
            bit_count(grouping_id()).alias("free"),
        )
        .where(
            (null_count == col("free"))
            & (row_count >= MIN_HOTSPOT_ROWS)
            & (failure_count > 0)
        )
        .where(
            to_wide_decimal(failure_count) * total_rows
            >= to_wide_decimal(row_count) * total_failures * MIN_HOTSPOT_FACTOR
        )
        .withColumn(
            "facteur",
            try_divide(
                failure_count / row_count, try_divide(total_failures, total_rows)
            ),
        )
        .drop("free")
    )


def recoveries(
    transactions: DataFrame, scratch: Scratch, retry_seconds: int = RETRY_SECONDS
) -> DataFrame:
    """Aggregate recovered failures and lost volume by operator.

    A failure is recovered if the same payment succeeds, with any operator, within the following
    `retry_seconds`.
    """
    payment_keys = ["id_expediteur", "id_beneficiaire", "montant_fcfa"]

    def select_attempts(df: DataFrame) -> DataFrame:
        return filter_valid_times(df).select(
            *payment_keys, "operateur", epoch_second("date_heure").alias("second")
        )

    failures = scratch.keep(
        select_attempts(transactions.where(is_failure()))
        .groupBy(*payment_keys, "operateur", "second")
        .agg(count("*").alias("rows"), volume().alias("volume"))
    )
    retry_candidates = transactions.where(is_success())
    if failures.fits_broadcast:
        retry_candidates = lookup_join(
            retry_candidates, failures.select(*payment_keys), payment_keys, "left_semi"
        )
    failure_count = total("rows")
    recovered_count = total("rows", col("followed"))
    return (
        mark_followed(
            failures.rows,
            select_attempts(retry_candidates),
            payment_keys,
            retry_seconds,
        )
        .groupBy("operateur")
        .agg(
            failure_count.alias("nb_echecs"),
            recovered_count.alias("nb_recuperes"),
            percent(recovered_count, failure_count).alias("taux_recuperation_pct"),
            total("volume", ~col("followed")).alias("volume_perdu_fcfa"),
        )
    )


def summarize_pending_outcomes(
    transactions: DataFrame, notices: DataFrame
) -> DataFrame:
    """Summarize the outcomes of pending payments by operator.

    The outcome is the first success or failure notice issued at or after the payment time.
    """
    pending = (
        filter_valid_times(transactions.where(is_pending() & has_id()))
        .groupBy("id_transaction", "operateur")
        .agg(F.min("date_heure").alias("date_heure"))
    )
    outcome_notices = notices.where(has_id() & (is_success() | is_failure()))
    outcomes = min_row_per_key(
        outcome_notices.select("id_transaction", "emis_le", "id_avis", "statut"),
        ["id_transaction", "emis_le"],
        ["id_avis"],
    )
    delay = seconds_between("date_heure", "state.emis_le")
    return (
        as_of_join(
            pending, outcomes, ["id_transaction"], "date_heure", "emis_le", forward=True
        )
        .groupBy("operateur")
        .agg(
            count("*").alias("nb_en_attente"),
            count_if(col("state.statut") == SUCCESS).alias("nb_succes"),
            count_if(col("state.statut") == FAILURE).alias("nb_echecs"),
            count_if(col("state").isNull()).alias("nb_sans_issue"),
            try_divide(F.sum(delay), count(delay)).alias("delai_moyen_s"),
            F.max(delay).alias("delai_max_s"),
        )
    )


def summarize_reversals(transactions: DataFrame, notices: DataFrame) -> DataFrame:
    """Summarize successful payments and their reversals by month and operator.

    A successful payment counts as reversed if its latest notice is a cancellation or failure.
    """
    successful_payments = (
        filter_valid_times(transactions.where(is_success() & has_id()))
        .groupBy("id_transaction", "operateur")
        .agg(
            F.min("date_heure").alias("paid_at"),
            F.max("montant_fcfa").alias("montant_fcfa"),
        )
    )
    valid_notices = notices.where(has_id() & (col("statut") != "")).drop("recu_le")
    latest_notices = max_row_per_key(
        valid_notices, ["id_transaction"], ["emis_le", "id_avis"]
    )
    reversals = latest_notices.where(col("statut").isin(CANCELLED, FAILURE))
    return (
        successful_payments.join(reversals, "id_transaction", "left")
        .groupBy(month_label("paid_at").alias("annee_mois"), "operateur")
        .agg(
            count("*").alias("nb_succes"),
            count("emis_le").alias("nb_annules"),
            percent(count("emis_le"), count("*")).alias("taux_annulation_pct"),
            volume(col("emis_le").isNotNull()).alias("volume_annule_fcfa"),
            F.max(seconds_between("paid_at", "emis_le")).alias("delai_max_s"),
        )
    )


def operator_outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operator's outage periods, with failed volume and affected senders.

    An outage hour has at least two failures and a failure rate of at least 50%. A period spans
    consecutive outage hours, and its end time `fin` is exclusive.
    """
    return outages(read_raw(spark, data_dir), Scratch(spark, "outages"))


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report combinations of operator, type, zone and hour with unusually high failure rates.

    A null dimension matches any value. A segment needs at least 30 payments to be reported, and
    `facteur` is the ratio of its failure rate to the overall rate.
    """
    return hotspots(read_raw(spark, data_dir), Scratch(spark, "hotspots"))


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures recovered by a retry, and unrecovered volume, for each operator.

    A retry is a successful payment of the same amount between the same wallets, 1 to 600 seconds
    later.
    """
    return recoveries(read_raw(spark, data_dir), Scratch(spark, "recoveries"))


def pending_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many pending payments succeed, fail or remain unresolved for each operator.

    Resolution delays are measured in seconds from the payment until its outcome notice is issued.
    """
    return summarize_pending_outcomes(
        read_raw(spark, data_dir), read_table(spark, data_dir, NOTICES)
    )


def payment_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successful payments reversed by a later notice, by month and operator.

    Reports generated before the reversal overstate volume. `delai_max_s` is the longest observed
    delay between a payment and its reversal.
    """
    return summarize_reversals(
        read_raw(spark, data_dir), read_table(spark, data_dir, NOTICES)
    )
