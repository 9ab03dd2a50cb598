"""Payment activity metrics: hourly traffic, amounts, fee revenue and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, when

from cauriflow.functions.measures import (
    activity_aggregates,
    has_fee,
    is_success,
    total,
    volume,
)
from cauriflow.functions.numeric import percent
from cauriflow.functions.times import (
    DAY,
    HOUR,
    day_of,
    duration,
    month_label,
    month_start,
)
from cauriflow.operators.quantiles import exact_percentiles
from cauriflow.operators.ranking import share_of_total
from cauriflow.plans.cleaning import filter_valid_times, successes
from cauriflow.sources.parquet import read_raw

# The lower bounds of the amount bands, in francs.
AMOUNT_BANDS = (1, 1_000, 10_000, 100_000, 1_000_000)
DAILY_RUN_HOUR = 6


def aggregate_hourly_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate row count, successful volume and failure rate by hour of day and weekend flag."""
    hourly_totals = (
        filter_valid_times(transactions)
        .groupBy("est_weekend", "heure")
        .agg(*activity_aggregates())
    )
    return hourly_totals.select(
        "est_weekend",
        "heure",
        "nb_lignes",
        share_of_total("nb_lignes", "est_weekend").alias("part_lignes_pct"),
        "volume_fcfa",
        percent("nb_echecs", "nb_lignes").alias("taux_echec_pct"),
    )


def aggregate_by_payment_type(transactions: DataFrame) -> DataFrame:
    """Aggregate monthly metrics for each payment type.

    Volume and fees cover successful payments only. Shares are relative to the monthly total.
    """
    type_totals = (
        filter_valid_times(transactions)
        .groupBy(month_start("date_heure").alias("month"), "type_transaction")
        .agg(
            *activity_aggregates(),
            total("frais_fcfa", is_success()).alias("frais_total_fcfa"),
        )
    )
    return type_totals.select(
        month_label("month").alias("annee_mois"),
        "type_transaction",
        "nb_lignes",
        percent("nb_echecs", "nb_lignes").alias("taux_echec_pct"),
        "volume_fcfa",
        share_of_total("volume_fcfa", "month").alias("part_volume_pct"),
        "frais_total_fcfa",
        share_of_total("frais_total_fcfa", "month").alias("part_frais_pct"),
    )


def aggregate_fees_by_band(raw: DataFrame) -> DataFrame:
    """Aggregate fees on successful payments by operator and amount band.

    Requires raw rows, because cleaning makes a missing fee indistinguishable from a zero fee.
    """
    amount, fees, volume_fcfa = map(
        col, ("montant_fcfa", "frais_total_fcfa", "volume_fcfa")
    )
    band = greatest(*(when(amount >= bound, bound) for bound in AMOUNT_BANDS)).cast(
        "long"
    )
    band_totals = (
        successes(raw.withColumn("fee_missing", ~has_fee()))
        .groupBy("operateur", band.alias("tranche_min"))
        .agg(
            count("*").alias("nb_lignes"),
            F.sum(amount).alias("volume_fcfa"),
            F.sum("frais_fcfa").alias("frais_total_fcfa"),
            count_if("fee_missing").alias("nb_frais_absents"),
            count_if(col("frais_fcfa") > amount).alias("nb_net_negatif"),
        )
    )
    return band_totals.select(
        "operateur",
        "tranche_min",
        "nb_lignes",
        volume_fcfa,
        fees,
        (volume_fcfa - fees).alias("montant_net_fcfa"),
        percent(fees, volume_fcfa).alias("taux_effectif_pct"),
        "nb_frais_absents",
        "nb_net_negatif",
    )


def compute_percentiles_by_type(transactions: DataFrame) -> DataFrame:
    """Compute exact percentiles of successful payment amounts by operator and payment type."""
    percentiles = {
        "p25": 25,
        "p50": 50,
        "p75": 75,
        "p95": 95,
        "p99": 99,
        "montant_max": 100,
    }
    group_keys = ["operateur", "type_transaction"]
    return exact_percentiles(
        successes(transactions), group_keys, "montant_fcfa", **percentiles
    )


def compute_restatements(
    transactions: DataFrame, run_hour: int = DAILY_RUN_HOUR
) -> DataFrame:
    """Compute volume per payment date, excluding and including late-arriving rows.

    A row is late if it arrives at or after `run_hour` on the day after its payment date.
    """
    day = day_of("date_heure")
    is_on_time = col("recu_le") < day.cast("timestamp_ntz") + duration(
        DAY + run_hour * HOUR
    )
    initial_volume = volume(is_success() & col("on_time"))
    final_volume = volume(is_success())
    return (
        filter_valid_times(transactions)
        .withColumn("on_time", is_on_time)
        .groupBy(day.alias("jour"))
        .agg(
            count_if("on_time").alias("nb_a_temps"),
            count_if(~col("on_time")).alias("nb_tardives"),
            initial_volume.alias("volume_initial_fcfa"),
            final_volume.alias("volume_final_fcfa"),
            percent(final_volume - initial_volume, initial_volume).alias(
                "revision_pct"
            ),
            F.max("recu_le").alias("complet_le"),
        )
    )


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, volume and failure rate by hour of day, for weekdays and weekends.

    Each hour's share is relative to all weekday rows or all weekend rows. Row counts include every
    status; volume covers successful payments only.
    """
    return aggregate_hourly_activity(read_raw(spark, data_dir))


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payment type's monthly share of volume and fee revenue.

    Pricing varies widely by type, so comparing the two shares shows which types drive revenue.
    """
    return aggregate_by_payment_type(read_raw(spark, data_dir))


def fee_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fee revenue and effective fee rate on successful payments by operator and amount band.

    `tranche_min` is the band's lower bound. The last two columns count data quality issues: rows
    with a missing fee, and rows whose fee exceeds the amount.
    """
    return aggregate_fees_by_band(read_raw(spark, data_dir))


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of successful payment amounts by operator and type.

    Means would be misleading here. There is no interpolation, so every value is an observed amount.
    """
    return compute_percentiles_by_type(read_raw(spark, data_dir))


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving rows changed each day's volume after the next morning's run.

    The initial volume covers rows received before the 06:00 run. `complet_le` is the arrival time
    of the day's last row.
    """
    return compute_restatements(read_raw(spark, data_dir))
