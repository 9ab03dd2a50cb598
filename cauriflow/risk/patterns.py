"""Detect risk patterns within a day or across days, using daily payment aggregates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag

from cauriflow.functions.measures import has_id, is_success, volume
from cauriflow.functions.times import day_of
from cauriflow.plans.cleaning import filter_dated_successes
from cauriflow.quality.times import with_repaired_times
from cauriflow.sources.parquet import read_raw

REVIEW_THRESHOLD_FCFA = 200_000
MIN_DORMANT_DAYS = 60
UNUSUAL_REACTIVATION_FACTOR = 3


def find_split_payments(
    transactions: DataFrame, threshold: int = REVIEW_THRESHOLD_FCFA
) -> DataFrame:
    """Find days when a sender's below-threshold payments to one recipient total `threshold` or more.

    Redeliveries are deduplicated by id, keeping the largest qualifying amount.
    """
    group_keys = ["id_expediteur", "id_beneficiaire", "jour"]
    wallets_differ = col("id_expediteur") != col("id_beneficiaire")
    candidates = transactions.where(
        has_id() & wallets_differ & (col("montant_fcfa") < threshold)
    )
    return (
        filter_dated_successes(candidates)
        .withColumn("jour", day_of("date_heure"))
        .groupBy(*group_keys, "id_transaction")
        .agg(F.max("montant_fcfa").alias("montant_fcfa"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("nb_paiements"),
            volume().alias("volume_fcfa"),
            F.max("montant_fcfa").alias("montant_max"),
        )
        .where(col("volume_fcfa") >= threshold)
    )


def find_reactivations(
    transactions: DataFrame, dormant_days: int = MIN_DORMANT_DAYS
) -> DataFrame:
    """Find days when dormant senders reactivate and compare the volume with their prior daily peak.

    Timestamps are repaired first, so a payment in the wrong year is not mistaken for dormancy.
    """
    sender_window = Window.partitionBy("id_expediteur").orderBy("jour")
    preceding_window = sender_window.rowsBetween(Window.unboundedPreceding, -1)
    is_unusual = (
        col("volume_fcfa") > col("record_anterieur_fcfa") * UNUSUAL_REACTIVATION_FACTOR
    )
    return (
        with_repaired_times(
            transactions.where(is_success() & col("id_expediteur").isNotNull())
        )
        .groupBy("id_expediteur", day_of("date_heure").alias("jour"))
        .agg(volume().alias("volume_fcfa"))
        .withColumns(
            {
                "jours_depuis_dernier": datediff(
                    "jour", lag("jour").over(sender_window)
                ),
                "record_anterieur_fcfa": F.max("volume_fcfa").over(preceding_window),
            }
        )
        .where(col("jours_depuis_dernier") >= dormant_days)
        .withColumn("inhabituel", is_unusual)
    )


def split_payment_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report possible structuring: payments split to stay below the review threshold.

    Returns one row per sender, recipient and day.
    """
    return find_split_payments(read_raw(spark, data_dir))


def dormant_wallet_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wallets that resume sending after two months of inactivity.

    `inhabituel` flags a reactivation day with more than three times the sender's previous daily
    peak volume, which suggests an account takeover.
    """
    return find_reactivations(read_raw(spark, data_dir))
