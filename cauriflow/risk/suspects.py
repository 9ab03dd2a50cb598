"""Detect suspicious payments and wallets: double debits, amount outliers and money mules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cauriflow.functions.measures import has_id, is_success
from cauriflow.functions.numeric import truncated_quotient
from cauriflow.functions.times import HOUR, MINUTE, epoch_second
from cauriflow.operators.joins import lookup_join
from cauriflow.operators.proximity import next_in_range
from cauriflow.operators.quantiles import percentiles_by_key
from cauriflow.operators.ranking import min_row_per_key
from cauriflow.operators.skew import HotKeys
from cauriflow.operators.timelines import close_successors
from cauriflow.plans.cleaning import clean, filter_dated_successes
from cauriflow.schemas import TRANSFER, WITHDRAWAL
from cauriflow.sources.parquet import read_raw
from cauriflow.sources.scratch import Scratch

MIN_ROWS_FOR_OUTLIERS = 10
OUTLIER_IQR_MULTIPLIER = 3

# A pass-through forwards at least 80% of a receipt, so the amount band ratio must be below 1 / 0.8.
_PASS_THROUGH_BAND_RATIO = 1.24


def double_debits(
    transactions: DataFrame, scratch: Scratch, max_gap: int = MINUTE
) -> DataFrame:
    """Find payments that duplicate an earlier payment within `max_gap` seconds.

    Only the first delivery of each id is kept, so redeliveries do not cause false positives.
    """
    keys = ["id_expediteur", "id_beneficiaire", "montant_fcfa"]
    delivery_order = [
        "recu_le",
        "date_heure",
        "montant_fcfa",
        "id_expediteur",
        "id_beneficiaire",
    ]
    has_wallet_ids = (
        col("id_expediteur").isNotNull() & col("id_beneficiaire").isNotNull()
    )
    deliveries = filter_dated_successes(transactions.where(has_id() & has_wallet_ids))
    payments = min_row_per_key(
        deliveries.select("id_transaction", *delivery_order),
        ["id_transaction"],
        delivery_order,
    ).withColumn("second", epoch_second("date_heure"))
    hot_keys = HotKeys(transactions.where(is_success()), *keys)
    return close_successors(
        payments, keys, "id_transaction", max_gap, hot_keys, scratch.store
    ).select(
        "id_transaction",
        *keys,
        "date_heure",
        col("previous.id_transaction").alias("id_precedent"),
        (col("second") - col("previous.second")).alias("ecart_s"),
    )


def find_amount_outliers(transactions: DataFrame, scratch: Scratch) -> DataFrame:
    """Find amounts more than three interquartile ranges above their sender's upper quartile."""
    payments = clean(transactions.where(col("id_expediteur").isNotNull())).select(
        "id_transaction", "id_expediteur", "montant_fcfa"
    )
    q1, q3 = col("q1_fcfa"), col("q3_fcfa")
    hot_keys = HotKeys(payments, "id_expediteur")
    quartiles = percentiles_by_key(
        payments,
        "id_expediteur",
        "montant_fcfa",
        hot_keys,
        q1_fcfa=25,
        q3_fcfa=75,
        largest=100,
    )
    thresholds = (
        quartiles.withColumn("seuil_fcfa", q3 + (q3 - q1) * OUTLIER_IQR_MULTIPLIER)
        .where(col("nb_lignes") >= MIN_ROWS_FOR_OUTLIERS)
        .where(col("largest") > col("seuil_fcfa"))
        .drop("nb_lignes", "largest")
    )
    return (
        lookup_join(
            payments, scratch.keep(thresholds), "id_expediteur", "inner", hot_keys
        )
        .where(col("montant_fcfa") > col("seuil_fcfa"))
        .select(*payments.columns, q1, q3, "seuil_fcfa")
    )


def pass_throughs(
    transactions: DataFrame, scratch: Scratch, max_gap: int = HOUR
) -> DataFrame:
    """Find wallets that transfer or withdraw 80% to 100% of a receipt within `max_gap` seconds."""
    txn_type = col("type_transaction")
    wallets_differ = col("id_expediteur") != col("id_beneficiaire")
    payments = scratch.store(
        filter_dated_successes(
            transactions.where(txn_type.isin(TRANSFER, WITHDRAWAL) & wallets_differ)
        ).select(
            "id_expediteur",
            when(txn_type == TRANSFER, col("id_beneficiaire")).alias("recipient"),
            epoch_second("date_heure").alias("second"),
            col("montant_fcfa").alias("amount"),
        )
    )
    incoming = (
        payments.dropna(subset=["recipient"])
        .withColumnsRenamed({"recipient": "id_portefeuille", "amount": "high"})
        .groupBy("id_portefeuille", "second", "high")
        .agg(count("*").alias("copies"))
        .withColumn("low", col("high") - truncated_quotient("high", 5))
    )
    outgoing = payments.withColumnRenamed("id_expediteur", "id_portefeuille")
    pass_through_stats = (
        next_in_range(
            incoming, outgoing, "id_portefeuille", max_gap, _PASS_THROUGH_BAND_RATIO
        )
        .groupBy("id_portefeuille")
        .agg(
            F.sum("copies").alias("nb_transmis"),
            F.sum(col("copies") * col("high")).alias("volume_transmis_fcfa"),
            F.min("gap").alias("delai_min_s"),
        )
    )
    incoming_counts = incoming.groupBy("id_portefeuille").agg(
        F.sum("copies").alias("nb_recus")
    )
    return incoming_counts.join(pass_through_stats, "id_portefeuille")


def double_debit_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successful payments that duplicate another within a minute under a different id.

    Duplicates share the same sender, recipient and amount. Each row includes the previous
    payment's id and the gap in seconds.
    """
    return double_debits(read_raw(spark, data_dir), Scratch(spark, "double-debits"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments far above their sender's typical amount.

    Cleaning accepts any positive amount, with no upper bound. Only senders with at least ten
    payments have enough history to be checked.
    """
    return find_amount_outliers(
        read_raw(spark, data_dir), Scratch(spark, "amount-outliers")
    )


def pass_through_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wallets that forward incoming transfers within an hour, a money mule indicator.

    A transfer counts as forwarded if 80% to 100% of it leaves in one transfer or withdrawal. Each
    row compares a wallet's forwarded transfers with all of its incoming transfers.
    """
    return pass_throughs(read_raw(spark, data_dir), Scratch(spark, "pass-throughs"))
