"""Wallet statements and per-payment velocity metrics.

A bulk payer or biller may account for a large share of all payments, causing data skew. Both jobs
therefore count rows per wallet first, so that hot keys can be spread across many tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from cauriflow.functions.measures import is_failure
from cauriflow.functions.times import DAY, HOUR, epoch_second
from cauriflow.operators.skew import HotKeys
from cauriflow.operators.timelines import Timeline
from cauriflow.plans.cleaning import filter_valid_times, filter_dated_successes
from cauriflow.sources.parquet import read_raw
from cauriflow.sources.scratch import Scratch


def ledger_entries(transactions: DataFrame) -> DataFrame:
    """Build entries that debit the sender the amount and credit the recipient the net amount."""

    def build_entry(wallet_col: str, direction: str, signed_amount: Column) -> Column:
        return struct(
            col(wallet_col).alias("id_portefeuille"),
            "id_transaction",
            "date_heure",
            lit(direction).alias("sens"),
            signed_amount.alias("mouvement_fcfa"),
        )

    entry_pair = array(
        build_entry("id_expediteur", "debit", -col("montant_fcfa")),
        build_entry("id_beneficiaire", "credit", col("montant_net_fcfa")),
    )
    entries = filter_dated_successes(transactions).select(inline(entry_pair))
    return entries.where(col("id_portefeuille").isNotNull())


def statements(transactions: DataFrame, scratch: Scratch) -> DataFrame:
    """Return every ledger entry with its wallet's running balance.

    Balances start at 0, and a wallet's entries in the same second share the same balance.
    """
    wallet_ids = explode(array("id_expediteur", "id_beneficiaire")).alias("wallet")
    hot_keys = HotKeys(transactions.select(wallet_ids), "wallet")
    entries = ledger_entries(transactions).withColumn(
        "second", epoch_second("date_heure")
    )
    timeline = Timeline(entries, "id_portefeuille", hot_keys, scratch.keep)
    return timeline.running_total("mouvement_fcfa", "solde_fcfa").drop("second")


def with_velocity(transactions: DataFrame, scratch: Scratch) -> DataFrame:
    """Return every payment with its sender's velocity metrics over the trailing day and hour.

    Payments of any status count. Windows include the current payment and others in the same second.
    """
    outgoing = transactions.where(col("id_expediteur").isNotNull())
    payment_cols = ("id_transaction", "id_expediteur", "date_heure", "montant_fcfa")
    payments = filter_valid_times(outgoing).select(
        *payment_cols,
        epoch_second("date_heure").alias("second"),
        lit(1).alias("rows"),
        when(is_failure(), 1).otherwise(0).alias("failures"),
    )
    rolling_sums = {
        "nb_24h": ("rows", DAY),
        "volume_24h_fcfa": ("montant_fcfa", DAY),
        "nb_echecs_24h": ("failures", DAY),
        "nb_1h": ("rows", HOUR),
    }
    timeline = Timeline(
        payments, "id_expediteur", HotKeys(outgoing, "id_expediteur"), scratch.keep
    )
    velocity = timeline.trailing_sums("ecart_precedent_s", **rolling_sums)
    return velocity.select(*payment_cols, *rolling_sums, "ecart_precedent_s")


def wallet_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every wallet's debits and credits with a running balance.

    Only successful payments with a valid timestamp are posted. The recipient pays the fee, and
    balances can be negative because opening balances are unknown.
    """
    return statements(read_raw(spark, data_dir), Scratch(spark, "statements"))


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sender velocity metrics for every payment, for use in limits and risk rules.

    The metrics are the trailing 24-hour count, volume and failure count, the trailing one-hour
    count, and the seconds since the sender's most recent earlier payment.
    """
    return with_velocity(read_raw(spark, data_dir), Scratch(spark, "velocity"))
