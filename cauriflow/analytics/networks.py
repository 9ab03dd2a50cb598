"""Inter-operator settlement and outstanding e-money, from payments and the wallet registry.

Wallets can be ported between networks, so their operator is resolved with a point-in-time lookup.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from cauriflow.functions.columns import alias_columns, null_if_empty
from cauriflow.functions.measures import has_id, is_success, total, volume
from cauriflow.functions.times import HOUR, day_of, duration, parse_local_time
from cauriflow.operators.joins import lookup_join, measure
from cauriflow.operators.ranking import max_stored_row_per_key
from cauriflow.operators.skew import HotKeys
from cauriflow.plans.cleaning import blank_to_null, fill_gaps, keep_positive_amounts
from cauriflow.schemas import TRANSFER, WALLETS
from cauriflow.sources.parquet import read_raw, read_table, write_table
from cauriflow.sources.scratch import Scratch

# Payments delayed by more than this are booked at their arrival time.
MAX_BOOKING_DELAY = 720 * HOUR
# The date of the registry's opening balances, and the last date of the archived history.
OPENING_DAY = date(2024, 1, 1)
CLOSING_DAY = date(2024, 6, 30)

_WALLET_ID_COLUMNS = ("id_expediteur", "id_beneficiaire")
_VERSION_ORDER = (
    "recu_le",
    "statut",
    "montant_fcfa",
    "date_heure",
    "type_transaction",
    *_WALLET_ID_COLUMNS,
    "frais_fcfa",
)


def get_booked_payments(raw: DataFrame) -> DataFrame:
    """Return each payment's latest version, if successful, with its booking time in `booked`."""
    cleaned = fill_gaps(blank_to_null(keep_positive_amounts(raw.where(has_id()))))
    versions = cleaned.select("id_transaction", *_VERSION_ORDER)
    event_time = parse_local_time("date_heure")
    arrival_time = col("recu_le")
    is_on_time = event_time.between(
        arrival_time - duration(MAX_BOOKING_DELAY), arrival_time
    )
    latest = max_stored_row_per_key(versions, ["id_transaction"], _VERSION_ORDER).where(
        is_success()
    )
    return latest.withColumn(
        "booked", when(is_on_time, event_time).otherwise(arrival_time)
    )


def _effective_operator(is_ported: Column) -> Column:
    return null_if_empty(
        when(is_ported, col("nouvel_operateur")).otherwise(col("operateur"))
    )


def write_daily_settlement(
    raw: DataFrame, wallets: DataFrame, settlement_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite and return the daily settlement, quarantining transfers with an unknown network."""
    sender_network = col("reseau_expediteur")
    recipient_network = col("reseau_beneficiaire")
    registry = measure(wallets)
    with Scratch(raw.sparkSession, "settlement") as scratch:
        transfers = get_booked_payments(raw).where(col("type_transaction") == TRANSFER)
        transfers = transfers.select(
            "id_transaction", *_WALLET_ID_COLUMNS, "booked", "montant_fcfa"
        )
        for join_key, network_column in zip(
            _WALLET_ID_COLUMNS, ("reseau_expediteur", "reseau_beneficiaire")
        ):
            wallet_lookup = registry.bounding(
                wallets.withColumnRenamed("id_portefeuille", join_key)
            )
            joined = lookup_join(
                transfers, wallet_lookup, join_key, hot=HotKeys(raw, join_key)
            )
            network = _effective_operator(col("porte_le") <= col("booked"))
            transfers = joined.select(*transfers.columns, network.alias(network_column))
        transfers = scratch.store(transfers)

        reason = when(sender_network.isNull(), "reseau_expediteur_inconnu").when(
            recipient_network.isNull(), "reseau_beneficiaire_inconnu"
        )
        write_table(
            transfers.withColumn("raison", reason).dropna(subset=["raison"]),
            quarantine_path,
        )
        by_pair = transfers.where(sender_network != recipient_network).groupBy(
            day_of("booked").alias("jour"),
            least(sender_network, recipient_network).alias("operateur_a"),
            greatest(sender_network, recipient_network).alias("operateur_b"),
        )
        gross_totals = by_pair.agg(
            count("*").alias("nb_transferts"),
            volume(sender_network < recipient_network).alias("a_vers_b_fcfa"),
            volume(sender_network > recipient_network).alias("b_vers_a_fcfa"),
        )
        net_amount = col("a_vers_b_fcfa") - col("b_vers_a_fcfa")
        return write_table(
            gross_totals.withColumn("net_fcfa", net_amount), settlement_path
        ).rows


def _compute_closing_balances(
    raw: DataFrame, wallets: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build each wallet's balance and network history, with rows valid over [`jour`, `until`)."""
    amount = col("montant_fcfa")
    ledger_entries = array(
        struct(
            col("id_expediteur").alias("id_portefeuille"), (-amount).alias("change")
        ),
        struct(
            col("id_beneficiaire").alias("id_portefeuille"),
            (amount - col("frais_fcfa")).alias("change"),
        ),
    )
    balance_changes = get_booked_payments(raw).select(
        day_of("booked").alias("jour"), inline(ledger_entries)
    )
    opening_balances = wallets.select(
        lit(start_date), "id_portefeuille", "solde_ouverture_fcfa"
    )
    porting_events = wallets.select(day_of("porte_le"), "id_portefeuille", lit(0))
    wallet_window = Window.partitionBy("id_portefeuille").orderBy("jour")
    return (
        balance_changes.union(opening_balances)
        .union(porting_events)
        .where(col("jour").between(start_date, end_date))
        .groupBy("id_portefeuille", "jour")
        .agg(total("change").alias("change"))
        .join(wallets, "id_portefeuille")
        .select(
            "jour",
            lead("jour").over(wallet_window).alias("until"),
            F.sum("change").over(wallet_window).alias("balance"),
            _effective_operator(day_of("porte_le") <= col("jour")).alias("operateur"),
            null_if_empty("type_portefeuille").alias("type_portefeuille"),
        )
    )


def compute_outstanding_balances(
    raw: DataFrame,
    wallets: DataFrame,
    start_date: date = OPENING_DAY,
    end_date: date = CLOSING_DAY,
) -> DataFrame:
    """Compute daily balances by network and wallet type, from opening balances as of `start_date`.

    Wallets are pre-aggregated by validity interval, so only the aggregates are exploded into daily
    rows.
    """
    group_keys = ["operateur", "type_portefeuille"]
    balance = col("balance")
    aggregates = {
        "nb_portefeuilles": count("*"),
        "encours_fcfa": total("balance", balance > 0),
        "nb_decouverts": count_if(balance < 0),
        "decouvert_fcfa": total("balance", balance < 0),
    }
    date_range = sequence("jour", coalesce(date_sub("until", 1), lit(end_date)))
    return (
        _compute_closing_balances(raw, wallets, start_date, end_date)
        .groupBy("jour", "until", *group_keys)
        .agg(*alias_columns(aggregates))
        .withColumn("jour", explode(date_range))
        .groupBy("jour", *group_keys)
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )


def operator_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily net settlement for transfers between each pair of operators.

    Payments are deduplicated to their latest version. A positive `net_fcfa` is owed by
    `operateur_a`.
    """
    scratch = Scratch(spark, "operator-settlement")
    raw = read_raw(spark, data_dir)
    wallets = read_table(spark, data_dir, WALLETS)
    return write_daily_settlement(
        raw, wallets, scratch.path("settlement"), scratch.path("set-aside")
    )


def emoney_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-of-day outstanding e-money by operator and wallet type.

    Overdrawn wallets are aggregated separately: they indicate funding missing from the payment data.
    """
    return compute_outstanding_balances(
        read_raw(spark, data_dir), read_table(spark, data_dir, WALLETS)
    )
