"""Trace funds from confirmed frauds through downstream transfers and withdrawals.

This is a breadth-first search that links an outflow to the transfers its sender received in the
preceding day. These edges are never materialized, as they grow quadratically for busy wallets.
Instead, each iteration finds, per wallet and second, the smallest fraud ID whose funds arrived in
that window. Outflows are partitioned by period, so each iteration reads only the partitions that
its frontier can reach.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, explode, lit, when

from cauriflow.functions.measures import has_id
from cauriflow.functions.times import DAY, epoch_second, period_number
from cauriflow.operators.joins import Measured, lookup_join, measure
from cauriflow.operators.proximity import min_preceding
from cauriflow.operators.ranking import min_row_per_key
from cauriflow.operators.skew import HotKeys
from cauriflow.plans.cleaning import filter_dated_successes
from cauriflow.schemas import INVESTIGATIONS, TRANSFER, WITHDRAWAL
from cauriflow.sources.parquet import (
    read_with_schema_of,
    read_raw,
    read_table,
    write_partitions,
)
from cauriflow.sources.scratch import Scratch

_WALLET_PERIOD = ("wallet", "period")
_WALLET_SECOND = ("wallet", "second")


def _get_outflows(transactions: DataFrame, window_seconds: int) -> DataFrame:
    """Return the outflows of each `wallet`. Withdrawals end a trace, so their `recipient` is null."""
    transaction_type = col("type_transaction")
    return (
        filter_dated_successes(
            transactions.where(has_id() & transaction_type.isin(TRANSFER, WITHDRAWAL))
        )
        .select(
            "id_transaction",
            col("id_expediteur").alias("wallet"),
            epoch_second("date_heure").alias("second"),
            when(transaction_type == TRANSFER, col("id_beneficiaire")).alias(
                "recipient"
            ),
        )
        .withColumn("period", period_number("second", window_seconds))
    )


def _filter_reachable_outflows(
    outflows: DataFrame, inflows: Measured, hot_keys: HotKeys
) -> DataFrame:
    """Keep outflows whose wallet had an inflow in the same or the previous period."""
    periods = sorted(
        {period + offset for period in inflows.metrics["periods"] for offset in (0, 1)}
    )
    exploded_period = explode(array("period", col("period") + 1)).alias("period")
    reachable_keys = inflows.bounding(
        inflows.rows.select("wallet", exploded_period).distinct()
    )
    pruned = outflows.where(col("period").isin(periods))
    return lookup_join(
        pruned, reachable_keys, _WALLET_PERIOD, "left_semi", hot_keys
    ).distinct()


def trace_funds(
    transactions: DataFrame,
    investigations: DataFrame,
    scratch: Scratch,
    window_seconds: int = DAY,
) -> DataFrame:
    """Return each reachable transaction's minimum depth and the smallest fraud ID at that depth."""
    has_recipient = col("recipient").isNotNull()
    levels: list[Measured] = []

    def add_level(frontier: DataFrame) -> None:
        periods = collect_set(when(has_recipient, col("period")))
        with_depth = frontier.withColumn("profondeur", lit(len(levels)))
        levels.append(scratch.keep(with_depth, periods=periods))

    with Scratch(transactions.sparkSession, "movements") as temp_scratch:
        outflows = _get_outflows(transactions, window_seconds)
        write_partitions(outflows, temp_scratch.path("by-period"), "period")
        outflows = read_with_schema_of(outflows, temp_scratch.path("by-period"))
        hot_keys = HotKeys(outflows, *_WALLET_PERIOD)
        frauds = measure(
            investigations.where("fraude").select("id_transaction").distinct()
        )
        seeds = lookup_join(outflows, frauds, "id_transaction", "left_semi").distinct()
        add_level(seeds.withColumn("id_origine", col("id_transaction")))
        while levels[-1].metrics["periods"]:
            inflows = (
                levels[-1]
                .where(has_recipient)
                .renamed(
                    recipient="wallet",
                    second="second",
                    period="period",
                    id_origine="id_origine",
                )
            )
            candidates = temp_scratch.keep(
                _filter_reachable_outflows(outflows, inflows, hot_keys)
            )
            funded = min_preceding(
                candidates.rows, inflows.rows, "wallet", "id_origine", window_seconds
            )
            # Seeds match by ID, so other outflows with the same wallet and second stay reachable.
            visited = scratch.read_together(levels).where(col("profondeur") > 0)
            unvisited = funded.join(visited, list(_WALLET_SECOND), "left_anti")
            add_level(candidates.rows.join(unvisited, list(_WALLET_SECOND)))
            temp_scratch.release(candidates)
    reached = scratch.read_together(levels).select(
        "id_transaction", "profondeur", "id_origine"
    )
    return min_row_per_key(reached, ["id_transaction"], ["profondeur", "id_origine"])


def fraud_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every transfer and withdrawal that may carry funds from a confirmed fraud.

    `profondeur` is the number of hops from the nearest fraud, `id_origine`. A hop is a wallet
    sending funds within a day of receiving them; a withdrawal ends the trace.
    """
    investigations = read_table(spark, data_dir, INVESTIGATIONS)
    return trace_funds(
        read_raw(spark, data_dir), investigations, Scratch(spark, "funds-trace")
    )
