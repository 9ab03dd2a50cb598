"""Agent metrics: volume rankings, licence status and float requirements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    row_number,
    when,
)

from cauriflow.functions.columns import null_if_empty
from cauriflow.functions.measures import volume
from cauriflow.functions.numeric import percent
from cauriflow.functions.times import day_of, month_label, month_start
from cauriflow.operators.joins import lookup_join
from cauriflow.operators.ordered import as_of_join
from cauriflow.operators.ranking import filter_top_ranked
from cauriflow.plans.cleaning import filter_dated_successes
from cauriflow.schemas import AGENT_LOG, DEPOSIT, NO_AGENT, WITHDRAWAL
from cauriflow.sources.parquet import read_raw, read_table
from cauriflow.sources.scratch import Scratch
from cauriflow.star.agents import effective_changes

TOP_AGENTS = 3


def rank_top_agents(transactions: DataFrame, max_rank: int = TOP_AGENTS) -> DataFrame:
    """Return the top agents by successful volume for each sender zone and month.

    All agents ranked up to `max_rank` are included, even when tied.
    """
    market_keys = ["month", "zone_expediteur"]
    agent_totals = (
        filter_dated_successes(transactions)
        .where(col("zone_expediteur").isNotNull() & (col("id_agent") != NO_AGENT))
        .withColumn("month", month_start("date_heure"))
        .groupBy(*market_keys, "id_agent", "id_expediteur")
        .agg(F.sum("montant_fcfa").alias("volume"))
        .groupBy(*market_keys, "id_agent")
        .agg(
            F.sum("volume").alias("volume_fcfa"),
            count("id_expediteur").alias("nb_expediteurs"),
        )
    )
    market_totals = agent_totals.groupBy(*market_keys).agg(
        F.sum("volume_fcfa").alias("market_volume")
    )
    top_agents = filter_top_ranked(
        agent_totals, "volume_fcfa", market_keys, max_rank
    ).join(market_totals, market_keys)
    return top_agents.select(
        month_label("month").alias("annee_mois"),
        "zone_expediteur",
        "id_agent",
        "volume_fcfa",
        "nb_expediteurs",
        percent("volume_fcfa", "market_volume").alias("part_zone_pct"),
        "rang",
    )


def aggregate_volume_by_licence(
    transactions: DataFrame, change_log: DataFrame, scratch: Scratch
) -> DataFrame:
    """Aggregate successful payments by month, licence status and agent category.

    Each payment is matched to the registry entry in effect at the time of payment. The exact
    timestamp is only needed in months when the agent's entry changed. All other payments are
    pre-aggregated by agent and month before the as-of join.
    """
    has_agent = col("id_agent") != NO_AGENT
    registry = scratch.keep(
        effective_changes(change_log.where(has_agent)).drop("nom_zone")
    )
    change_months = registry.rows.select(
        "id_agent", month_start("effet_le").alias("month")
    ).distinct()
    change_months = registry.bounding(change_months.withColumn("changed", lit(True)))
    payments = filter_dated_successes(transactions).select(
        "id_agent",
        month_start("date_heure").alias("month"),
        "date_heure",
        "montant_fcfa",
    )
    start_of_month = col("month").cast("timestamp_ntz")
    as_of_time = when(col("changed"), col("date_heure")).otherwise(start_of_month)
    payment_totals = scratch.keep(
        lookup_join(payments, change_months, ["id_agent", "month"])
        .groupBy("id_agent", as_of_time.alias("moment"))
        .agg(count("*").alias("rows"), F.sum("montant_fcfa").alias("volume"))
    )
    licence_status = (
        when(~has_agent, "sans_agent")
        .when(col("state").isNull(), "non_inscrit")
        .when(col("state.actif"), "actif")
        .otherwise("inactif")
    )
    return (
        as_of_join(
            payment_totals.rows, registry.rows, ["id_agent"], "moment", "effet_le"
        )
        .groupBy(
            month_label("moment").alias("annee_mois"),
            licence_status.alias("etat"),
            null_if_empty("state.categorie").alias("categorie"),
        )
        .agg(
            F.sum("rows").alias("nb_lignes"),
            count_distinct(when(has_agent, col("id_agent"))).alias("nb_agents"),
            F.sum("volume").alias("volume_fcfa"),
        )
    )


def compute_float_requirements(transactions: DataFrame) -> DataFrame:
    """Compute the opening float needed to cover peak intraday net outflow, per agent and month.

    A withdrawal reduces the agent's cash and increases its e-money; a deposit does the reverse.
    Each window partition holds one agent-day with at most one row per second, so its size is
    bounded regardless of the agent's traffic.
    """
    payment_type = col("type_transaction")
    intraday_window = Window.partitionBy("id_agent", "day").orderBy("date_heure")
    return (
        filter_dated_successes(
            transactions.where(payment_type.isin(DEPOSIT, WITHDRAWAL))
        )
        .where(col("id_agent") != NO_AGENT)
        .groupBy("id_agent", "date_heure")
        .agg(
            volume(payment_type == DEPOSIT).alias("paid_in"),
            volume(payment_type == WITHDRAWAL).alias("paid_out"),
        )
        .withColumn("day", day_of("date_heure"))
        .withColumns(
            {
                "cash": F.sum(col("paid_in") - col("paid_out")).over(intraday_window),
                "opens_day": row_number().over(intraday_window) == 1,
            }
        )
        .groupBy(month_label("day").alias("annee_mois"), "id_agent")
        .agg(
            count_if("opens_day").alias("nb_jours"),
            F.sum("paid_in").alias("depots_fcfa"),
            F.sum("paid_out").alias("retraits_fcfa"),
            greatest(-F.min("cash"), lit(0)).alias("besoin_especes_fcfa"),
            greatest(F.max("cash"), lit(0)).alias("besoin_electronique_fcfa"),
        )
    )


def top_agents_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three agents by successful volume for each sender zone and month.

    Payments without an agent or a sender zone are excluded from both the ranking and the share
    denominator.
    """
    return rank_top_agents(read_raw(spark, data_dir))


def agent_category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly volume by agent category and licence status to identify unlicensed activity.

    `etat` is `actif` or `inactif` according to the registry at the time of payment, `non_inscrit`
    if the agent was not yet registered, and `sans_agent` if the payment had no agent.
    """
    change_log = read_table(spark, data_dir, AGENT_LOG)
    return aggregate_volume_by_licence(
        read_raw(spark, data_dir), change_log, Scratch(spark, "licences")
    )


def agent_float_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cash and e-money float each agent needs to cover all withdrawals and deposits.

    Requirements are derived from the minimum and maximum intraday running cash balance across all
    days of the month.
    """
    return compute_float_requirements(read_raw(spark, data_dir))
