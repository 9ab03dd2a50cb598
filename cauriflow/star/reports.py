"""The five standard star schema reports and the headline KPIs derived from them.

Facts are aggregated by foreign key before the dimension joins. The fact table itself is therefore
scanned once and never joined or shuffled, regardless of its size or that of any dimension.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, first, lit

from cauriflow.functions.columns import alias_columns
from cauriflow.functions.measures import (
    is_failure,
    is_pending,
    is_success,
    total,
    volume,
)
from cauriflow.functions.numeric import percent, rounded_quotient
from cauriflow.operators.joins import lookup_join
from cauriflow.operators.ranking import descending_rank, sort_descending, share_of_total
from cauriflow.plans.cleaning import clean
from cauriflow.schemas import FACTS, OPERATORS
from cauriflow.sources.parquet import read_raw
from cauriflow.sources.scratch import Scratch
from cauriflow.star.dimensions import labels_of, operator_rows, operators_seen
from cauriflow.star.model import Star

TOP_ZONES = 10


def aggregate_by_labels(
    star: Star, facts: DataFrame, labels: dict[str, list[str]], **aggregations: Column
) -> DataFrame:
    """Compute counts and sums of `facts` by dimension labels, given as `{foreign key: [labels]}`.

    Facts with a null or unmatched key are excluded. Keys with identical labels form one group.
    """
    totals = facts.groupBy(*labels).agg(*alias_columns(aggregations))
    for key, label_cols in labels.items():
        totals = totals.join(star.dimension(key).select(key, *label_cols), key)
    all_labels = [name for label_cols in labels.values() for name in label_cols]
    return totals.groupBy(*all_labels).agg(
        *(F.sum(name).alias(name) for name in aggregations)
    )


def _volume_aggregations() -> dict[str, Column]:
    return {
        "nb_transactions": F.count("id_transaction"),
        "volume_fcfa": F.sum("montant_fcfa"),
        "nb_montants": F.count("montant_fcfa"),
    }


def _mean_amount() -> Column:
    return rounded_quotient("volume_fcfa", "nb_montants").alias("montant_moyen")


def _aggregate_successful_volume(star: Star, labels: dict[str, list[str]]) -> DataFrame:
    return aggregate_by_labels(
        star, star.facts.where(is_success()), labels, **_volume_aggregations()
    )


def market_shares(star: Star) -> DataFrame:
    """Return each operator's successful volume and its share of the total across operators."""
    shares = _aggregate_successful_volume(
        star, {"id_operateur": ["nom_operateur"]}
    ).select(
        "nom_operateur",
        "nb_transactions",
        col("volume_fcfa").alias("volume_total_fcfa"),
        share_of_total("volume_fcfa").alias("part_marche_pct"),
        _mean_amount(),
    )
    return sort_descending(shares, "volume_total_fcfa", "nom_operateur")


def trends_by_month(star: Star) -> DataFrame:
    """Aggregate facts of all statuses by month of the year.

    The same month in different years is combined into one row to show seasonality.
    """
    labels = {"id_date": ["mois", "nom_mois"]}
    monthly_totals = aggregate_by_labels(
        star,
        star.facts,
        labels,
        **_volume_aggregations(),
        nb_echecs=count_if(is_failure())
    )
    return monthly_totals.select(
        "mois",
        "nom_mois",
        "nb_transactions",
        "volume_fcfa",
        _mean_amount(),
        "nb_echecs",
    ).orderBy("mois", "nom_mois")


def failure_rates(star: Star) -> DataFrame:
    """Return status counts and the failure rate per operator.

    Facts with an unknown status count only toward the total. Facts without an id count only toward
    their status.
    """
    counts = aggregate_by_labels(
        star,
        star.facts,
        {"id_operateur": ["nom_operateur"]},
        total_transactions=F.count("id_transaction"),
        nb_succes=count_if(is_success()),
        nb_echecs=count_if(is_failure()),
        nb_en_attente=count_if(is_pending()),
    )
    rates = counts.withColumn(
        "taux_echec_pct", percent("nb_echecs", "total_transactions")
    )
    return sort_descending(rates, "taux_echec_pct", "nom_operateur")


def top_zones(star: Star, count: int = TOP_ZONES) -> DataFrame:
    """Return the top `count` sender zones by successful volume.

    Shares are computed over all zones, so the returned percentages may sum to less than 100.
    """
    zones = _aggregate_successful_volume(
        star, {"id_zone_exp": ["nom_zone", "region"]}
    ).select(
        "nom_zone",
        "region",
        "nb_transactions",
        "volume_fcfa",
        share_of_total("volume_fcfa").alias("part_volume_pct"),
        _mean_amount(),
    )
    return sort_descending(zones, "volume_fcfa", "nom_zone", "region").limit(count)


def ranking_by_month(star: Star) -> DataFrame:
    """Rank operators by successful volume within each month of the year."""
    labels = {"id_date": ["mois", "nom_mois"], "id_operateur": ["nom_operateur"]}
    return (
        _aggregate_successful_volume(star, labels)
        .withColumn("rang_mensuel", descending_rank("volume_fcfa", "mois").cast("long"))
        .orderBy("mois", "rang_mensuel", "nom_operateur")
        .select(
            "nom_mois",
            "nom_operateur",
            "volume_fcfa",
            "nb_transactions",
            "rang_mensuel",
        )
    )


def _select_top_candidate(
    name: str, candidates: DataFrame, score: str, *labels: str
) -> DataFrame:
    """Return one row with the top candidate's label and `valeur`, or nulls if there is none."""
    top_candidate = sort_descending(
        candidates.where(col("valeur").isNotNull()), score, *labels
    ).limit(1)
    return top_candidate.agg(
        lit(name).alias("indicateur"),
        first(labels[0]).alias("libelle"),
        first("valeur").alias("valeur"),
    )


def headline_figures(star: Star, scratch: Scratch) -> DataFrame:
    """Compute the four KPIs from a single aggregation of the facts by operator and zone key."""
    operator_zone_totals = scratch.store(
        star.facts.groupBy("id_operateur", "id_zone_exp").agg(
            volume(is_success()).alias("volume"),
            count_if(is_success()).alias("successes"),
            F.count("id_transaction").alias("identified"),
        )
    )
    sums = {name: F.sum(name) for name in ("volume", "successes", "identified")}
    operators = aggregate_by_labels(
        star, operator_zone_totals, {"id_operateur": ["nom_operateur"]}, **sums
    )
    zones = aggregate_by_labels(
        star, operator_zone_totals, {"id_zone_exp": ["nom_zone", "region"]}, **sums
    )

    def compute_volume_shares(totals: DataFrame) -> DataFrame:
        return totals.where(col("successes") > 0).withColumn(
            "valeur", share_of_total("volume")
        )

    success_rates = operators.withColumn("valeur", percent("successes", "identified"))
    kpis = [
        operator_zone_totals.agg(
            lit("volume_total").alias("indicateur"),
            lit(None).cast("string").alias("libelle"),
            total("volume").cast("double").alias("valeur"),
        ),
        _select_top_candidate(
            "operateur_leader",
            compute_volume_shares(operators),
            "volume",
            "nom_operateur",
        ),
        _select_top_candidate(
            "zone_active", compute_volume_shares(zones), "volume", "nom_zone", "region"
        ),
        _select_top_candidate(
            "meilleur_taux_succes", success_rates, "valeur", "nom_operateur"
        ),
    ]
    return reduce(DataFrame.unionByName, kpis)


def market_shares_from_transactions(
    transactions: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build facts and an operator dimension from raw transactions, then compute market shares."""
    clean_df = clean(transactions)
    operators = scratch.keep(operator_rows(operators_seen(labels_of(clean_df))))
    staged_facts = clean_df.select(
        "id_transaction",
        "montant_fcfa",
        "statut",
        col("operateur").alias("nom_operateur"),
    )
    facts = lookup_join(staged_facts, operators, "nom_operateur").drop("nom_operateur")
    return market_shares(Star({FACTS: facts, OPERATORS: operators.rows}.__getitem__))


def operator_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful volume, market share and mean amount per operator, by descending volume.

    Facts without an id are included in the volume and the mean, but not in the count.
    """
    return market_shares(Star.in_folder(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, volume, mean amount and failure count per month of the year.

    All statuses count, so volume includes failed payments here. The same month in different years
    is combined into one row.
    """
    return trends_by_month(Star.in_folder(spark, data_dir))


def operator_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status counts and the failure rate per operator, highest rate first.

    The denominator is the number of facts with an id, so it includes pending payments.
    """
    return failure_rates(Star.in_folder(spark, data_dir))


def top_sender_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sender zones by successful volume.

    Zones are identified by name and region. Shares are computed over all zones, not the top ten.
    """
    return top_zones(Star.in_folder(spark, data_dir))


def monthly_operator_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank operators by successful volume within each month of the year.

    Operators with equal volume share a rank, and the next rank is skipped.
    """
    return ranking_by_month(Star.in_folder(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total volume, leading operator, most active zone and best success rate.

    Each KPI is one row with a `libelle` and a `valeur`. For the leading operator and zone, the
    value is their percentage of successful volume.
    """
    return headline_figures(Star.in_folder(spark, data_dir), Scratch(spark, "headline"))


def raw_to_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute operator market share directly from the raw transactions.

    Runs cleaning and reporting end to end without a persisted star schema. Different spellings of
    an operator's name are treated as separate operators.
    """
    scratch = Scratch(spark, "raw-market-share")
    return market_shares_from_transactions(read_raw(spark, data_dir), scratch)
