"""Payment flows between zones. All windows run over zone aggregates, not individual payments."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from cauriflow.functions.measures import total
from cauriflow.functions.times import month_label, month_start
from cauriflow.operators.ranking import descending_rank, share_of_total
from cauriflow.plans.cleaning import filter_dated_successes, successes
from cauriflow.schemas import UNKNOWN_ZONE
from cauriflow.sources.parquet import read_raw

_FROM = "zone_expediteur"
_TO = "zone_beneficiaire"


def aggregate_corridor_flows(transactions: DataFrame) -> DataFrame:
    """Aggregate flows between distinct known zones. Misspelt names count as separate zones."""
    origin, destination = col(_FROM), col(_TO)
    flows = (
        successes(transactions)
        .where(
            (origin != destination)
            & (origin != UNKNOWN_ZONE)
            & (destination != UNKNOWN_ZONE)
        )
        .groupBy(_FROM, _TO)
        .agg(count("*").alias("nb_lignes"), F.sum("montant_fcfa").alias("volume_fcfa"))
    )
    zone_pair_window = Window.partitionBy(least(_FROM, _TO), greatest(_FROM, _TO))
    return flows.withColumns(
        {
            "part_sortante_pct": share_of_total("volume_fcfa", _FROM),
            "rang": descending_rank("volume_fcfa", _FROM).cast("long"),
            "volume_retour_fcfa": F.sum("volume_fcfa").over(zone_pair_window)
            - col("volume_fcfa"),
        }
    )


def compute_net_flows(transactions: DataFrame) -> DataFrame:
    """Compute internal, outgoing, incoming and net volume by zone and month.

    A missing sender or recipient zone maps to the unknown zone, so each month's net flows sum to 0.
    """
    flows = (
        filter_dated_successes(transactions)
        .fillna({_FROM: UNKNOWN_ZONE})
        .groupBy(month_start("date_heure").alias("month"), _FROM, _TO)
        .agg(F.sum("montant_fcfa").alias("volume"))
        .withColumn("internal", col(_FROM) == col(_TO))
    )

    def sum_volume(side: str, internal: bool) -> Column:
        return total("volume", (col("side") == side) & (col("internal") == internal))

    return (
        flows.unpivot(["month", "volume", "internal"], [_FROM, _TO], "side", "nom_zone")
        .groupBy(month_label("month").alias("annee_mois"), "nom_zone")
        .agg(
            sum_volume(_FROM, internal=True).alias("interne_fcfa"),
            sum_volume(_FROM, internal=False).alias("sortant_fcfa"),
            sum_volume(_TO, internal=False).alias("entrant_fcfa"),
        )
        .withColumn("solde_fcfa", col("entrant_fcfa") - col("sortant_fcfa"))
        .withColumn(
            "solde_cumule_fcfa",
            F.sum("solde_fcfa").over(
                Window.partitionBy("nom_zone").orderBy("annee_mois")
            ),
        )
    )


def inter_city_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successful volume between zones, with each corridor's share, rank and reverse flow.

    Share and rank are computed within each origin zone.
    """
    return aggregate_corridor_flows(read_raw(spark, data_dir))


def zone_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly and cumulative net flow for each zone.

    Net flow is incoming minus outgoing volume. Intra-zone payments are reported separately and do
    not affect it.
    """
    return compute_net_flows(read_raw(spark, data_dir))
