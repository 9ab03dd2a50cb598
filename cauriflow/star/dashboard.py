"""Time-series metrics for the dashboard. As in the reports, facts are aggregated before joining."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, explode, unix_date

from cauriflow.functions.columns import alias_columns
from cauriflow.functions.measures import is_failure, is_success, volume
from cauriflow.functions.numeric import percent
from cauriflow.functions.times import month_label, month_number, month_start
from cauriflow.operators.ranking import share_of_total
from cauriflow.star.model import FACT_KEYS, Star
from cauriflow.star.reports import aggregate_by_labels

_DAY_AND_OPERATOR = {"id_date": ["jour"], "id_operateur": ["nom_operateur"]}


def _dashboard_aggregates() -> dict[str, Column]:
    return {
        "nb_transactions": count("id_transaction"),
        "nb_echecs": count_if(is_failure()),
        "volume_fcfa": volume(is_success()),
    }


def build_cube(star: Star) -> DataFrame:
    """Compute all subtotals by month, region and operator. Unmatched keys get null labels.

    `niveau` is the grouping ID bitmask of rolled-up columns: 4 = month, 2 = region, 1 = operator.
    """
    aggregates = _dashboard_aggregates()
    totals = star.facts.groupBy(*FACT_KEYS).agg(*alias_columns(aggregates))
    for key in FACT_KEYS:
        totals = totals.join(star.dimension(key), key, "left")
    group_columns = ["annee_mois", "region", "nom_operateur"]
    grouping_id = F.grouping_id().cast("int")
    return (
        totals.withColumn("annee_mois", month_label("jour"))
        .cube(*group_columns)
        .agg(
            grouping_id.alias("niveau"),
            *(F.sum(name).alias(name) for name in aggregates)
        )
        .select("niveau", *group_columns, *aggregates)
    )


def compute_market_share_trends(star: Star) -> DataFrame:
    """Compute volume, market share and growth per operator and calendar month.

    Growth is null if the operator has no successful transactions in the comparison month.
    """
    monthly_volumes = (
        aggregate_by_labels(
            star, star.facts.where(is_success()), _DAY_AND_OPERATOR, volume=volume()
        )
        .groupBy(month_start("jour").alias("month"), "nom_operateur")
        .agg(F.sum("volume").alias("volume_fcfa"))
    )

    def growth_pct(lag_months: int) -> Column:
        operator_window = Window.partitionBy("nom_operateur").orderBy(
            month_number("month")
        )
        prior_volume = F.max("volume_fcfa").over(
            operator_window.rangeBetween(-lag_months, -lag_months)
        )
        return percent(col("volume_fcfa") - prior_volume, prior_volume)

    return monthly_volumes.select(
        month_label("month").alias("annee_mois"),
        "nom_operateur",
        "volume_fcfa",
        share_of_total("volume_fcfa", "month").alias("part_marche_pct"),
        growth_pct(1).alias("croissance_mois_pct"),
        growth_pct(12).alias("croissance_an_pct"),
    )


def compute_rolling_metrics(star: Star) -> DataFrame:
    """Compute rolling metrics for every operator and date, including dates with no facts."""
    aggregates = _dashboard_aggregates()
    calendar = star.dimension("id_date").agg(collect_set("jour")).scalar()
    daily_totals = (
        star.dimension("id_operateur")
        .select("nom_operateur")
        .distinct()
        .withColumn("calendar", calendar)
        .select(explode("calendar").alias("jour"), "nom_operateur")
        .join(
            aggregate_by_labels(star, star.facts, _DAY_AND_OPERATOR, **aggregates),
            ["jour", "nom_operateur"],
            "left",
        )
        .fillna(0, list(aggregates))
    )
    window_7d = (
        Window.partitionBy("nom_operateur")
        .orderBy(unix_date("jour"))
        .rangeBetween(-6, 0)
    )
    window_mtd = Window.partitionBy("nom_operateur", month_start("jour")).orderBy(
        "jour"
    )
    failure_rate = percent(
        F.sum("nb_echecs").over(window_7d), F.sum("nb_transactions").over(window_7d)
    )
    return daily_totals.select(
        "jour",
        "nom_operateur",
        "volume_fcfa",
        F.sum("volume_fcfa").over(window_mtd).alias("volume_mois_fcfa"),
        F.sum("volume_fcfa").over(window_7d).alias("volume_7j_fcfa"),
        failure_rate.alias("taux_echec_7j_pct"),
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard metrics for every combination of month, region and operator.

    All subtotals are precomputed, so the dashboard only has to filter. Facts with unmatched keys
    are counted under a null label rather than dropped.
    """
    return build_cube(Star.in_folder(spark, data_dir))


def monthly_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's monthly market share and its MoM and YoY volume growth.

    Only successful transactions count. Unlike the standard reports, this groups by both year and
    month.
    """
    return compute_market_share_trends(Star.in_folder(spark, data_dir))


def rolling_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily, month-to-date and rolling seven-day KPIs per operator.

    Every operator has a row for every day in the date dimension. Volumes include only successful
    transactions; the failure rate is failures as a percentage of facts with a non-null ID.
    """
    return compute_rolling_metrics(Star.in_folder(spark, data_dir))
