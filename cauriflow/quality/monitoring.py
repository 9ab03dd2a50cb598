"""Feed monitoring: arrival latency, redeliveries and distribution drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    length,
    lit,
    log,
    sequence,
    struct,
    when,
)

from cauriflow.functions.columns import alias_columns
from cauriflow.functions.measures import (
    has_id,
    has_positive_amount,
    is_success,
    total,
    volume,
)
from cauriflow.functions.times import month_label, seconds_between
from cauriflow.operators.quantiles import exact_percentiles
from cauriflow.plans.batches import batch_day
from cauriflow.plans.cleaning import blank_to_null, clean, filter_valid_times
from cauriflow.quality.times import is_plausible
from cauriflow.schemas import SUCCESS
from cauriflow.sources.parquet import read_raw

BASELINE_DAYS = 28
# A population stability index (PSI) above this is conventionally treated as drift.
DRIFT_THRESHOLD = 0.1
# The threshold is raised by this multiple of the PSI expected from sampling noise alone.
DRIFT_NOISE_MARGIN = 3

_MISSING = "(absent)"


def arrival_delays(transactions: DataFrame) -> DataFrame:
    """Compute exact percentiles of the arrival delay per arrival month and operator.

    Rows timestamped after their arrival, or months before it, are excluded as clock errors.
    """
    delays = (
        filter_valid_times(transactions)
        .where(is_plausible())
        .select(
            month_label("recu_le").alias("annee_mois"),
            "operateur",
            seconds_between("date_heure", "recu_le").alias("delay"),
        )
    )
    percentiles = {"p50_s": 50, "p90_s": 90, "p99_s": 99, "delai_max_s": 100}
    return exact_percentiles(
        delays, ["annee_mois", "operateur"], "delay", **percentiles
    )


def summarize_redeliveries(transactions: DataFrame) -> DataFrame:
    """Summarize redelivered ids, changed fields and overcounted volume by month of first arrival.

    Overcounted volume is the successful volume of all rows minus that of each id's latest version.
    """

    def has_changed(column: Column) -> Column:
        return F.min(column) != F.max(column)

    change_flags = {
        "nb_statut_change": has_changed(coalesce("statut", lit(""))),
        "nb_montant_change": has_changed(col("montant_fcfa")),
        "nb_frais_change": has_changed(col("frais_fcfa")),
    }
    latest = F.max(struct("recu_le", "statut", "montant_fcfa"))
    deduplicated_volume = when(
        latest["statut"] == SUCCESS, latest["montant_fcfa"]
    ).otherwise(0)
    return (
        clean(transactions.where(has_id()))
        .groupBy("id_transaction")
        .agg(
            F.min("recu_le").alias("first"),
            count("*").alias("rows"),
            (volume(is_success()) - deduplicated_volume).alias("surplus"),
            *alias_columns(change_flags),
        )
        .groupBy(month_label("first").alias("annee_mois"))
        .agg(
            count("*").alias("nb_ids"),
            F.sum("rows").alias("nb_lignes"),
            count_if(col("rows") > 1).alias("nb_ids_relivres"),
            *(count_if(name).alias(name) for name in change_flags),
            F.sum("surplus").alias("volume_surcompte_fcfa"),
        )
    )


def _value_counts(raw: DataFrame) -> DataFrame:
    """Count rows per batch, attribute and value. Amounts are binned by number of digits."""
    num_digits = length(col("montant_fcfa").cast("string")).cast("string")
    amount_bin = when(has_positive_amount(), num_digits).when(
        ~has_positive_amount(), "0"
    )
    attributes = ["operateur", "statut", "type_transaction", "chiffres_montant"]
    return (
        blank_to_null(raw)
        .withColumn("chiffres_montant", amount_bin)
        .groupBy(batch_day().alias("day"), *attributes)
        .count()
        .unpivot(["day", "count"], attributes, "attribut", "value")
        .fillna({"value": _MISSING})
        .groupBy("day", "attribut", "value")
        .agg(F.sum("count").alias("rows"))
    )


def drift_by_batch(raw: DataFrame, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Compute the population stability index per batch and attribute against a trailing baseline.

    Counts are smoothed by adding 0.5, so the index stays finite when a value appears or disappears.
    """
    is_current = col("jour_lot") == col("day")
    bin_counts = (
        _value_counts(raw)
        .withColumn(
            "jour_lot", explode(sequence("day", date_add("day", baseline_days)))
        )
        .groupBy("jour_lot", "attribut", "value")
        .agg(
            total("rows", is_current).alias("now"),
            total("rows", ~is_current).alias("before"),
        )
    )

    def share(count_col: str) -> Column:
        smoothed = col(count_col) + 0.5
        return smoothed / F.sum(smoothed).over(
            Window.partitionBy("jour_lot", "attribut")
        )

    psi_term = (share("now") - share("before")) * log(share("now") / share("before"))
    batch_size = col("nb_lignes")
    baseline_size = col("nb_lignes_anterieures")
    noise_psi = (col("values") - 1) * (1 / batch_size + 1 / baseline_size)
    return (
        bin_counts.withColumn("term", psi_term)
        .groupBy("jour_lot", "attribut")
        .agg(
            F.sum("now").alias("nb_lignes"),
            F.sum("before").alias("nb_lignes_anterieures"),
            F.round(F.sum("term"), 6).alias("indice"),
            F.max(struct(F.round("term", 9), "value"))["value"].alias(
                "valeur_principale"
            ),
            count("*").alias("values"),
        )
        .where((batch_size > 0) & (baseline_size > 0))
        .withColumn(
            "derive", col("indice") > DRIFT_THRESHOLD + DRIFT_NOISE_MARGIN * noise_psi
        )
        .drop("values")
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment-to-arrival latency percentiles in seconds, per operator and arrival month.

    Use them to choose a batch delay or streaming watermark long enough to capture nearly every
    payment.
    """
    return arrival_delays(read_raw(spark, data_dir))


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered payment counts, changed fields and the resulting overcounted volume.

    Returns one row per month of first arrival.
    """
    return summarize_redeliveries(read_raw(spark, data_dir))


def batch_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each daily batch's distribution of operators, statuses, types and amounts.

    `indice` is the PSI against the previous 28 days, and `valeur_principale` is the value that
    contributes most to it. `derive` flags drift beyond the sampling noise for the batch size.
    """
    return drift_by_batch(read_raw(spark, data_dir))
