"""Approximate metrics using fixed-size, mergeable sketches to minimize shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_date,
)

from cauriflow.functions.measures import is_success
from cauriflow.functions.times import day_of, month_label
from cauriflow.operators.joins import lookup_join, measure
from cauriflow.operators.skew import task_salt
from cauriflow.plans.cleaning import (
    filter_dated_successes,
    keep_positive_amounts,
    successes,
)
from cauriflow.sources.parquet import read_raw, write_table
from cauriflow.sources.scratch import Scratch
from cauriflow.star.model import Star

# 2^14 registers or entries give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14
ACTIVE_WINDOW_DAYS = 30
# Quantile rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000
HEAVY_HITTER_SHARE = 0.005
# Number of salt buckets for the partial merge when every task emits sketches for the same few keys.
MERGE_GROUPS = 512

_SENDER_AND_OPERATOR = ["id_expediteur", "operateur"]


def build_daily_sender_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of senders with successful payments for each operator and day."""
    return (
        filter_dated_successes(transactions)
        .dropna(subset=_SENDER_AND_OPERATOR)
        .groupBy("operateur", day_of("date_heure").alias("jour"))
        .agg(
            count("*").alias("nb_lignes"),
            hll_sketch_agg("id_expediteur", SKETCH_BITS).alias("expediteurs"),
        )
    )


def active_senders(
    sketches: DataFrame, window_days: int = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Estimate daily and rolling active senders from stored sketches, without scanning payments."""
    rolling_window = (
        Window.partitionBy("operateur")
        .orderBy(unix_date("jour"))
        .rangeBetween(1 - window_days, 0)
    )
    merged_sketch = hll_union_agg("expediteurs").over(rolling_window)
    return sketches.select(
        "operateur",
        "jour",
        "nb_lignes",
        hll_sketch_estimate("expediteurs").alias("nb_actifs_jour"),
        hll_sketch_estimate(merged_sketch).alias(f"nb_actifs_{window_days}j"),
    )


def estimate_amount_quantiles(star: Star) -> DataFrame:
    """Estimate amount quantiles by month and operator by merging per-task sketches."""
    month_lookup = star.dimension("id_date").select(
        "id_date", month_label("jour").alias("annee_mois")
    )
    facts = star.facts.where(is_success() & col("montant_fcfa").isNotNull())
    facts = facts.select("id_date", "id_operateur", "montant_fcfa")
    facts = lookup_join(facts, measure(month_lookup), "id_date", "inner")
    facts = lookup_join(
        facts, measure(star.dimension("id_operateur")), "id_operateur", "inner"
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "montant_fcfa", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return facts.groupBy("annee_mois", "nom_operateur").agg(
        count("*").alias("nb_lignes"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def find_heavy_hitters(
    transactions: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find all recipients with at least `min_share` of payments, and none below 80% of that share.

    The frequent-items sketch tracks enough wallets to keep its error under 10% of `min_share`, so
    filtering the estimates at 90% of `min_share` satisfies both guarantees.
    """
    top_k = lit(math.ceil(1 / (0.8 * min_share)))
    max_items_tracked = lit(math.ceil(50 / min_share))
    sketch = call_function(
        "approx_top_k_accumulate", col("id_beneficiaire"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    return (
        keep_positive_amounts(transactions)
        .where(col("id_beneficiaire").isNotNull())
        .groupBy(task_salt(MERGE_GROUPS))
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("nb_total"))
        .withColumn("top", call_function("approx_top_k_estimate", col("sketch"), top_k))
        .select(inline("top").alias("id_beneficiaire", "nb_estime"), "nb_total")
        .where(col("nb_estime") >= col("nb_total") * (0.9 * min_share))
    )


def estimate_operator_overlap(transactions: DataFrame, scratch: Scratch) -> DataFrame:
    """Estimate sender overlap by joining per-operator theta sketches, not senders or payments."""
    sketches = scratch.keep(
        successes(transactions)
        .dropna(subset=_SENDER_AND_OPERATOR)
        .groupBy("operateur", task_salt(MERGE_GROUPS))
        .agg(theta_sketch_agg("id_expediteur", SKETCH_BITS).alias("senders"))
        .groupBy("operateur")
        .agg(theta_union_agg("senders", SKETCH_BITS).alias("senders"))
        .withColumn("place", row_number().over(Window.orderBy("operateur")))
    )
    sketches_b = sketches.rows.where(col("place") > 1).select(
        col("operateur").alias("operateur_b"),
        col("senders").alias("senders_b"),
        explode(sequence(lit(1), col("place") - 1)).alias("place"),
    )
    union_size = theta_sketch_estimate(theta_union("senders", "senders_b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("senders", "senders_b")
    )
    return lookup_join(sketches_b, sketches, "place", "inner").select(
        col("operateur").alias("operateur_a"),
        "operateur_b",
        union_size.alias("nb_union"),
        least(intersection_size, union_size).alias("nb_communs"),
    )


def approx_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sender sketches and estimate each operator's daily and 30-day active senders.

    Daily distinct counts are not additive, but their sketches can be merged. The standard error
    is under 1%.
    """
    path = Scratch(spark, "active-senders").path("sketches")
    return active_senders(
        write_table(build_daily_sender_sketches(read_raw(spark, data_dir)), path).rows
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of successful payment amounts by month and operator.

    Each value is an observed amount with a relative rank error of at most `1 / QUANTILE_ACCURACY`
    within its group.
    """
    return estimate_amount_quantiles(Star.in_folder(spark, data_dir))


def heavy_hitter_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets, such as billers, that receive at least 0.5% of payments.

    Uses a single-pass sketch instead of counting every wallet. `nb_total` is the exact number of
    payments with a recipient.
    """
    return find_heavy_hitters(read_raw(spark, data_dir))


def approx_operator_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of senders shared by each pair of operators.

    Pairs with no overlap are included. `nb_union` estimates the senders who used either operator.
    """
    return estimate_operator_overlap(
        read_raw(spark, data_dir), Scratch(spark, "operator-overlap")
    )
