"""Warehouse checks: referential integrity of the fact table and reconciliation with the source."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, zeroifnull

from cauriflow.functions.columns import alias_columns, null_if_empty
from cauriflow.functions.measures import has_id, total
from cauriflow.functions.times import day_of, month_label
from cauriflow.operators.joins import lookup_join, measure
from cauriflow.operators.ranking import max_stored_row_per_key
from cauriflow.plans.cleaning import clean
from cauriflow.sources.parquet import read_raw, write_table
from cauriflow.sources.scratch import Scratch
from cauriflow.star.model import FACT_KEYS, Star

CONFORMING = "conforme"

_VERSION_ORDER = ("recu_le", "statut", "montant_fcfa", "date_heure")


def key_integrity(star: Star) -> DataFrame:
    """Count matched, null-key and orphaned facts and unused dimension members per foreign key."""
    key_usage = (
        star.facts.groupBy(*FACT_KEYS)
        .agg(count("*").alias("facts"), F.sum("montant_fcfa").alias("volume"))
        .unpivot(["facts", "volume"], list(FACT_KEYS), "cle", "value")
        .groupBy("cle", "value")
        .agg(F.sum("facts").alias("facts"), F.sum("volume").alias("volume"))
    )
    dimension_members = reduce(
        DataFrame.union,
        (star.dimension(key).select(lit(key), key, lit(True)) for key in FACT_KEYS),
    ).toDF("cle", "value", "member")
    is_member = col("member").isNotNull()
    is_orphan = ~is_member & col("value").isNotNull()
    metrics = {
        "nb_valides": total("facts", is_member),
        "nb_nuls": total("facts", col("value").isNull()),
        "nb_orphelins": total("facts", is_orphan),
        "nb_cles_orphelines": count_if(is_orphan),
        "volume_perdu_fcfa": total("volume", ~is_member),
        "nb_membres_inutilises": count_if(is_member & col("facts").isNull()),
    }
    key_names = key_usage.sparkSession.tvf.explode(lit(list(FACT_KEYS))).toDF("cle")
    return (
        key_usage.join(dimension_members, ["cle", "value"], "full")
        .unionByName(key_names, allowMissingColumns=True)
        .groupBy("cle")
        .agg(*alias_columns(metrics))
    )


def classify_ids(transactions: DataFrame, star: Star) -> DataFrame:
    """Return the month, reconciliation class and amount difference per source or warehouse id."""
    versions = clean(transactions.where(has_id())).select(
        "id_transaction", *_VERSION_ORDER
    )
    source = max_stored_row_per_key(versions, ["id_transaction"], _VERSION_ORDER)
    date_dim = measure(star.dimension("id_date").select("id_date", "jour"))
    warehouse = (
        lookup_join(star.facts.where(has_id()), date_dim, "id_date")
        .groupBy("id_transaction")
        .agg(
            count("*").alias("facts"),
            F.sum("montant_fcfa").alias("fact_amount"),
            F.max(null_if_empty("statut")).alias("fact_status"),
            F.min("jour").alias("fact_day"),
        )
    )
    classification = (
        when(col("facts").isNull(), "absent_entrepot")
        .when(col("montant_fcfa").isNull(), "absent_source")
        .when(col("facts") > 1, "doublon")
        .when(~col("montant_fcfa").eqNullSafe(col("fact_amount")), "montant")
        .when(~col("statut").eqNullSafe(col("fact_status")), "statut")
        .otherwise(CONFORMING)
    )
    return source.join(warehouse, "id_transaction", "full").select(
        "id_transaction",
        month_label(coalesce(day_of("date_heure"), "fact_day")).alias("annee_mois"),
        classification.alias("classe"),
        (zeroifnull("montant_fcfa") - zeroifnull("fact_amount")).alias("ecart_fcfa"),
    )


def reconcile(
    transactions: DataFrame, star: Star, output_path: str, scratch: Scratch
) -> DataFrame:
    """Write mismatched ids to `output_path` and return totals per month and class."""
    classified = scratch.store(classify_ids(transactions, star))
    write_table(classified.where(col("classe") != CONFORMING), output_path)
    return classified.groupBy("annee_mois", "classe").agg(
        count("*").alias("nb_ids"), F.sum("ecart_fcfa").alias("ecart_fcfa")
    )


def fact_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fact rows and volume missing from reports due to null or orphaned foreign keys.

    The reports join facts to dimensions, which silently drops these rows. Returns one row for
    each of the three foreign keys.
    """
    return key_integrity(Star.in_folder(spark, data_dir))


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile clean transactions with warehouse facts by id and summarize per month.

    Each id gets the first class that applies: missing on one side, duplicated, amount mismatch,
    status mismatch or conforming. Non-conforming ids are written to the scratch directory.
    """
    scratch = Scratch(spark, "reconciliation")
    star = Star.in_folder(spark, data_dir)
    return reconcile(
        read_raw(spark, data_dir), star, scratch.path("differences"), scratch
    )
