"""Reproducible stratified sampling of payments for manual audit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, least, lit, row_number, xxhash64

from cauriflow.functions.measures import has_id
from cauriflow.operators.joins import null_safe_join
from cauriflow.plans.cleaning import clean
from cauriflow.sources.parquet import read_raw

IDS_PER_STRATUM = 50
DEFAULT_SEED = 2024

_STRATUM = ["operateur", "statut"]


def stratified_sample(
    transactions: DataFrame,
    sample_size: int = IDS_PER_STRATUM,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample up to `sample_size` distinct ids per operator and status, with sampling weights.

    Selecting the smallest seeded hashes makes the sample uniform within a stratum and independent
    of input order. Each task emits only its local top `sample_size` ids per stratum.
    """
    ids = (
        clean(transactions.where(has_id()))
        .select(*_STRATUM, "id_transaction")
        .distinct()
    )
    stratum_sizes = ids.groupBy(*_STRATUM).agg(count("*").alias("taille_strate"))
    seeded_hash = xxhash64(lit(seed), *_STRATUM, "id_transaction")
    window = Window.partitionBy(*_STRATUM).orderBy(seeded_hash, "id_transaction")
    sample = ids.withColumn("rang", row_number().over(window)).where(
        col("rang") <= sample_size
    )
    weight = col("taille_strate") / least("taille_strate", lit(sample_size))
    return null_safe_join(sample, stratum_sizes, _STRATUM).select(
        *_STRATUM, "rang", "id_transaction", "taille_strate", weight.alias("poids")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 50 payments per operator and status.

    Rare strata are covered as well as common ones. Weight each finding by `poids` to get an
    estimate for all payments.
    """
    return stratified_sample(read_raw(spark, data_dir))
