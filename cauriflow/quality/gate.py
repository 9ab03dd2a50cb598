"""A quality gate that publishes a daily batch only if its anomaly rate is within a threshold."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, when

from cauriflow.concurrency import run_concurrently
from cauriflow.functions.measures import has_positive_amount
from cauriflow.functions.numeric import percent
from cauriflow.operators.joins import lookup_join
from cauriflow.plans.batches import with_batch_day
from cauriflow.plans.cleaning import clean
from cauriflow.sources.parquet import read_raw_stage
from cauriflow.sources.scratch import Scratch
from cauriflow.sources.table_set import TableSet, get_partition_names

MAX_ANOMALY_PERCENT = 2

PUBLISHED = "lots_publies"
HELD = "lots_retenus"
QUARANTINED = "anomalies"


def _anomaly_conditions() -> dict[str, Column]:
    amount = col("montant_fcfa")
    return {
        "montant_absent": amount.isNull(),
        "montant_zero": amount == 0,
        "montant_negatif": amount < 0,
    }


def assess_batches(
    raw_df: DataFrame, max_percent: float = MAX_ANOMALY_PERCENT
) -> DataFrame:
    """Count each batch's raw, clean and anomalous rows and flag whether it can be published."""
    counts_df = (
        with_batch_day(raw_df)
        .groupBy("jour_lot")
        .agg(
            count("*").alias("nb_lignes_brutes"),
            count_if(has_positive_amount()).alias("nb_lignes_propres"),
            *(
                count_if(condition).alias(f"nb_{name}")
                for name, condition in _anomaly_conditions().items()
            ),
        )
    )
    anomaly_count = col("nb_lignes_brutes") - col("nb_lignes_propres")
    return counts_df.withColumns(
        {
            "taux_anomalies_pct": percent(anomaly_count, "nb_lignes_brutes"),
            "publie": anomaly_count * 100 <= col("nb_lignes_brutes") * max_percent,
        }
    )


def gate_batches(
    raw_df: DataFrame,
    tables: TableSet,
    scratch: Scratch,
    max_percent: float = MAX_ANOMALY_PERCENT,
) -> DataFrame:
    """Route rows to the published, held and quarantine tables and return each batch's gate result.

    Reprocessing a batch replaces it atomically in all three tables, even if its result has
    changed. Other batches are unaffected.
    """
    gate_results = scratch.keep(assess_batches(raw_df, max_percent))
    batch_day = col("jour_lot")
    clean_df = with_batch_day(clean(raw_df))

    def filter_batches(condition: Column) -> DataFrame:
        return lookup_join(
            clean_df, gate_results.where(condition), "jour_lot", "left_semi"
        )

    reason = coalesce(
        *(
            when(condition, reason)
            for reason, condition in _anomaly_conditions().items()
        )
    )
    anomalies_df = with_batch_day(raw_df).where(
        col("montant_fcfa").isNull() | ~has_positive_amount()
    )
    outputs = {
        QUARANTINED: anomalies_df.withColumn("raison", reason),
        PUBLISHED: filter_batches(col("publie")),
        HELD: filter_batches(~col("publie")),
    }
    partitions = get_partition_names(gate_results.rows, batch_day)

    def write_output(table: str) -> None:
        update.replace_slices(table, outputs[table], batch_day, partitions)

    with tables.update() as update:
        run_concurrently(tables.spark, write_output, outputs)
    return gate_results.rows


def batch_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality gate to every daily batch of raw transactions and return the results.

    Missing, zero or negative amounts in more than 2% of a batch's rows suggest a broken upstream
    export, so even the batch's valid rows are withheld from publication.
    """
    scratch = Scratch(spark, "quality-gate")
    tables = TableSet(spark, scratch.path("batches"))
    return gate_batches(read_raw_stage(spark, data_dir), tables, scratch)
