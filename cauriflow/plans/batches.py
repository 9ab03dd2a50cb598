"""Idempotent daily batch loads and monthly compaction for the clean stage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    desc,
    floor,
    greatest,
    input_file_name,
    least,
    lit,
    pmod,
    xxhash64,
)

from cauriflow.errors import DataError
from cauriflow.functions.times import day_of, month_label, start_of
from cauriflow.operators.joins import lookup_join, size_in_memory
from cauriflow.plans.cleaning import clean
from cauriflow.sources.parquet import (
    read_with_schema_of,
    read_raw_stage,
    write_partitions,
)
from cauriflow.sources.scratch import Scratch
from cauriflow.sources.table_set import TableSet

CLEAN_BY_MONTH = "transactions_propres"
ROWS_PER_FILE = 2_000_000
# Uncompressed size of the rows in the writer task's memory.
BYTES_PER_FILE = 256 * 1024**2
# Lower bound on rows per file when splitting a month by byte size, regardless of row width.
MIN_ROWS_PER_FILE = 100_000
RETRIED_BATCHES = 7


def batch_day() -> Column:
    """Return a row's batch date, which is the day it was received."""
    return day_of("recu_le")


def with_batch_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("jour_lot", batch_day())


def load_batches(clean_df: DataFrame, target: str) -> None:
    """Overwrite only the batch partitions present in `clean_df`."""
    write_partitions(with_batch_day(clean_df), target, "jour_lot", keep_others=True)


def latest_batches(rows: DataFrame, count: int) -> DataFrame:
    batch_days_df = (
        with_batch_day(rows).select("jour_lot").distinct().orderBy(desc("jour_lot"))
    )
    (start_date,) = batch_days_df.limit(count).agg(F.min("jour_lot")).first()
    return rows.where(col("recu_le") >= start_of(start_date))


def _plan_monthly_files(
    rows: DataFrame, rows_per_file: int, bytes_per_file: int
) -> DataFrame:
    """Compute each month's `_rows` and `_files` counts and its first global file index `_first`."""
    row_count = F.count("*")
    files_by_size = least(
        ceil(size_in_memory(rows) / bytes_per_file),
        floor(row_count / MIN_ROWS_PER_FILE),
    )
    file_count = greatest(ceil(row_count / rows_per_file), files_by_size)
    monthly_df = rows.groupBy("_month").agg(
        row_count.alias("_rows"), file_count.alias("_files")
    )
    cumulative_files = F.sum("_files").over(Window.orderBy("_month"))
    return monthly_df.withColumn("_first", cumulative_files - col("_files"))


def compact_by_month(
    stage: DataFrame,
    target: TableSet,
    rows_per_file: int = ROWS_PER_FILE,
    bytes_per_file: int = BYTES_PER_FILE,
) -> None:
    """Compact a stage, read directly from Parquet, into large files per payment month.

    Each month's file count depends on its row count and byte size. One task writes each file, so a
    larger stage uses more tasks rather than larger ones. Rows are distributed by source file path
    and row index, which is deterministic and also spreads duplicate rows. The new layout is
    published only if its row count matches the input.
    """
    month = coalesce(month_label("date_heure"), lit("none"))
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    source_df = stage.withColumns({"_month": month, "_place": position_hash})
    with Scratch(
        stage.sparkSession, "compaction"
    ) as scratch, target.update() as update:
        plan = scratch.keep(
            _plan_monthly_files(
                source_df.drop("_place"), rows_per_file, bytes_per_file
            ),
            rows=F.sum("_rows"),
            files=F.sum("_files"),
        )
        file_index = (col("_first") + pmod("_place", "_files")).cast("int")
        repartitioned_df = (
            lookup_join(source_df, plan, "_month", "inner")
            .repartitionById(plan.metrics["files"] or 1, file_index)
            .drop("_month", "_place", "_rows", "_files", "_first")
        )
        update.replace(CLEAN_BY_MONTH, repartitioned_df, month, rebalance=False)
        input_count = plan.metrics["rows"] or 0
        output_count = update.read(CLEAN_BY_MONTH).count()
        if output_count != input_count:
            raise DataError(f"compaction turned {input_count} rows into {output_count}")


def idempotent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches, reload the last week to simulate a retry, and return per-batch totals.

    A batch contains the clean rows received on one day. Totals are read back from the target to
    show that the retry introduced no duplicates.
    """
    target = Scratch(spark, "idempotent-load").path("batches")
    clean_df = clean(read_raw_stage(spark, data_dir))
    load_batches(clean_df, target)
    load_batches(latest_batches(clean_df, RETRIED_BATCHES), target)
    return (
        read_with_schema_of(with_batch_day(clean_df), target)
        .groupBy("jour_lot")
        .agg(
            F.count("*").alias("nb_lignes"),
            F.sum("montant_fcfa").alias("volume_fcfa"),
            F.sum("frais_fcfa").alias("frais_total_fcfa"),
        )
    )


def clean_stage_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean stage partitioned by batch, compact it by month and summarize the layout.

    Daily batches produce many small files and store late-arriving rows outside their payment month.
    The result has the row count, volume, source batch count and file count for each payment month.
    Undated rows are grouped under a null month.
    """
    scratch = Scratch(spark, "stage-compaction")
    batches_df = with_batch_day(clean(read_raw_stage(spark, data_dir)))
    write_partitions(batches_df, scratch.path("batches"), "jour_lot")
    monthly_tables = TableSet(spark, scratch.path("months"))
    compact_by_month(
        read_with_schema_of(batches_df, scratch.path("batches")), monthly_tables
    )
    return (
        monthly_tables.read(CLEAN_BY_MONTH)
        .withColumn("fichier", input_file_name())
        .groupBy(month_label("date_heure").alias("annee_mois"), "jour_lot", "fichier")
        .agg(
            F.count("*").alias("nb_lignes"), F.sum("montant_fcfa").alias("volume_fcfa")
        )
        .groupBy("annee_mois")
        .agg(
            F.sum("nb_lignes").alias("nb_lignes"),
            F.sum("volume_fcfa").alias("volume_fcfa"),
            count_distinct("jour_lot").alias("nb_lots"),
            count_distinct("fichier").alias("nb_fichiers"),
        )
    )
