"""Operators for multisets: tables that may contain duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from cauriflow.session import parallelism

COPIES_PER_PORTION = 10_000


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column.

    Counts are split into chunks and repartitioned first, so that no single task has to generate
    every copy of a high-count row.
    """
    chunk_starts = sequence(lit(0), col(count_col) - 1, lit(COPIES_PER_PORTION))
    chunk_size = least(col(count_col) - col("_start"), lit(COPIES_PER_PORTION))
    return (
        df.where(col(count_col) > 0)
        .withColumn("_start", explode(chunk_starts))
        .repartition(parallelism(df.sparkSession))
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .drop(count_col, "_start", "_copy")
    )
