"""Surrogate keys and uniqueness checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from cauriflow.errors import DataError

KEY_BUCKETS = 256


def assign_surrogate_keys(
    df: DataFrame, natural_key: str, key_col: str, above: int = 0
) -> DataFrame:
    """Assign unique surrogate keys greater than `above`, deterministic for a given input set.

    Natural keys are hashed into buckets and numbered within each, and the buckets are interleaved.
    This leaves gaps in the surrogate keys but avoids a single-partition sort.
    """
    bucket = pmod(xxhash64(natural_key), lit(KEY_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(natural_key))
        .cast("long")
    )
    return df.withColumn(key_col, (row_number - 1) * KEY_BUCKETS + bucket + (above + 1))


def get_max_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum key, or 0 if there are no positive keys."""
    return max(df.agg(F.max(key_col)).first()[0] or 0, 0)


def distinct_per_column(df: DataFrame) -> DataFrame:
    """Return each column's distinct values in one pass, one per row with the other columns null."""
    grouping_sets = [[column] for column in df.columns]
    return (
        df.groupingSets(grouping_sets, *df.columns).agg(count("*")).select(*df.columns)
    )


def require_unique(df: DataFrame, column: str, table: str) -> None:
    """Raise `DataError` if `column` has duplicates, since a join on it would fan out."""
    duplicate = df.groupBy(column).count().where(col("count") > 1).first()
    if duplicate is not None:
        raise DataError(f"{table} holds {column} {duplicate[column]!r} more than once")
