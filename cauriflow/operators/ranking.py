"""Percentage shares, ranking and per-key deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, rank, struct

from cauriflow.functions.columns import quoted
from cauriflow.functions.numeric import percent
from cauriflow.operators.skew import HotKeys
from cauriflow.session import parallelism

ROWS_PER_SORT = 250_000


def share_of_total(measure: str, *partition_by: str) -> Column:
    """Return `measure` as a percentage of the total. Intended for rows already grouped by label."""
    return percent(measure, F.sum(measure).over(Window.partitionBy(*partition_by)))


def descending_rank(measure: str, *partition_by: str) -> Column:
    """Rank by `measure` descending, nulls first. Ties share a rank and leave a gap (1, 1, 3)."""
    return rank().over(
        Window.partitionBy(*partition_by).orderBy(desc_nulls_first(measure))
    )


def sort_descending(df: DataFrame, measure: str, *label_cols: str) -> DataFrame:
    """Sort by `measure` descending, nulls first, breaking ties by `label_cols`."""
    return df.orderBy(desc_nulls_first(measure), *map(asc_nulls_last, label_cols))


def filter_top_ranked(
    df: DataFrame, measure: str, partition_by: Sequence[str], max_rank: int
) -> DataFrame:
    """Add each row's rank within its group as `rang` and keep ranks up to `max_rank`.

    Filtering directly on the rank lets Spark push the limit into each map task, which avoids
    shuffling an entire large group to one reducer.
    """
    ranked_df = df.withColumn("rang", descending_rank(measure, *partition_by))
    return ranked_df.where(col("rang") <= max_rank).withColumn(
        "rang", col("rang").cast("long")
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn
) -> DataFrame:
    other_cols = [quoted(name) for name in df.columns if name not in (*keys, *order_by)]
    selected_df = df.groupBy(*keys).agg(
        agg_fn(struct(*order_by, *other_cols)).alias("_row")
    )
    return selected_df.select(*keys, "_row.*").select(*map(quoted, df.columns))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result is deterministic. Using an aggregate lets Spark
    combine a hot key's many versions map-side, before the shuffle.
    """
    return _select_row_per_key(df, keys, order_by, F.max)


def max_stored_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply `max_row_per_key` to a large table that is cheap to scan and has mostly unique keys.

    On its own, the aggregate sorts each input split, at many times its compressed size, and removes
    very few rows. Here only hot keys are pre-aggregated. All rows are then repartitioned by key, so
    each task sorts about `ROWS_PER_SORT` rows regardless of table or file size.
    """
    num_partitions = max(df.count() // ROWS_PER_SORT + 1, parallelism(df.sparkSession))
    hot_keys = HotKeys(df, *keys, mostly_unique=True)
    if hot_keys.exist:
        is_hot = hot_keys.include(*keys)
        df = df.where(~is_hot).union(max_row_per_key(df.where(is_hot), keys, order_by))
    return max_row_per_key(df.repartition(num_partitions, *keys), keys, order_by)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest `order_by` values for each key. See `max_row_per_key`."""
    return _select_row_per_key(df, keys, order_by, F.min)
