"""Exact integer percentiles that avoid collecting a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, when

from cauriflow.operators.ordered import (
    RunningAggregate,
    amount_block,
    with_running_aggregates,
)
from cauriflow.operators.skew import HotKeys


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str | None = None,
    **percentiles: int
) -> DataFrame:
    """Return each group's size (`nb_lignes`) and value at rank ceil(n * p / 100) for each p.

    Rows are aggregated into a histogram whose cumulative count locates each rank. Spark's built-in
    exact percentile would hold all of a group's distinct values in a single task's memory.
    The optional `weight` column gives each row's frequency.
    """
    histogram_df = rows.groupBy(*keys, value).agg(F.sum(weight or lit(1)).alias("_n"))
    ranked_df = with_running_aggregates(
        histogram_df,
        keys,
        [value],
        amount_block(value),
        _position=RunningAggregate("_n"),
        nb_lignes=RunningAggregate("_n", over="all"),
    )
    return _select_percentiles(ranked_df, keys, value, percentiles)


def percentiles_by_key(
    rows: DataFrame, key: str, value: str, hot_keys: HotKeys, **percentiles: int
) -> DataFrame:
    """Compute exact percentiles, using one shuffle for small groups and histograms for hot keys."""
    window = Window.partitionBy(key)
    rank_cols = {"_position": row_number().over(window.orderBy(value))}
    non_hot_df = rows.where(~hot_keys.include(key)) if hot_keys.exist else rows
    ranked_df = non_hot_df.withColumns(
        rank_cols | {"nb_lignes": count("*").over(window)}
    )
    percentiles_df = _select_percentiles(ranked_df, [key], value, percentiles)
    if not hot_keys.exist:
        return percentiles_df
    hot_df = rows.where(hot_keys.include(key))
    return percentiles_df.unionByName(
        exact_percentiles(hot_df, [key], value, **percentiles)
    )


def _select_percentiles(
    ranked_df: DataFrame, keys: Sequence[str], value: str, percentiles: dict[str, int]
) -> DataFrame:
    def value_at_percentile(percentile: int) -> Column:
        meets_rank = col("_position") * 100 >= col("nb_lignes") * percentile
        return F.min(when(meets_rank, col(value)))

    return ranked_df.groupBy(*keys).agg(
        F.max("nb_lignes").alias("nb_lignes"),
        *(
            value_at_percentile(percentile).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
