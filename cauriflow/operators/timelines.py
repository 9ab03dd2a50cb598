"""Per-row window metrics over each key's recent history. Times are epoch seconds.

Most wallets have few rows, so a plain window handles them in a single shuffle. Hot keys are
instead aggregated to one row per second and processed in weekly blocks. Their metrics are then
joined back to the original rows on key and second.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    lead,
    lit,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from cauriflow.functions.times import WEEK, period_number
from cauriflow.operators.joins import Measured, lookup_join
from cauriflow.operators.ordered import RunningAggregate, with_running_aggregates
from cauriflow.operators.skew import HotKeys

_BLOCK = "_block"
_OVERLAP = "_lent"
_PART = "_part"


def _overlapping_blocks(
    df: DataFrame, block_seconds: int, overlap_seconds: int
) -> DataFrame:
    """Assign rows to time blocks, copying each block's last `overlap_seconds` into the next."""
    block_id = period_number("second", block_seconds)
    blocks = sequence(
        block_id, period_number(col("second") + overlap_seconds, block_seconds)
    )
    return df.withColumn(_BLOCK, explode(blocks)).withColumn(
        _OVERLAP, col(_BLOCK) != block_id
    )


@dataclass(frozen=True)
class Timeline:
    """A per-key time series with non-null `key` and `second` columns.

    `keep` materializes the metrics for `hot` keys and measures their size, like `Scratch.keep`.
    """

    rows: DataFrame
    key: str
    hot: HotKeys
    keep: Callable[[DataFrame], Measured]

    def running_total(self, value_col: str, output_col: str) -> DataFrame:
        """Add `output_col`: the per-key cumulative sum of `value_col` through each row's second."""

        def build_metrics(window: WindowSpec) -> dict[str, Column]:
            return {output_col: F.sum(value_col).over(window)}

        def compute_by_block(df: DataFrame) -> DataFrame:
            week = period_number("second", WEEK)
            return with_running_aggregates(
                df,
                [self.key],
                ["second"],
                week,
                **{output_col: RunningAggregate(value_col)}
            )

        return self._with_figures([value_col], build_metrics, compute_by_block)

    def trailing_sums(self, gap_col: str, **sums: tuple[str, int]) -> DataFrame:
        """Add rolling sums and `gap_col`, the seconds since the key's previous distinct timestamp.

        Each sum is specified as `(column, span)` and covers the interval `(second - span, second]`.
        It is computed as the difference of two cumulative sums, because Spark recomputes a sliding
        window frame for every row.
        """
        max_span = max(span for _, span in sums.values())
        block_seconds = max(WEEK, max_span)

        def build_metrics(window: WindowSpec) -> dict[str, Column]:
            def cumulative(offset: int, aggregate: Column) -> Column:
                return aggregate.over(
                    window.rangeBetween(Window.unboundedPreceding, offset)
                )

            rolling_sums = {
                name: cumulative(0, F.sum(column))
                - zeroifnull(cumulative(-span, F.sum(column)))
                for name, (column, span) in sums.items()
            }
            return rolling_sums | {
                gap_col: col("second") - cumulative(-1, F.max("second"))
            }

        def compute_by_block(df: DataFrame) -> DataFrame:
            block_window = Window.partitionBy(self.key).orderBy(_BLOCK)
            previous_ends_df = (
                df.groupBy(
                    self.key, period_number("second", block_seconds).alias(_BLOCK)
                )
                .agg(F.max("second").alias("second"))
                .withColumns(
                    {"second": lag("second").over(block_window), _OVERLAP: lit(True)}
                )
                .where(col("second").isNotNull())
            )
            return (
                _overlapping_blocks(df, block_seconds, max_span)
                .unionByName(previous_ends_df, allowMissingColumns=True)
                .withColumns(
                    build_metrics(
                        Window.partitionBy(self.key, _BLOCK).orderBy("second")
                    )
                )
                .where(~col(_OVERLAP))
            )

        value_cols = sorted({column for column, _ in sums.values()})
        return self._with_figures(value_cols, build_metrics, compute_by_block)

    def _with_figures(
        self,
        value_cols: Sequence[str],
        build_metrics: Callable[[WindowSpec], dict[str, Column]],
        compute_by_block: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Add metrics using `compute_by_block` for hot keys and a plain window for all others."""
        metrics = build_metrics(Window.partitionBy(self.key).orderBy("second"))
        if not self.hot.exist:
            return self.rows.withColumns(metrics)
        is_hot = self.hot.include(self.key)
        keys = [self.key, "second"]
        non_hot_df = self.rows.where(~is_hot)
        hot_df = self.rows.where(is_hot)
        per_second_df = hot_df.groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in value_cols)
        )
        hot_metrics = self.keep(compute_by_block(per_second_df).select(*keys, *metrics))
        return non_hot_df.withColumns(metrics).unionByName(
            lookup_join(hot_df, hot_metrics, keys)
        )


def _lag_by_range_partition(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the lag column `previous` for keys with too many rows for one task.

    Rows are range-partitioned by key, second and ID. A key's last row in each partition is copied
    to its next partition as an overlap row, which is used only as a predecessor.
    """
    sort_key = struct("second", id_col)
    repartitioned_df = df.repartitionByRange(*keys, "second", id_col)
    materialized_df = materialize(
        repartitioned_df.withColumn(_PART, spark_partition_id())
    )
    overlap_df = (
        materialized_df.groupBy(*keys, _PART)
        .agg(F.max(sort_key).alias("last"))
        .withColumn(_PART, lead(_PART).over(Window.partitionBy(*keys).orderBy(_PART)))
        .select(*keys, _PART, "last.*", lit(True).alias(_OVERLAP))
    )
    window = Window.partitionBy(*keys, _PART).orderBy("second", id_col)
    combined_df = materialized_df.unionByName(overlap_df, allowMissingColumns=True)
    return combined_df.withColumn("previous", lag(sort_key).over(window)).drop(_PART)


def close_successors(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    within: int,
    hot_keys: HotKeys,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return rows that occur at most `within` seconds after the previous row for the same key.

    Rows are ordered by `second`, then by the unique `id_col`. The added `previous` struct holds
    these two columns from the preceding row. Rows for hot keys are distributed across tasks, even
    if they all fall in the same second.
    """
    window = Window.partitionBy(*keys).orderBy("second", id_col)
    non_hot_df = df.where(~hot_keys.include(*keys)) if hot_keys.exist else df
    lagged_df = non_hot_df.withColumn(
        "previous", lag(struct("second", id_col)).over(window)
    )
    if hot_keys.exist:
        hot_df = _lag_by_range_partition(
            df.where(hot_keys.include(*keys)), keys, id_col, materialize
        )
        lagged_df = lagged_df.unionByName(
            hot_df.where(col(_OVERLAP).isNull()).drop(_OVERLAP)
        )
    return lagged_df.where(col("second") - col("previous.second") <= within)
