"""Skew-resistant running aggregates and as-of joins.

A plain window partitioned by wallet sorts all of the busiest wallet's rows in one task. These
operators split each key's rows into consecutive blocks, apply the window within each block and
carry aggregates across blocks using one summary row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, first, lit, struct

from cauriflow.functions.columns import ColumnOrName, alias_columns, as_column
from cauriflow.functions.numeric import truncated_quotient
from cauriflow.functions.times import WEEK, epoch_second, period_number

AMOUNTS_PER_BLOCK = 16_384

_BLOCK = "_block"
_CARRIED = "_carried"


def week_block(time: ColumnOrName) -> Column:
    """Return the weekly block ID for a time. A block has at most 604,800 distinct seconds."""
    return period_number(epoch_second(time), WEEK)


def amount_block(amount: ColumnOrName) -> Column:
    """Return the block ID for an integer amount. A block covers a fixed range of values."""
    return truncated_quotient(amount, AMOUNTS_PER_BLOCK)


@dataclass(frozen=True)
class RunningAggregate:
    """A per-key window aggregate over rows `through`, `before` or `after` each row, or `all` rows.

    `combine` must be able to merge its own partial results, like `F.sum`, `F.min` and `F.max`.
    """

    value: ColumnOrName
    over: Literal["through", "before", "after", "all"] = "through"
    combine: Callable[[str], Column] = F.sum

    def _sorted(self, columns: Sequence[ColumnOrName]) -> list[Column]:
        return [desc(c) if self.over == "after" else asc(c) for c in columns]

    def across_blocks(self, name: str, keys: Sequence[str]) -> Column:
        """Compute a block's carry-over value from its key's per-block aggregates."""
        window = Window.partitionBy(*keys)
        if self.over != "all":
            window = window.orderBy(*self._sorted([_BLOCK]))
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        return self.combine(name).over(window)

    def within_block(
        self, name: str, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> Column:
        """Compute the final aggregate within a block, sorting the carry-over row first."""
        frame_end = -1 if self.over in ("before", "after") else Window.currentRow
        window = (
            Window.partitionBy(*keys, _BLOCK)
            .orderBy(desc(_CARRIED), *self._sorted(order_by))
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return (first(name) if self.over == "all" else self.combine(name)).over(window)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    block_id: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, equivalent to a window over `keys` ordered by `order_by`.

    `order_by` must be unique within a key, so aggregate ties first; this also bounds the block
    size. `block_id` must be non-decreasing along `order_by`.
    """
    value_cols = {name: as_column(agg.value) for name, agg in aggregates.items()}
    blocked_df = rows.withColumns({_BLOCK: block_id, _CARRIED: lit(False)} | value_cols)
    block_aggs_df = blocked_df.groupBy(*keys, _BLOCK).agg(
        *alias_columns({name: agg.combine(name) for name, agg in aggregates.items()})
    )
    carry_over_df = block_aggs_df.withColumns(
        {name: agg.across_blocks(name, keys) for name, agg in aggregates.items()}
        | {_CARRIED: lit(True)}
    )
    result_cols = {
        name: agg.within_block(name, keys, order_by) for name, agg in aggregates.items()
    }
    return (
        blocked_df.unionByName(carry_over_df, allowMissingColumns=True)
        .withColumns(result_cols)
        .where(~col(_CARRIED))
        .drop(_BLOCK, _CARRIED)
    )


def as_of_join(
    events_df: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from: str,
    forward: bool = False,
) -> DataFrame:
    """Add a `state` struct with the latest state for each event's key at or before its time.

    With `forward`, use the earliest state at or after that time. `state` is null if none matches.
    `states_df` must have one row per key and `valid_from`. Both sides are unioned into a single
    timeline, so each event matches at most one state.
    """
    state_cols = [name for name in states_df.columns if name not in (*keys, valid_from)]
    changes_df = states_df.select(
        *keys,
        col(valid_from).alias(time_col),
        struct(valid_from, *state_cols).alias("state"),
    )
    timeline_df = events_df.unionByName(
        changes_df, allowMissingColumns=True
    ).withColumn("_is_event", col("state").isNull())
    if forward:
        tiebreaker = ~col("_is_event")
        nearest = RunningAggregate("state", "after", F.min)
    else:
        tiebreaker = col("_is_event")
        nearest = RunningAggregate("state", "before", F.max)
    filled_df = with_running_aggregates(
        timeline_df, keys, [time_col, tiebreaker], week_block(time_col), state=nearest
    )
    return filled_df.where("_is_event").drop("_is_event")
