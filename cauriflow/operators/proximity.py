"""Exact time-proximity queries that avoid enumerating all event pairs.

A range join on a busy wallet pairs every receipt with every payment in the same hour. These
operators pre-aggregate one side to min/max values per time bucket, so each row matches a bounded
number of rows regardless of key skew. Times are epoch seconds in the `second` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from cauriflow.functions.numeric import log_band
from cauriflow.functions.times import MINUTE, period_number


def mark_followed(
    probes_df: DataFrame, events_df: DataFrame, keys: Sequence[str], within: int
) -> DataFrame:
    """Add `followed`: whether an event with the same keys occurs 1 to `within` seconds later.

    Time is bucketed into periods of `within` seconds, so only the last event in the probe's period
    and the first event in the next period need to be checked. Null keys never match.
    """
    period = period_number("second", within)
    period_bounds_df = events_df.groupBy(*keys, period.alias("_period")).agg(
        F.min("second").alias("_first"), F.max("second").alias("_last")
    )
    has_match = (col("_last") > col("second")) & (
        col("_first") <= col("second") + within
    )
    flagged_df = probes_df.withColumn("followed", lit(False))
    for offset in (0, 1):
        flagged_df = (
            flagged_df.withColumn("_period", period + offset)
            .join(period_bounds_df, [*keys, "_period"], "left")
            .withColumn("followed", col("followed") | coalesce(has_match, lit(False)))
            .drop("_period", "_first", "_last")
        )
    return flagged_df


def next_in_range(
    probes_df: DataFrame, events_df: DataFrame, key: str, within: int, band_ratio: float
) -> DataFrame:
    """Return probes followed 1 to `within` seconds later by an event in their amount range.

    Probes must be distinct rows with `low` and `high`; events must have a positive `amount`. The
    result adds `gap`, the number of seconds until the earliest matching event.

    Events are grouped into amount bands. `band_ratio` must be small enough that no band extends
    past both ends of a probe's range. A set of events in one band then has an amount in range if
    and only if its minimum or maximum is in range. This check is applied per minute first, then
    per second for at most two candidate minutes per band.
    """
    probe_cols = probes_df.columns
    min_max_aggs = [F.min("_least").alias("_least"), F.max("_most").alias("_most")]
    per_second_df = events_df.groupBy(
        key, log_band("amount", band_ratio).alias("_band"), col("second").alias("_then")
    ).agg(F.min("amount").alias("_least"), F.max("amount").alias("_most"))
    per_second_df = per_second_df.withColumn("_minute", period_number("_then", MINUTE))

    period_minutes = within // MINUTE + 1
    per_minute_df = per_second_df.groupBy(key, "_band", "_minute").agg(*min_max_aggs)
    per_minute_df = per_minute_df.withColumn(
        "_period", period_number("_minute", period_minutes)
    )

    def in_range(amount_col: str) -> Column:
        return col(amount_col).between(col("low"), col("high"))

    amount_matches = in_range("_least") | in_range("_most")
    minute = col("_minute")
    probe_minute = period_number("second", MINUTE)
    last_minute = period_number(col("second") + within, MINUTE)
    bands = sequence(log_band("low", band_ratio), log_band("high", band_ratio))
    periods = sequence(
        period_number(probe_minute, period_minutes),
        period_number(last_minute, period_minutes),
    )
    candidates_df = (
        probes_df.withColumn("_band", explode(bands))
        .withColumn("_period", explode(periods))
        .join(per_minute_df, [key, "_band", "_period"])
        .where(minute.between(probe_minute, last_minute) & amount_matches)
        .groupBy(*probe_cols, "_band")
        .agg(
            array(F.min(minute), F.min(when(minute > probe_minute, minute))).alias(
                "_minutes"
            )
        )
        .select(
            *probe_cols, "_band", explode(array_distinct("_minutes")).alias("_minute")
        )
    )
    gap = col("_then") - col("second")
    return (
        candidates_df.join(per_second_df, [key, "_band", "_minute"])
        .where(gap.between(1, within) & amount_matches)
        .groupBy(*probe_cols)
        .agg(F.min(gap).alias("gap"))
    )


def min_preceding(
    probes_df: DataFrame, events_df: DataFrame, key: str, value: str, within: int
) -> DataFrame:
    """Return the minimum event `value` 1 to `within` seconds earlier, per probe key and second.

    Probes without a matching event are omitted. With periods of `within` seconds, the lookback
    covers a prefix of the probe's period and a suffix of the previous one. The prefix uses a
    forward running minimum. The suffix uses a backward one, read one period before the probe.
    """
    shifts = explode(array(lit(0), lit(within)))
    probe_times_df = (
        probes_df.select(key, "second").distinct().withColumn("_shift", shifts)
    )
    event_mins_df = events_df.groupBy(key, "second").agg(F.min(value).alias(value))
    timeline_df = probe_times_df.unionByName(
        event_mins_df, allowMissingColumns=True
    ).withColumns(
        {
            "_at": col("second") - coalesce("_shift", lit(0)),
            "_is_event": col("_shift").isNull(),
        }
    )

    def running_min(sort_order) -> Column:
        window = Window.partitionBy(key, "_period").orderBy(
            sort_order("_at"), sort_order("_is_event")
        )
        return F.min(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    partial_min = when(col("_shift") == 0, running_min(asc)).otherwise(
        running_min(desc)
    )
    return (
        timeline_df.withColumn("_period", period_number("_at", within))
        .withColumn(value, partial_min)
        .where(~col("_is_event") & col(value).isNotNull())
        .groupBy(key, "second")
        .agg(F.min(value).alias(value))
    )
