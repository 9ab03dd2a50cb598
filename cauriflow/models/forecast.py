"""Forecast each operator's daily successful payment volume for the next month.

The forecast multiplies an operator's level and trend by two seasonal factors: day of week and
part of month. The factors are pooled across operators because a small operator's daily series is
too noisy. A single pass aggregates the payments to one row per operator and day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    dayofmonth,
    explode,
    floor,
    greatest,
    least,
    lit,
    median,
    regr_r2,
    regr_slope,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from cauriflow.functions.times import day_of
from cauriflow.plans.cleaning import filter_dated_successes
from cauriflow.quality.times import is_plausible
from cauriflow.sources.parquet import read_raw
from cauriflow.sources.scratch import Scratch

# Backtest on the last month of the archived history so forecasts can be compared with actuals.
FIRST_FORECAST_DAY = date(2024, 6, 1)
FORECAST_DAYS = 30

_MAX_MEAN_AMOUNT_FACTOR = 4
_DAYS_PER_MONTH_PART = 3


def daily_volumes(transactions: DataFrame) -> DataFrame:
    """Aggregate successful payment volume and count per operator and day.

    `plausible` is true if the group has at least one plausible timestamp.
    """
    return (
        filter_dated_successes(transactions)
        .where(col("operateur").isNotNull())
        .groupBy("operateur", day_of("date_heure").alias("jour"))
        .agg(
            F.sum("montant_fcfa").alias("volume_reel_fcfa"),
            count("*").alias("payments"),
            bool_or(is_plausible()).alias("plausible"),
        )
    )


def _fill_date_gaps(daily: DataFrame, start_date: date, horizon: int) -> DataFrame:
    """Zero-fill missing dates across each operator's history and the forecast horizon.

    The history starts on the first date consistent with the arrival timestamps, if there is one.
    Otherwise a payment dated in the wrong year would prepend months of zeros.
    """
    date_range = sequence("since", lit(start_date + timedelta(horizon - 1)))
    history_start = coalesce(F.min(when(col("plausible"), col("jour"))), F.min("jour"))
    return (
        daily.where(col("jour") < start_date)
        .groupBy("operateur")
        .agg(history_start.alias("since"))
        .select("operateur", explode(date_range).alias("jour"))
        .join(daily, ["operateur", "jour"], "left")
        .fillna(0, ["volume_reel_fcfa", "payments"])
    )


def _seasonal_factor(expected: Column, period: Column) -> Column:
    """Return the historical observed-to-expected volume ratio per period, across all operators."""
    window = Window.partitionBy(period)
    past_expected = when(col("observed").isNotNull(), expected)
    ratio = try_divide(
        F.sum("observed").over(window), F.sum(past_expected).over(window)
    )
    return coalesce(ratio, lit(1.0))


def forecast_volumes(
    daily: DataFrame, start_date: date, horizon: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast `horizon` days from the `daily_volumes` before `start_date`, alongside actuals."""
    by_operator = Window.partitionBy("operateur")
    day_offset = datediff("jour", lit(start_date))
    season = col("season")

    # Cap each day's mean amount so that a single outlier cannot dominate the level.
    median_amount = median(
        when(day_offset < 0, try_divide("volume_reel_fcfa", "payments"))
    )
    volume_cap = (
        col("payments") * median_amount.over(by_operator) * _MAX_MEAN_AMOUNT_FACTOR
    )
    month_part = floor((least(dayofmonth("jour"), lit(30)) - 1) / _DAYS_PER_MONTH_PART)
    series = (
        _fill_date_gaps(daily, start_date, horizon)
        .withColumn(
            "observed", when(day_offset < 0, least("volume_reel_fcfa", volume_cap))
        )
        .withColumn("mean", avg("observed").over(by_operator))
        .withColumn("season", _seasonal_factor(col("mean"), weekday("jour")))
        .withColumn(
            "season", season * _seasonal_factor(col("mean") * season, month_part)
        )
        .withColumn("adjusted", try_divide("observed", "season"))
    )

    # Shrink the slope by t^2 / (t^2 + 4), where t is its t-statistic, to damp insignificant trends.
    r_squared = regr_r2("adjusted", day_offset).over(by_operator)
    scaled_r_squared = r_squared * (count("adjusted").over(by_operator) - 2)
    shrinkage_factor = try_divide(
        scaled_r_squared, scaled_r_squared + 4 * (1 - r_squared)
    )
    slope = regr_slope("adjusted", day_offset).over(by_operator) * shrinkage_factor
    mean_offset = avg(when(col("adjusted").isNotNull(), day_offset)).over(by_operator)
    trend = zeroifnull(slope * (day_offset - mean_offset))
    level = greatest(avg("adjusted").over(by_operator) + trend, lit(0.0))
    return (
        series.withColumn("volume_prevu_fcfa", level * season)
        .where(day_offset >= 0)
        .select("operateur", "jour", "volume_reel_fcfa", "volume_prevu_fcfa")
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's forecast and actual daily volume for the last month.

    The forecast uses only payments dated before `FIRST_FORECAST_DAY`.
    """
    daily = Scratch(spark, "forecast").keep(daily_volumes(read_raw(spark, data_dir)))
    return forecast_volumes(daily.rows, FIRST_FORECAST_DAY)
