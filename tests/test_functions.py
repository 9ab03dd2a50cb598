"""Tests for rounding rules and date/time functions."""

from datetime import datetime
from fractions import Fraction
from itertools import product

import numpy as np
from pyspark.sql.functions import lit

from cauriflow.functions import numeric, times
from tests.rows import table, collect_tuples

PAIR_SCHEMA = "a bigint, b bigint"


def round_half_away_from_zero(value: Fraction) -> int:
    magnitude = int(abs(value) + Fraction(1, 2))
    return magnitude if value >= 0 else -magnitude


def test_quotients_round_half_away_from_zero_without_precision_loss(spark):
    pairs = [*product(range(-12, 13), (-8, -3, 2, 8, 160, 20_000)), (10_000, 20_001)]
    pairs += [(2**62, 2**63 - 1), (10**18 // 2 - 1, 10**18)]
    result_df = table(spark, PAIR_SCHEMA, pairs).select(
        numeric.rounded_quotient("a", "b"), numeric.percent("a", "b")
    )
    assert collect_tuples(result_df) == [
        (
            round_half_away_from_zero(Fraction(a, b)),
            round_half_away_from_zero(Fraction(a * 10_000, b)) / 100,
        )
        for a, b in pairs
    ]


def test_undefined_quotients_are_null(spark):
    funcs = (numeric.percent, numeric.truncated_quotient, numeric.report_percent)
    df = table(spark, PAIR_SCHEMA, [(1, 0), (None, 1), (1, None)])
    assert (
        collect_tuples(df.select(*(func("a", "b") for func in funcs)))
        == [(None,) * 3] * 3
    )


def test_fee_rate_matches_numpy_rounding(spark):
    fees = np.arange(2_000)
    df = table(spark, PAIR_SCHEMA, [(int(fee), 20_000) for fee in fees])
    rates = [
        rate
        for (rate,) in collect_tuples(df.select(numeric.fee_rate_percent(df.a, df.b)))
    ]
    assert rates == list(np.round(fees / 20_000 * 100, 2))
    assert rates[203] == 1.01


def test_report_percent_matches_python_rounding(spark):
    pairs = [(numerator, 2_000) for numerator in range(2_001)]
    result_df = table(spark, PAIR_SCHEMA, pairs).select(
        numeric.report_percent("a", "b")
    )
    assert collect_tuples(result_df) == [(round(a / b * 100, 1),) for a, b in pairs]


def test_parse_local_time_accepts_only_exact_format(spark):
    invalid = [
        "2024-02-30 10:00:00",
        "2023-02-29 10:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:60",
        "2024-01-05T10:00:00",
        "2024-1-5 10:00:00",
        "2024-01-05 10:00",
        "2024-01-05 10:00:1Z",
        "2024-01-05 10:00:00.5",
        "2024-01-05 10:00:00\n",
        " 2024-01-05 10:00:00",
        "0000-01-05 10:00:00",
        "",
        None,
    ]
    df = table(
        spark, "text string", [(text,) for text in ["2024-02-29 23:59:59", *invalid]]
    )
    parsed = [
        time for (time,) in collect_tuples(df.select(times.parse_local_time("text")))
    ]
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59)] + [None] * len(invalid)


def test_conversions_preserve_timestamp_in_session_timezone_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 31, 2, 30)
    converted_df = table(spark, "time timestamp_ntz", [(dst_gap_time,)]).select(
        times.from_epoch_second(times.epoch_second("time")),
        times.as_local_time(times.as_instant("time")),
        times.parse_local_time(lit("2024-03-31 02:30:00")),
        times.parse_time_as(lit("31/03/2024 02h30"), "dd/MM/yyyy HH'h'mm"),
    )
    assert collect_tuples(converted_df) == [(dst_gap_time,) * 4]
