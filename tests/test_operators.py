"""Tests for the generic operators against brute-force Python reference implementations."""

import math
import random
from datetime import timedelta
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, when

from cauriflow.errors import DataError
from cauriflow.functions.times import DAY, HOUR, WEEK
from cauriflow.operators.fuzzy import edit_distance_join
from cauriflow.operators.joins import lookup_join, measure
from cauriflow.operators.keys import assign_surrogate_keys, require_unique
from cauriflow.operators.multisets import repeat_rows
from cauriflow.operators.ordered import (
    RunningAggregate,
    as_of_join,
    with_running_aggregates,
)
from cauriflow.operators.proximity import min_preceding, mark_followed, next_in_range
from cauriflow.operators.quantiles import exact_percentiles, percentiles_by_key
from cauriflow.operators.ranking import (
    max_row_per_key,
    max_stored_row_per_key,
    filter_top_ranked,
)
from cauriflow.operators.sieve import KeyPrefilter
from cauriflow.operators.skew import HotKeys, salted_join
from cauriflow.operators.timelines import Timeline, close_successors
from tests.rows import START, collect_multiset, table, collect_tuples

TIMED_ROW_SCHEMA = "key bigint, second bigint, amount bigint"


def no_coalesce_session(spark):
    """Return a session without AQE or auto-broadcast, so small tables use all shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_skewed_timed_rows(seed: int, count: int, seconds) -> list[tuple]:
    """Generate random rows, about half of which share one hot key."""
    choice = random.Random(seed).choice
    keys = [0] * 12 + list(range(1, 13))
    return [
        (choice(keys), choice(seconds), choice(range(60, 140))) for _ in range(count)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, any_size, how):
    df = table(
        spark,
        TIMED_ROW_SCHEMA,
        make_skewed_timed_rows(1, 200, range(50)) + [(None, 0, 0)] * 40,
    )
    lookup_df = table(
        spark, "key bigint, name string", [(0, "a"), (0, "b"), (3, "c"), (None, "d")]
    )
    assert collect_multiset(
        lookup_join(df, measure(lookup_df), "key", how)
    ) == collect_multiset(df.join(lookup_df, "key", how))


def test_size_estimate_includes_strings_and_nested_values(spark):
    narrow = measure(
        table(spark, "text string, items array<string>", [("", []), (None, None)])
    )
    wide = measure(
        table(spark, "text string, items array<string>", [("é" * 500, ["x" * 700])])
    )
    assert (narrow.count, wide.count) == (2, 1)
    assert narrow.size_bytes < 200 and wide.size_bytes > 1_700


def test_only_high_frequency_keys_are_hot(spark):
    df = spark.range(90_000).select(when(col("id") < 30_000, -1).otherwise(col("id")))
    df = df.toDF("key")
    hot_keys = HotKeys(df, "key")
    assert collect_tuples(df.where(hot_keys.include("key")).distinct()) == [(-1,)]
    assert hot_keys.salts > 1
    assert not HotKeys(df.where("key > 0"), "key").exist


def test_bucket_collision_does_not_mark_key_as_hot(spark, monkeypatch):
    monkeypatch.setattr("cauriflow.operators.skew.KEY_BUCKETS", 16)
    df = spark.range(90_000).selectExpr(
        "if(id < 15000, NULL, greatest(id, 45000)) AS key"
    )
    hot_keys = HotKeys(df, "key", mostly_unique=True)
    assert collect_multiset(
        df.where(hot_keys.include("key")).distinct()
    ) == collect_multiset([(None,), (45_000,)])
    assert hot_keys.salts == HotKeys(df, "key").salts == 4
    assert not HotKeys(df.where("key > 45000"), "key", mostly_unique=True).exist


@pytest.mark.parametrize("count", [0, 2_000])
def test_prefilter_keeps_all_matches_with_few_false_positives(
    spark, scratch, any_size, count
):
    df = spark.range(21_000).selectExpr("if(id < 20000, id, NULL) AS id")
    prefilter = KeyPrefilter(measure(spark.range(count)), "id", scratch)
    candidates = collect_multiset(prefilter.candidates(df))
    assert (
        candidates >= collect_multiset(spark.range(count))
        and candidates.total() <= count * 1.1
    )
    assert candidates + collect_multiset(prefilter.others(df)) == collect_multiset(df)


def test_salted_join_spreads_identical_rows_across_partitions(spark):
    session = no_coalesce_session(spark)
    duplicates_df = session.range(160_000, numPartitions=16).select(
        (col("id") * 0).alias("id")
    )
    joined_df = salted_join(
        duplicates_df, session.range(9), ["id"], "inner", HotKeys(duplicates_df, "id")
    )
    partition_sizes = dict(
        collect_tuples(joined_df.groupBy(spark_partition_id()).count())
    )
    assert (
        sum(partition_sizes.values()) == 160_000
        and max(partition_sizes.values()) <= 50_000
    )


def test_rows_are_repeated_by_their_counts(spark, monkeypatch):
    monkeypatch.setattr("cauriflow.operators.multisets.COPIES_PER_PORTION", 4)
    rows_with_counts = [(1, None, 8), (2, 2, 9), (3, 3, -1), (4, 4, 1), (5, 5, 0)]
    repeated_df = repeat_rows(
        table(spark, TIMED_ROW_SCHEMA, rows_with_counts), "amount"
    )
    assert collect_multiset(repeated_df) == collect_multiset(
        [(1, None)] * 8 + [(2, 2)] * 9 + [(4, 4)]
    )


def test_surrogate_keys_are_independent_of_partitioning(spark):
    labels_df = spark.range(700).select(col("id").cast("string").alias("label"))
    keys = dict(
        collect_tuples(assign_surrogate_keys(labels_df, "label", "key", above=40))
    )
    assert keys == dict(
        collect_tuples(
            assign_surrogate_keys(labels_df.repartition(3), "label", "key", above=40)
        )
    )
    assert len(set(keys.values())) == 700 and min(keys.values()) > 40


def test_require_unique_reports_duplicate_value(spark):
    with pytest.raises(DataError, match="'b'"):
        require_unique(
            table(spark, "name string", [("a",), ("b",), ("b",)]), "name", "lookup"
        )


def test_max_row_per_key_treats_null_as_lowest(spark):
    df = table(
        spark,
        TIMED_ROW_SCHEMA,
        [(1, None, 9), (1, 2, None), (1, 2, 3), (None, 1, 1), (2, None, 4)],
    )
    result_df = max_row_per_key(df, ["key"], ["second", "amount"])
    assert collect_multiset(result_df) == collect_multiset(
        [(1, 2, 3), (None, 1, 1), (2, None, 4)]
    )


def test_max_stored_row_per_key_bounds_partition_size(spark, monkeypatch, any_size):
    monkeypatch.setattr("cauriflow.operators.ranking.ROWS_PER_SORT", 50)
    unique_rows = [(key, None, key) for key in range(2, 2_000)]
    hot_key_rows = [
        (key, n % 7 or None, n % 5 or None) for key in (1, None) for n in range(300)
    ]
    df = table(spark, TIMED_ROW_SCHEMA, unique_rows + hot_key_rows + unique_rows[:9])
    result_df = max_stored_row_per_key(df, ["key"], ["second"])
    assert collect_multiset(result_df) == collect_multiset(
        [*unique_rows, (1, 6, 4), (None, 6, 4)]
    )
    assert max(collect_multiset(result_df.select(spark_partition_id())).values()) <= 75


def test_filter_top_ranked_keeps_ties_at_cutoff(spark):
    df = table(spark, TIMED_ROW_SCHEMA, [(1, 0, amount) for amount in (9, 7, 7, 7, 5)])
    assert collect_multiset(
        filter_top_ranked(df, "amount", ["key"], 2), "rang"
    ) == collect_multiset([(1,), (2,), (2,), (2,)])


def test_running_aggregates_carry_across_blocks(spark):
    rows = list(
        {
            (key or None, second): amount
            for key, second, amount in _make_boundary_rows()
        }.items()
    )
    rows = [(*composite_key, amount) for composite_key, amount in rows]
    result_df = with_running_aggregates(
        table(spark, TIMED_ROW_SCHEMA, rows),
        ["key"],
        ["second"],
        floor(col("second") / WEEK),
        through=RunningAggregate("amount"),
        before=RunningAggregate("amount", "before", F.max),
        after=RunningAggregate("amount", "after", F.min),
        overall=RunningAggregate("amount", "all"),
    )

    def build_expected_row(key, second, amount):
        preceding = [a for k, s, a in rows if k == key and s < second]
        following = [a for k, s, a in rows if k == key and s > second]
        running_total = sum(preceding) + amount
        extremes = max(preceding, default=None), min(following, default=None)
        return (
            key,
            second,
            amount,
            running_total,
            *extremes,
            running_total + sum(following),
        )

    assert collect_multiset(result_df) == collect_multiset(
        [build_expected_row(*row) for row in rows]
    )


def _make_boundary_rows() -> list[tuple]:
    """Generate rows on and around window and block boundaries, including a multi-week gap."""
    offsets = (-DAY - 1, -DAY, -DAY + 1, -HOUR, -1, 0, 1, HOUR - 1, HOUR, DAY - 1, DAY)
    return make_skewed_timed_rows(
        2, 300, [week * WEEK + offset for week in (-1, 0, 1, 5) for offset in offsets]
    )


def test_trailing_and_running_sums_match_reference_for_hot_and_cold_keys(
    spark, scratch, any_size
):
    rows = _make_boundary_rows()
    df = table(spark, TIMED_ROW_SCHEMA, rows)
    timeline = Timeline(df, "key", HotKeys(df, "key"), scratch.keep)
    sums_df = timeline.trailing_sums("gap", day=("amount", DAY), hour=("amount", HOUR))

    def sum_window(key, second, window_seconds):
        return sum(
            a for k, s, a in rows if k == key and second - window_seconds < s <= second
        )

    def get_gap(key, second):
        return min(
            (second - s for k, s, _ in rows if k == key and s < second), default=None
        )

    assert collect_multiset(sums_df) == collect_multiset(
        [
            (k, s, a, sum_window(k, s, DAY), sum_window(k, s, HOUR), get_gap(k, s))
            for k, s, a in rows
        ]
    )
    assert collect_multiset(
        timeline.running_total("amount", "total")
    ) == collect_multiset([(k, s, a, sum_window(k, s, math.inf)) for k, s, a in rows])


def test_close_successors_are_found_across_blocks(spark, scratch, any_size):
    rows = [
        (k, s, i)
        for i, (k, s, _) in enumerate(make_skewed_timed_rows(3, 300, range(900)))
    ]
    df = table(no_coalesce_session(spark), TIMED_ROW_SCHEMA, rows)
    result_df = close_successors(
        df, ["key"], "amount", 6, HotKeys(df, "key"), scratch.store
    )
    sorted_rows = sorted(rows)
    assert collect_multiset(result_df, "amount", "previous.amount") == collect_multiset(
        [
            (b[2], a[2])
            for a, b in zip(sorted_rows, sorted_rows[1:])
            if a[0] == b[0] and b[1] - a[1] <= 6
        ]
    )


def test_close_successors_spreads_same_second_burst_across_partitions(spark, scratch):
    ids_df = no_coalesce_session(spark).range(60_000, numPartitions=4)
    df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", "7 AS second", "id")
    result_df = close_successors(
        df, ["key"], "id", 60, HotKeys(df, "key"), scratch.store
    )
    correct_df = result_df.where("previous.id = id - 3")
    partition_sizes = dict(
        collect_tuples(correct_df.groupBy(spark_partition_id()).count())
    )
    assert (
        sum(partition_sizes.values()) == result_df.count() == 19_999
        and max(partition_sizes.values()) < 10_000
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_selects_nearest_state_including_exact_matches(spark, forward):
    events = sorted(
        {
            (key, START + timedelta(seconds=second))
            for key, second, _ in _make_boundary_rows()
        }
    )
    states = [(key, time, i) for i, (key, time) in enumerate(events[::7])]
    joined_df = as_of_join(
        table(spark, "key bigint, time timestamp_ntz", events),
        table(spark, "key bigint, since timestamp_ntz, number bigint", states),
        ["key"],
        "time",
        "since",
        forward,
    )

    def find_nearest_state(key, time):
        if forward:
            return min(
                (n for k, t, n in states if k == key and t >= time), default=None
            )
        return max((n for k, t, n in states if k == key and t <= time), default=None)

    expected = [(*event, find_nearest_state(*event)) for event in events]
    assert collect_multiset(
        joined_df, "key", "time", "state.number"
    ) == collect_multiset(expected)


def test_mark_followed_requires_strictly_later_event_within_window(spark):
    probes = make_skewed_timed_rows(4, 200, range(-200, 200))
    events = make_skewed_timed_rows(5, 60, range(-200, 200))
    marked_df = mark_followed(
        table(spark, TIMED_ROW_SCHEMA, probes),
        table(spark, TIMED_ROW_SCHEMA, events),
        ["key"],
        10,
    )
    assert collect_multiset(marked_df, "key", "second", "followed") == collect_multiset(
        [
            (k, s, any(k == j and 0 < t - s <= 10 for j, t, _ in events))
            for k, s, _ in probes
        ]
    )


def test_next_in_range_finds_earliest_matching_event(spark):
    probes = list(
        {
            (k, s, a - a // 5, a)
            for k, s, a in make_skewed_timed_rows(6, 300, range(3_000))
        }
    )
    events = make_skewed_timed_rows(7, 200, range(3_000))
    result_df = next_in_range(
        table(spark, "key bigint, second bigint, low bigint, high bigint", probes),
        table(spark, TIMED_ROW_SCHEMA, events),
        "key",
        within=150,
        band_ratio=1.24,
    )

    def get_gaps(key, second, low, high):
        candidate_gaps = [
            s - second for k, s, a in events if k == key and low <= a <= high
        ]
        return [gap for gap in candidate_gaps if 1 <= gap <= 150]

    assert collect_multiset(result_df) == collect_multiset(
        [(*probe, min(get_gaps(*probe))) for probe in probes if get_gaps(*probe)]
    )


def test_min_preceding_respects_lookback_window(spark):
    probes = make_skewed_timed_rows(8, 200, range(300))
    events = make_skewed_timed_rows(9, 100, range(300))
    result_df = min_preceding(
        table(spark, TIMED_ROW_SCHEMA, probes),
        table(spark, TIMED_ROW_SCHEMA, events),
        "key",
        "amount",
        within=12,
    )

    def get_window_amounts(key, second):
        return [a for k, s, a in events if k == key and 1 <= second - s <= 12]

    expected = {
        (k, s, min(get_window_amounts(k, s)))
        for k, s, _ in probes
        if get_window_amounts(k, s)
    }
    assert collect_multiset(result_df) == collect_multiset(list(expected))


def test_percentiles_use_nearest_rank_method(spark, any_size):
    rows = [
        (key or None, second, amount) for key, second, amount in _make_boundary_rows()
    ]
    df = table(spark, TIMED_ROW_SCHEMA, rows)
    exact_df = exact_percentiles(df, ["key"], "second", a=1, b=50, c=100)
    windowed_df = percentiles_by_key(
        df, "key", "second", HotKeys(df, "key"), a=1, b=50, c=100
    )
    assert collect_multiset(windowed_df) == collect_multiset(exact_df)

    def build_expected_row(key):
        values = sorted(second for k, second, _ in rows if k == key)
        ranks = (math.ceil(len(values) * percent / 100) for percent in (1, 50, 100))
        return key, len(values), *(values[rank - 1] for rank in ranks)

    assert collect_multiset(exact_df) == collect_multiset(
        [build_expected_row(key) for key in {row[0] for row in rows}]
    )


@cache
def edits(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    substitution = edits(left[1:], right[1:]) + (left[0] != right[0])
    return min(substitution, edits(left[1:], right) + 1, edits(left, right[1:]) + 1)


def test_edit_distance_join_finds_all_matching_pairs(spark):
    rng = random.Random(10)

    def generate_words(count):
        return list(
            {"".join(rng.choices("aé🙂", k=rng.randrange(9))) for _ in range(count)}
        )

    labels = generate_words(150)
    names = generate_words(60)
    pairs_df = edit_distance_join(
        table(spark, "label string", [(word,) for word in labels]),
        "label",
        table(spark, "name string", [(word,) for word in names]),
        "name",
        max_edits=2,
    )
    assert collect_multiset(pairs_df) == collect_multiset(
        [(a, b, edits(a, b)) for a in labels for b in names if edits(a, b) <= 2]
    )
