"""Recursive bucket splitting for a chosen-path join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a MinHash signature of `NUM_MINHASHES` tokens. Two signatures match at
each position with probability equal to the sets' Jaccard similarity. A bucket samples
1 / threshold positions on average and is split by the tokens at those positions, so a pair at the
threshold collides in one child bucket on average, while less similar pairs are gradually pruned.
Splitting stops when a bucket is small, when its members are too similar for a split to shrink it,
or when the remaining large buckets fit within the comparison budget of small ones. Independent
runs are repeated until a pair at the threshold shares a leaf with the target probability.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    substring,
    when,
    xxhash64,
)

from cauriflow.errors import SettingError
from cauriflow.operators.joins import Measured, lookup_join
from cauriflow.sources.scratch import Scratch

NUM_MINHASHES = 128

# Depth assumed when choosing the initial number of runs. Deeper splitting requires more runs.
_EXPECTED_DEPTH = 5
_DENSE_THRESHOLD_RATIO = 0.9
_SAMPLE_PAIRS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and task sizing for the similarity join.

    Sets of `shingle_words`-word shingles match when their Jaccard similarity is at least
    `threshold`. A pair at the threshold is found with probability at least `recall`, and more
    similar pairs with higher probability. Buckets of up to `bucket_sets` sets are compared
    exhaustively. Each task compares two blocks of a leaf, each limited to about `block_sets` sets
    or `block_shingles` shingles, whichever is reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_sets: int = 256
    block_sets: int = 1024
    block_shingles: int = 1_000_000

    def __post_init__(self):
        if not (0.1 <= self.threshold <= 1 and 0 < self.recall <= 0.99999):
            raise SettingError(
                "threshold must lie in [0.1, 1] and recall in (0, 0.99999]"
            )
        if (
            min(
                self.shingle_words,
                self.bucket_sets,
                self.block_sets,
                self.block_shingles,
            )
            < 1
        ):
            raise SettingError(f"{self} needs positive sizes")

    @cached_property
    def _chance_of_sharing(self) -> np.ndarray:
        """Binomial distribution of the number of shared tokens for a pair at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(NUM_MINHASHES, k) * p**k * q ** (NUM_MINHASHES - k)
                for k in range(NUM_MINHASHES + 1)
            ]
        )

    @cached_property
    def min_shared_tokens(self) -> int:
        """Minimum shared tokens to verify a pair. Uses up to 10% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._chance_of_sharing), (1 - self.recall) / 10)
        )

    def recall_after(self, num_runs: int, depth: int) -> float:
        """Return the recall for a pair at the threshold, assuming every path has this depth."""
        match_fraction = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
        branches, p_extra_branch = divmod(1 / self.threshold, 1)
        p_survival = np.ones(NUM_MINHASHES + 1)
        for _ in range(depth):
            p_pruned = 1 - match_fraction * p_survival
            p_survival = 1 - p_pruned**branches * (
                1 - p_extra_branch + p_extra_branch * p_pruned
            )
        p_found = self._chance_of_sharing * (1 - (1 - p_survival) ** num_runs)
        return float(p_found[self.min_shared_tokens :].sum())

    def runs_for(self, depth: int) -> int:
        return next(
            num_runs
            for num_runs in count(1)
            if self.recall_after(num_runs, depth) >= self.recall
        )


def _extend_paths(
    members: DataFrame,
    token_at: Callable[[Column], Column],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Extend each member's `path` with its tokens at the positions sampled for that path."""
    uniform_draw = pmod(xxhash64("path"), lit(1 << 20)) / (1 << 20)
    branches = sequence(
        lit(1), floor(uniform_draw + 1 / similarity.threshold).cast("int")
    )
    position = pmod(xxhash64("path", "branch"), lit(NUM_MINHASHES)).cast("int")
    child_path = xxhash64("path", "branch", token_at(position))
    branched = members.withColumn("branch", explode(branches))
    return branched.select(child_path.alias("path"), "key", "load", "sketch")


def _find_dense_buckets(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find buckets whose mean similarity over a few sampled pairs is near or above the threshold."""

    def count_shared_tokens(seed: int) -> Column:
        sort_key = xxhash64(lit(seed), "path", "key")
        left = min_by("sketch", sort_key)
        right = max_by("sketch", sort_key)
        positions = sequence(lit(1), lit(NUM_MINHASHES))
        return size(
            F.filter(
                positions,
                lambda pos: substring(left, pos, 1) == substring(right, pos, 1),
            )
        )

    mean_similarity = sum(map(count_shared_tokens, range(_SAMPLE_PAIRS))) / (
        _SAMPLE_PAIRS * NUM_MINHASHES
    )
    estimates = members.groupBy("path", "sets").agg(mean_similarity.alias("mean"))
    return estimates.where(
        col("mean") >= _DENSE_THRESHOLD_RATIO * similarity.threshold
    ).drop("mean")


def _split_into_leaves(
    sets: Measured, run_ids: range, similarity: SimilarityConfig, scratch: Scratch
) -> list[DataFrame]:
    """Split the buckets of all given runs together and return their leaf members by depth."""
    roots = sets.rows.withColumn(
        "path", explode(lit(list(run_ids)).cast("array<long>"))
    )
    frontier = _extend_paths(roots, lambda pos: col("tokens")[pos], similarity)
    is_large = col("sets") > similarity.bucket_sets
    large_bucket_pairs = coalesce(F.sum(when(is_large, F.pow("sets", 2))), lit(0))
    pair_budget = sets.count * len(run_ids) * similarity.bucket_sets
    leaves = []
    while True:
        bucket_sizes = frontier.groupBy("path").agg(
            F.count("*").alias("sets"),
            ceil(F.sum("load") / similarity.block_shingles).cast("int").alias("blocks"),
        )
        candidate_buckets = scratch.keep(
            bucket_sizes.where(col("sets") > 1), pairs=large_bucket_pairs
        )
        with_sizes = lookup_join(frontier, candidate_buckets, "path", "inner")
        if candidate_buckets.metrics["pairs"] <= pair_budget:
            return [*leaves, with_sizes]
        members = scratch.store(
            with_sizes.withColumn("sketch", when(is_large, col("sketch")))
        )
        large_bucket_members = members.where(is_large)
        dense_buckets = scratch.keep(
            _find_dense_buckets(large_bucket_members, similarity),
            pairs=large_bucket_pairs,
        )
        if (
            candidate_buckets.metrics["pairs"] - dense_buckets.metrics["pairs"]
            <= pair_budget
        ):
            return [*leaves, members]
        dense_members = lookup_join(
            large_bucket_members, dense_buckets, "path", "left_semi"
        )
        leaves.append(members.where(~is_large).unionByName(dense_members))
        # Below the roots, buckets are small enough to split on the sketch's single byte per token.
        members_to_split = lookup_join(
            large_bucket_members, dense_buckets, "path", "left_anti"
        )
        frontier = _extend_paths(
            members_to_split, lambda pos: substring("sketch", pos + 1, 1), similarity
        )


def compute_leaf_members(
    sets: Measured, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return leaf members (`path`, number of `blocks`, `key`) from enough runs to meet the recall.

    `sets` has a `key`, a `shingles` count, the MinHash `tokens`, and a `sketch` of their low bytes.
    """
    min_load = -(-similarity.block_shingles // similarity.block_sets)
    load = least(greatest("shingles", lit(min_load)), lit(similarity.block_shingles))
    weighted_sets = sets.bounding(sets.rows.withColumn("load", load))
    leaves: list[DataFrame] = []
    num_runs, depth = 0, _EXPECTED_DEPTH
    while similarity.recall_after(num_runs, depth) < similarity.recall:
        run_ids = range(num_runs, similarity.runs_for(depth))
        leaves_by_depth = _split_into_leaves(
            weighted_sets, run_ids, similarity, scratch
        )
        leaves += [
            members.select("path", "blocks", "key") for members in leaves_by_depth
        ]
        num_runs = run_ids.stop
        depth = max(depth, len(leaves_by_depth))
    return reduce(DataFrame.union, leaves)
