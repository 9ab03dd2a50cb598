"""Find near-duplicate embeddings using an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least c lie within epsilon = sqrt(2 - 2c) of each other,
and an orthogonal projection never increases that distance. Vectors are sorted by their cell in an
epsilon grid over the leading principal axes, so a contiguous interval has a small bounding box.
Two intervals are joined by splitting them recursively and pruning pairs whose boxes are more than
epsilon apart. Spark runs the recursion down to block level, and each task continues it within a
pair of blocks. The join is exact: the axes affect only how much is pruned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    spark_partition_id,
    struct,
    to_json,
    transform,
    xxhash64,
)

from cauriflow.errors import SettingError
from cauriflow.llm.linkage import LINK_SCHEMA, LinkCollector, compute_link_classes
from cauriflow.llm.ragged import Ragged, positions_within_rows
from cauriflow.llm.rows import attach, digest
from cauriflow.llm.workers import map_groups, map_rows
from cauriflow.operators.joins import Measured, lookup_join
from cauriflow.operators.skew import NO_HOT_KEYS
from cauriflow.sources.scratch import Scratch

_PARTS_PER_INTERVAL = 16
_BRUTE_FORCE_ROWS = 256
_ROUNDING_MARGIN = 1e-6


@dataclass(frozen=True)
class GridConfig:
    """Grid join settings. Only the similarity threshold, `min_cosine`, affects the result.

    The grid has `dimensions` principal axes, fitted on at most `fit_rows` vectors.
    Each task holds two blocks of `block_rows` vectors.
    """

    min_cosine: float = 0.93
    dimensions: int = 8
    fit_rows: int = 4096
    block_rows: int = 2048

    def __post_init__(self):
        sizes = (self.dimensions, self.fit_rows, self.block_rows)
        if not -1 <= self.min_cosine <= 1 or min(sizes) < 1:
            raise SettingError(
                f"{self} needs a cosine between -1 and 1 and positive sizes"
            )

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine) + _ROUNDING_MARGIN


def _vector_key() -> Column:
    return digest(to_json(struct("label", "embedding")))


def _deduplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Deduplicate valid vectors and add the blocking key `family`, a hash of label and length."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_vectors = embeddings.where(col("label").isNotNull() & is_finite & is_nonzero)
    blocking_key = xxhash64("label", size("embedding"))
    return valid_vectors.groupBy(
        _vector_key().alias("key"), blocking_key.alias("family"), "embedding"
    ).agg(count("*").alias("copies"), F.min("vec_id").cast("long").alias("first_id"))


def _normalize_vectors(vectors: Ragged, min_width: int = 1) -> np.ndarray:
    """L2-normalize the vectors in double precision, zero-padded to a common width."""
    matrix = np.zeros((len(vectors), vectors.lengths.max(initial=min_width)))
    matrix[vectors.owners, positions_within_rows(vectors.lengths)] = vectors.values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _fit_principal_axes(nodes: Measured, grid: GridConfig) -> np.ndarray:
    """Fit PCA on a bounded sample and return the leading axes as orthonormal columns."""
    stride = max(nodes.count // grid.fit_rows, 1)
    sample = nodes.rows.where(xxhash64("key") % stride == 0).limit(grid.fit_rows)
    vectors = Ragged.from_arrow(
        sample.select("embedding").toArrow()[0].combine_chunks()
    )
    matrix = _normalize_vectors(vectors, grid.dimensions)
    matrix -= matrix.sum(axis=0) / max(len(matrix), 1)
    return (
        np.linalg.eigh(matrix.T @ matrix)
        .eigenvectors[:, ::-1][:, : grid.dimensions]
        .copy()
    )


def _assign_grid_order(
    nodes: Measured, grid: GridConfig, scratch: Scratch
) -> DataFrame:
    """Sort vectors by grid cell and add their projected `point`, row index `place` and `block`."""
    axes = _fit_principal_axes(nodes, grid)

    def project(vectors: Ragged) -> pa.Array:
        points = _normalize_vectors(vectors, len(axes))[:, : len(axes)] @ axes
        return Ragged(
            points.ravel(), grid.dimensions * np.arange(len(points) + 1)
        ).as_lists()

    point = map_rows(
        nodes.rows.sparkSession, project, col("embedding"), "array<double>"
    )
    cell = transform("point", lambda value: floor(value / grid.epsilon))
    ordered = nodes.rows.withColumn("point", point).orderBy("family", cell, "key")
    id_cols = {"part": spark_partition_id(), "number": monotonically_increasing_id()}
    stored = scratch.store(ordered.withColumns(id_cols))

    partition_stats = stored.groupBy("part").agg(
        count("*").alias("rows"), F.min("number").alias("first")
    )
    rows_before = F.sum("rows").over(Window.orderBy("part")) - col("rows")
    offsets = scratch.keep(
        partition_stats.select("part", (rows_before - col("first")).alias("shift"))
    )
    indexed = lookup_join(stored, offsets, "part").withColumn(
        "place", expr("number + shift")
    )
    return indexed.withColumn("block", expr(f"place div {grid.block_rows}"))


def _compute_bounding_boxes(
    child_boxes: DataFrame, interval: Column, grid: GridConfig
) -> DataFrame:
    """Compute each interval's bounding box and its `first` and `last` blocking key."""
    axes = range(grid.dimensions)
    return child_boxes.groupBy(interval.alias("interval")).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        array(*(F.min(col("lows")[axis]) for axis in axes)).alias("lows"),
        array(*(F.max(col("highs")[axis]) for axis in axes)).alias("highs"),
    )


def _find_candidate_block_pairs(
    ordered_vectors: DataFrame, grid: GridConfig, scratch: Scratch
) -> Measured:
    """Return the block pairs (`low` <= `high`) not pruned by blocking key or bounding box."""
    point_boxes = ordered_vectors.selectExpr(
        "block", "family AS first", "family AS last", "point AS lows", "point AS highs"
    )
    levels = [scratch.keep(_compute_bounding_boxes(point_boxes, col("block"), grid))]
    while levels[-1].count > _PARTS_PER_INTERVAL:
        parent = expr(f"`interval` div {_PARTS_PER_INTERVAL}")
        levels.append(
            scratch.keep(_compute_bounding_boxes(levels[-1].rows, parent, grid))
        )

    left, right = col("low_box"), col("high_box")
    gaps = (
        greatest(
            left.lows[axis] - right.highs[axis],
            right.lows[axis] - left.highs[axis],
            lit(0),
        )
        for axis in range(grid.dimensions)
    )
    is_candidate = (left["last"] >= right["first"]) & (
        sum(gap**2 for gap in gaps) <= grid.epsilon**2
    )
    pairs = ordered_vectors.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS low", "id AS high"
    )
    for boxes in reversed(levels):
        for side in ("low", "high"):
            first_child = col(side) * _PARTS_PER_INTERVAL
            children = explode(
                sequence(first_child, first_child + _PARTS_PER_INTERVAL - 1)
            )
            box = boxes.select(
                col("interval").alias(side), struct("*").alias(f"{side}_box")
            )
            pairs = lookup_join(
                pairs.withColumn(side, children), box, side, "inner", NO_HOT_KEYS
            )
        candidates = scratch.keep(
            pairs.where(expr("low <= high") & is_candidate).select("low", "high")
        )
        pairs = candidates.rows
    return candidates


def join_intervals(
    vectors: np.ndarray, points: np.ndarray, left: slice, right: slice, grid: GridConfig
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Recursively bisect two intervals, pruning distant pairs and comparing small ones in full.

    `left` must equal or precede `right`.
    """
    if left.start >= right.stop - 1:
        return
    gap_below = points[right].min(axis=0) - points[left].max(axis=0)
    gap_above = points[left].min(axis=0) - points[right].max(axis=0)
    if np.linalg.norm(np.maximum(gap_below, gap_above).clip(0)) > grid.epsilon:
        return
    longer = max(left, right, key=lambda interval: interval.stop - interval.start)
    if longer.stop - longer.start <= _BRUTE_FORCE_ROWS:
        yield left, right, vectors[left] @ vectors[right].T >= grid.min_cosine
        return
    middle = (longer.start + longer.stop) // 2
    for half in (slice(longer.start, middle), slice(middle, longer.stop)):
        subintervals = (half, right) if longer is left else (left, half)
        yield from join_intervals(vectors, points, *subintervals, grid)


def _join_blocks(
    batch: pa.RecordBatch, tiles: np.ndarray, grid: GridConfig
) -> Iterator[pa.RecordBatch]:
    for start, stop in pairwise(tiles.tolist()):
        tile = batch[start:stop].sort_by("place")
        vectors = _normalize_vectors(Ragged.from_arrow(tile["embedding"]))
        points = Ragged.from_arrow(tile["point"]).values.reshape(len(tile), -1)
        blocking_keys = tile["family"].to_numpy()
        low = slice(0, min(grid.block_rows, len(tile)))
        high = slice(low.stop, len(tile)) if len(tile) > grid.block_rows else low
        adjacency = np.zeros((len(tile), len(tile)), bool)
        for left, right, is_similar in join_intervals(vectors, points, low, high, grid):
            adjacency[left, right] = is_similar & (
                blocking_keys[left, None] == blocking_keys[right]
            )
        np.fill_diagonal(adjacency, False)
        linked_indices = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
        collector = LinkCollector(tile.take(linked_indices))
        collector.add(0, adjacency[linked_indices][:, linked_indices])
        yield collector.rows()


def _membership_columns(found: Column) -> dict[str, Column]:
    vec_id = col("vec_id").cast("long")
    component_id = coalesce(found["class_id"], vec_id)
    return {
        "n_links": coalesce(found["n_links"], lit(0)),
        "component_id": component_id,
        "kept": vec_id.eqNullSafe(component_id),
    }


def embedding_classes(
    embeddings: DataFrame, grid: GridConfig = GridConfig()
) -> DataFrame:
    """Link and cluster rows with the same `label` whose `embedding`s meet the cosine threshold.

    These columns are added or replaced: `n_links` (the number of other rows linked directly),
    `component_id` (the smallest `vec_id` in the row's connected component) and `kept` (whether
    that is the row's own ID).

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or contains
    a null or non-finite value. Vectors of different lengths are never linked. Duplicate rows are
    linked to each other and get the same result. Null IDs sort last. Empty input gives an empty
    result.
    """
    result_scratch = Scratch(embeddings.sparkSession, "embedding-classes")
    with Scratch(embeddings.sparkSession, "grid-order") as scratch:
        nodes = scratch.keep(_deduplicate_vectors(embeddings))
        ordered_vectors = _assign_grid_order(nodes, grid, scratch)
        candidates = _find_candidate_block_pairs(ordered_vectors, grid, scratch)
        block_id = explode(array_distinct(array("low", "high")))
        pairs_by_block = scratch.keep(candidates.rows.withColumn("block", block_id))
        tiles = lookup_join(
            ordered_vectors, pairs_by_block, "block", "inner", NO_HOT_KEYS
        ).select(
            "low",
            "high",
            "place",
            "family",
            "point",
            "embedding",
            "key",
            "copies",
            "first_id",
        )
        links = map_groups(
            tiles, ["low", "high"], partial(_join_blocks, grid=grid), LINK_SCHEMA
        )
        components = compute_link_classes(nodes.rows, links, result_scratch)
    return attach(embeddings, _vector_key(), components, _membership_columns)
