"""Exact substring deduplication using suffix arrays over partitions of the corpus.

A window is a byte string of the minimum match length. Its anchor (minimizer) is the minimum hash
of its n-grams. Equal windows have equal anchors, so partitioning by anchor misses no duplicates:

1. Consecutive windows usually share an anchor and form a segment. Segments are counted by anchor
   without shuffling their bytes. A segment with a unique anchor cannot repeat elsewhere.
2. Each remaining anchor is assigned a bucket (the `home` column) based on its position in one
   representative text. Adjacent segments in the same bucket are merged into one piece, so a
   duplicated passage is shuffled about once.
3. A suffix array is built over each bucket's pieces, in which equal windows are adjacent.

An anchor that is too frequent for one task gets no bucket. Its distinct segments form a smaller
corpus, which is partitioned recursively using longer n-grams. Hashes only determine partitioning;
duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    get,
    inline,
    lit,
    octet_length,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cauriflow.errors import SettingError
from cauriflow.llm.hashing import hash_byte_ngrams, widen_windows
from cauriflow.llm.ragged import Ragged, bounded_ranges, positions_within_rows
from cauriflow.llm.rows import attach, digest, let, text_digest, text_or_empty
from cauriflow.llm.spans import (
    covered_length,
    complement_spans,
    merged_spans,
    array_or_empty,
    span,
)
from cauriflow.llm.suffix_array import compute_lcp_array, build_suffix_array
from cauriflow.llm.workers import map_groups, map_rows
from cauriflow.operators.joins import Measured, lookup_join
from cauriflow.operators.skew import HotKeys, salted_join
from cauriflow.sources.scratch import Scratch

CHUNK_BYTES = 1 << 17
BUCKET_BYTES = 1 << 11
SORT_BYTES = 1 << 18

# N-gram length as a fraction of the window size, for each recursion level.
_GRAM_SHARES = (0.24, 0.84, 1.0)
_SEGMENTS_SCHEMA = (
    "array<struct<start: int, stop: int, anchor: bigint, occurrences: int>>"
)


@dataclass(frozen=True)
class _SearchConfig:
    window: int
    max_occurrences: int
    nesting: int = 0

    @property
    def gram(self) -> int:
        return max(
            1,
            round(self.window * _GRAM_SHARES[min(self.nesting, len(_GRAM_SHARES) - 1)]),
        )


def _window_start_mask(texts: Ragged, window: int) -> np.ndarray:
    """Return a mask of the byte positions that start a full window within their text."""
    counts = np.maximum(texts.lengths - window + 1, 0)
    run_lengths = np.column_stack([counts, texts.lengths - counts]).ravel()
    return np.repeat(np.tile([True, False], len(texts)), run_lengths)


def _find_runs(
    mask: np.ndarray, texts: Ragged, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of True runs in `mask`, split by text and label."""
    continues = np.concatenate([[False], mask[1:] & mask[:-1], [False]])
    continues[1 : len(labels)] &= labels[1:] == labels[:-1]
    continues[texts.offsets] = False
    return (
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def _find_anchored_segments(chunks: Ragged, config: _SearchConfig) -> pa.Array:
    """Return the ranges of window starts that share an anchor in each chunk.

    Chunks must be at least one window long. A segment can have internal duplicates only if it
    contains its anchor twice, in which case it counts as two occurrences.
    """
    ngram_hashes = hash_byte_ngrams(chunks.values, config.gram, seed=config.nesting)
    ngrams_per_window = config.window - config.gram + 1
    anchors = widen_windows(ngram_hashes, 1, ngrams_per_window, np.minimum)
    starts, stops = _find_runs(
        _window_start_mask(chunks, config.window), chunks, anchors
    )

    # Only periodic text has longer runs. Fixed-size splits reduce it to a few distinct segments.
    split_counts = (stops - starts - 1) // ngrams_per_window + 1
    starts = np.repeat(
        starts, split_counts
    ) + ngrams_per_window * positions_within_rows(split_counts)
    stops = np.minimum(np.repeat(stops, split_counts), starts + ngrams_per_window)

    # A segment's last window contains the anchor, so an earlier one starting with it implies a repeat.
    anchor_starts = np.flatnonzero(ngram_hashes[: len(anchors)] == anchors)
    occurrences = 1 + (
        np.searchsorted(anchor_starts, starts)
        < np.searchsorted(anchor_starts, stops - 1)
    )

    segment_offsets = np.searchsorted(starts, chunks.offsets)
    chunk_starts = np.repeat(chunks.offsets[:-1], np.diff(segment_offsets))
    segments = pa.record_batch(
        {
            "start": pa.array(starts - chunk_starts, pa.int32()),
            "stop": pa.array(stops - chunk_starts, pa.int32()),
            "anchor": anchors[starts].view(np.int64),
            "occurrences": pa.array(occurrences, pa.int32()),
        }
    )
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets, pa.int32()), segments.to_struct_array()
    )


def _segment_texts(texts: DataFrame, config: _SearchConfig) -> DataFrame:
    """Return one row per segment. Long texts are split into chunks that share no window."""
    eligible_texts = texts.where(F.length("data") >= config.window)
    chunk_starts = sequence(lit(0), F.length("data") - config.window, lit(CHUNK_BYTES))
    chunks = eligible_texts.withColumn("origin", explode(chunk_starts))
    chunk = substring("data", col("origin") + 1, CHUNK_BYTES + config.window - 1)
    chunks = chunks.select("key", "origin", chunk.alias("data"))

    def find_segments(rows: Ragged) -> pa.Array:
        parts = [
            _find_anchored_segments(part, config)
            for part in rows.slices(CHUNK_BYTES // 4)
        ]
        return pa.concat_arrays(parts)

    segments_col = map_rows(
        texts.sparkSession, find_segments, col("data"), _SEGMENTS_SCHEMA
    )
    segments = chunks.withColumn("found", segments_col).select(
        "key", "origin", inline("found")
    )
    absolute_bounds = {bound: col(bound) + col("origin") for bound in ("start", "stop")}
    return segments.withColumns(absolute_bounds).drop("origin")


def _merge_adjacent_segments(segments: Column) -> Column:
    """Merge adjacent segments that share a bucket. The input array must be sorted."""

    def continues_previous(index: Column) -> Column:
        previous = get(segments, index - 1)
        current = get(segments, index)
        adjacent = (previous["stop"] == current["start"]) & (
            previous["home"] == current["home"]
        )
        return coalesce(adjacent, lit(False))

    run_starts = F.filter(segments, lambda _, index: ~continues_previous(index))
    run_ends = F.filter(segments, lambda _, index: ~continues_previous(index + 1))
    return zip_with(
        run_starts, run_ends, lambda first, last: first.withField("stop", last["stop"])
    )


def _extract_candidate_pieces(
    texts: DataFrame, config: _SearchConfig, scratch: Scratch
) -> Measured:
    """Extract candidate duplicates as `key`, `start`, `data` and a nullable `home` bucket."""
    with Scratch(texts.sparkSession, "anchors") as anchor_scratch:
        segments = anchor_scratch.store(_segment_texts(texts, config))
        candidate_bucket = shiftright(xxhash64("key"), 1) + floor(
            col("start") / BUCKET_BYTES
        )
        anchor_counts = segments.groupBy("anchor").agg(
            F.sum("occurrences").alias("total"), F.min(candidate_bucket).alias("home")
        )
        bucket = when(col("total") <= config.max_occurrences, col("home"))
        buckets = anchor_scratch.store(
            anchor_counts.where(col("total") > 1).withColumn("home", bucket)
        )

        hot_keys = HotKeys(buckets, "anchor", weight="total")
        candidates = salted_join(segments, buckets, ["anchor"], "inner", hot_keys)
        sorted_segments = sort_array(collect_set(struct("start", "stop", "home")))
        by_text = candidates.groupBy("key").agg(sorted_segments.alias("ranges"))
        ranges = anchor_scratch.keep(
            by_text.withColumn("ranges", _merge_adjacent_segments(col("ranges")))
        )

        text_ranges = lookup_join(texts, ranges, "key", "inner").select(
            "key", "data", inline("ranges")
        )
        length = col("stop") - col("start") + config.window - 1
        pieces = text_ranges.withColumn(
            "data", substring("data", col("start") + 1, length)
        )
        return scratch.keep(
            pieces.drop("stop"), homeless=count_if(col("home").isNull())
        )


def find_repeated_windows(pieces: Ragged, window: int) -> np.ndarray:
    """Return a mask of the byte positions that start a window duplicated within `pieces`."""
    suffixes = build_suffix_array(pieces.values, window)
    suffixes = suffixes[_window_start_mask(pieces, window)[suffixes]]
    same_as_next = compute_lcp_array(pieces.values, suffixes, window) == window
    repeated = np.zeros(len(pieces.values), bool)
    repeated[suffixes[:-1][same_as_next]] = repeated[suffixes[1:][same_as_next]] = True
    return repeated


def _find_bucket_repeats(
    batch: pa.RecordBatch, homes: np.ndarray, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of repeated windows.

    `homes` holds the row offsets of the buckets in `batch`. Small buckets share a suffix array.
    """
    all_pieces = Ragged.from_arrow(batch["data"])
    for start, stop in bounded_ranges(all_pieces.offsets[homes], SORT_BYTES):
        rows = batch[homes[start] : homes[stop]]
        pieces = all_pieces.between(homes[start], homes[stop])
        repeated = find_repeated_windows(pieces, window)
        starts, stops = _find_runs(repeated, pieces, repeated)
        row_ids = np.searchsorted(pieces.offsets, starts, side="right") - 1
        shifts = rows["start"].to_numpy()[row_ids] - pieces.offsets[row_ids]
        yield pa.record_batch(
            {
                "key": rows["key"].take(row_ids),
                "start": pa.array(starts + shifts, pa.int32()),
                "end": pa.array(stops + shifts + window - 1, pa.int32()),
            }
        )


def _find_unbucketed_spans(
    pieces: DataFrame, config: _SearchConfig, scratch: Scratch
) -> DataFrame:
    """Search the distinct pieces recursively and map their spans back to the source texts."""
    piece_counts = pieces.groupBy("data").count()
    distinct = scratch.store(piece_counts.withColumn("key", digest("data")))
    full_spans = distinct.where(col("count") > 1).select(
        "key", lit(0).alias("start"), F.length("data").alias("end")
    )
    nested_config = replace(config, nesting=config.nesting + 1)
    piece_spans = _find_repeated_spans(
        distinct.select("key", "data"), nested_config, scratch
    ).unionByName(full_spans)
    by_piece = scratch.keep(_merge_spans_by_text(piece_spans)).renamed(
        key="piece", spans="spans"
    )
    piece_offsets = pieces.select(
        "key", col("start").alias("origin"), digest("data").alias("piece")
    )
    spans = lookup_join(piece_offsets, by_piece, "piece", "inner").select(
        "*", inline("spans")
    )
    absolute_bounds = [
        (col(bound) + col("origin")).alias(bound) for bound in ("start", "end")
    ]
    return spans.select("key", *absolute_bounds)


def _find_repeated_spans(
    texts: DataFrame, config: _SearchConfig, scratch: Scratch
) -> DataFrame:
    """Return the unmerged spans (`key`, `start`, `end`) of repeated windows in `data`."""
    pieces = _extract_candidate_pieces(texts, config, scratch)
    bucketed = pieces.rows.where(col("home").isNotNull())
    find_repeats = partial(_find_bucket_repeats, window=config.window)
    spans = map_groups(
        bucketed, ["home"], find_repeats, "key binary, start int, end int"
    )
    if not pieces.metrics["homeless"]:
        return spans
    unbucketed = pieces.rows.where(col("home").isNull())
    return spans.unionByName(_find_unbucketed_spans(unbucketed, config, scratch))


def _merge_spans_by_text(spans: DataFrame) -> DataFrame:
    grouped = spans.groupBy("key").agg(collect_set(span("start", "end")).alias("spans"))
    return grouped.withColumn("spans", merged_spans(col("spans")))


def _deduplicated_columns(found: Column) -> dict[str, Column]:
    spans = array_or_empty(found["spans"])

    def remove_spans(data: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            return substring(data, gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            )

        return array_join(
            transform(complement_spans(spans, F.length(data)), extract_gap), ""
        ).cast("binary")

    return {
        "n_bytes": octet_length(text_or_empty()).cast("long"),
        "removed_spans": spans,
        "n_removed": covered_length(spans),
        "kept": let(text_or_empty().cast("binary"), remove_spans),
    }


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, max_occurrences: int = 256
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. Adds or replaces `n_bytes`, `removed_spans` (maximal
    runs), `n_removed` and `kept`, which is binary because a span boundary can split a multibyte
    character. `max_occurrences` caps the frequency of anchors handled by a single task and does
    not affect the result.

    Null text is treated as empty. IDs are ignored, so duplicate rows have all their text removed
    unless it is shorter than `min_bytes`. Empty input returns an empty DataFrame.
    """
    if min_bytes < 1 or max_occurrences < 2:
        raise SettingError("min_bytes must be positive and max_occurrences at least 2")
    texts = docs.select(
        text_digest().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    result_scratch = Scratch(docs.sparkSession, "repeats")
    with Scratch(docs.sparkSession, "pieces") as scratch:
        spans = _find_repeated_spans(
            texts, _SearchConfig(min_bytes, max_occurrences), scratch
        )
        spans_by_text = result_scratch.keep(_merge_spans_by_text(spans))
    return attach(docs, text_digest(), spans_by_text, _deduplicated_columns)
