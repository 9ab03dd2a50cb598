"""Near-duplicate detection using a Chosen Path Jaccard self-join on word n-grams.

`chosen_paths` buckets the distinct texts into leaves. This module compares all pairs within each
leaf, first filtering on their sketches and then verifying the candidates exactly on their shingles,
so a text is shuffled only if it is likely to have a link. A pair that shares several leaves is
counted only in the first, and a large leaf is split into tiles, one for each pair of blocks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from cauriflow.llm.chosen_paths import (
    NUM_MINHASHES,
    SimilarityConfig,
    compute_leaf_members,
)
from cauriflow.llm.hashing import make_salt, mix64, hash_shingles
from cauriflow.llm.linkage import LINK_SCHEMA, LinkCollector, compute_link_classes
from cauriflow.llm.ragged import Ragged, bounded_ranges
from cauriflow.llm.rows import (
    attach,
    apply_preserving_columns,
    text_digest,
    text_or_empty,
)
from cauriflow.llm.workers import map_groups, map_rows
from cauriflow.operators.joins import Measured, lookup_join
from cauriflow.operators.skew import HotKeys
from cauriflow.sources.scratch import Scratch

_TILE_KEYS = ["path", "low", "high"]
_SIGNATURE_SCHEMA = "struct<shingles: int, tokens: array<int>, sketch: binary>"
_CANDIDATE_SCHEMA = (
    "path long, low int, high int, key binary, seat int, partners binary"
)

_MULTIPLIERS = mix64(make_salt(np.arange(NUM_MINHASHES))) | 1
_CACHED_SHINGLES = 1 << 15
_MATRIX_CELLS = 1 << 22


def _compute_minhash_signatures(texts: Ragged, shingle_words: int) -> pa.Array:
    """Compute the MinHash signature of each text.

    The low bits of a minimum hash are uniformly distributed and identify its shingle.
    """
    shingles = hash_shingles(texts, shingle_words)
    nonempty_indices = np.flatnonzero(shingles.lengths)
    nonempty_rows = shingles.joined(np.append(nonempty_indices, len(texts)))
    minhashes = np.zeros((NUM_MINHASHES, len(texts)), np.uint64)
    for start, stop in bounded_ranges(nonempty_rows.offsets, _CACHED_SHINGLES):
        chunk = nonempty_rows.between(start, stop)
        minhashes[:, nonempty_indices[start:stop]] = [
            np.minimum.reduceat(chunk.values * multiplier, chunk.offsets[:-1])
            for multiplier in _MULTIPLIERS
        ]
    tokens = Ragged(
        (minhashes.T >> 8).astype(np.int32).ravel(),
        NUM_MINHASHES * np.arange(len(texts) + 1),
    )
    sketches = Ragged(tokens.values.astype(np.uint8), tokens.offsets)
    columns = {
        "shingles": pa.array(shingles.lengths, pa.int32()),
        "tokens": tokens.as_lists(),
        "sketch": sketches.as_binary().cast(pa.binary()),
    }
    return pa.record_batch(columns).to_struct_array()


def _deduplicate_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    compute_signatures = partial(
        _compute_minhash_signatures, shingle_words=similarity.shingle_words
    )
    signature = map_rows(
        docs.sparkSession, compute_signatures, text_or_empty(), _SIGNATURE_SCHEMA
    )
    doc_signatures = docs.select(
        text_digest().alias("key"), "doc_id", signature.alias("signature")
    )
    nodes = doc_signatures.groupBy("key", "signature").agg(
        count("*").alias("copies"), F.min("doc_id").cast("long").alias("first_id")
    )
    return nodes.select("key", "copies", "first_id", "signature.*")


def _assign_tiles(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replicate each leaf member to every tile of its `block`, listing its `earlier` leaves."""
    sorted_leaves = sort_array(collect_list(struct("path", "blocks")))
    leaves_by_text = leaves.groupBy("key").agg(sorted_leaves.alias("leaves"))
    with_sketches = leaves_by_text.join(nodes.select("key", "sketch"), "key")
    members = with_sketches.select(
        "*", posexplode("leaves").alias("rank", "leaf")
    ).select(
        "key",
        "sketch",
        "leaf.*",
        F.slice("leaves.path", 1, col("rank")).alias("earlier"),
        pmod(xxhash64("key"), "leaf.blocks").cast("int").alias("block"),
    )
    replicated = members.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tile_columns = {"low": least("block", "other"), "high": greatest("block", "other")}
    return replicated.withColumns(tile_columns).drop("blocks", "other")


def count_pairwise_overlaps(sets: Ragged) -> np.ndarray:
    """Count the distinct values shared by each pair of rows. The diagonal holds the set sizes."""
    order = np.argsort(sets.values, kind="stable")
    values = sets.values[order]
    set_indices = sets.owners[order]
    is_first = np.ones(len(values), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (set_indices[1:] != set_indices[:-1])
    values = values[is_first]
    set_indices = set_indices[is_first]
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = values[1:] == values[:-1]
    is_shared = equals_previous[1:] | equals_previous[:-1]
    rows = set_indices[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    chunk_width = max(_MATRIX_CELLS // len(sets), 1)
    num_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, num_columns, chunk_width):
        cells = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(sets), min(chunk_width, num_columns - start)), np.float32
        )
        incidence[rows[cells], columns[cells] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlaps, np.bincount(set_indices, minlength=len(sets)))
    return overlaps


def _similar_sketches(sketches: np.ndarray, min_shared: int) -> np.ndarray:
    """Return an upper-triangular mask of sketch pairs equal in at least `min_shared` positions."""
    is_similar = np.zeros((len(sketches), len(sketches)), bool)
    for row in range(len(sketches) - 1):
        matches = (sketches[row + 1 :] == sketches[row]).view(np.uint8)
        is_similar[row, row + 1 :] = matches.sum(axis=1, dtype=np.uint8) >= min_shared
    return is_similar


def _filter_candidates(
    batch: pa.RecordBatch, tiles: np.ndarray, min_shared: int
) -> Iterator[pa.RecordBatch]:
    """Yield the tile members that belong to at least one candidate pair.

    `seat` is the member's index among the tile's candidates, and `partners` is a bitmap of the
    candidates to verify it against.
    """
    sketches = Ragged.from_arrow(batch["sketch"]).values.reshape(-1, NUM_MINHASHES)
    earlier_leaves = Ragged.from_arrow(batch["earlier"])
    blocks = batch["block"].to_numpy()
    has_two_blocks = batch["low"].to_numpy() != batch["high"].to_numpy()
    row_indices, tile_positions, bitmaps = [], [], []
    for start, stop in pairwise(tiles.tolist()):
        pair_mask = _similar_sketches(sketches[start:stop], min_shared)
        if has_two_blocks[start]:
            pair_mask &= blocks[start:stop, None] != blocks[start:stop]
        if pair_mask.any():
            pair_mask &= (
                count_pairwise_overlaps(earlier_leaves.between(start, stop)) == 0
            )
            paired_indices = np.flatnonzero(
                pair_mask.any(axis=0) | pair_mask.any(axis=1)
            )
            row_indices += (start + paired_indices).tolist()
            tile_positions += range(len(paired_indices))
            bitmaps += map(
                bytes, np.packbits(pair_mask[paired_indices][:, paired_indices], axis=1)
            )
    candidates = batch.select([*_TILE_KEYS, "key"]).take(
        pa.array(row_indices, pa.int64())
    )
    candidates = candidates.append_column("seat", pa.array(tile_positions, pa.int32()))
    yield candidates.append_column("partners", pa.array(bitmaps, pa.binary()))


def _verify_candidates(
    batch: pa.RecordBatch, tiles: np.ndarray, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Link the candidate pairs whose exact Jaccard similarity meets the threshold."""
    batch = batch.sort_by([(name, "ascending") for name in (*_TILE_KEYS, "seat")])
    shingles = hash_shingles(Ragged.from_arrow(batch["text"]), similarity.shingle_words)
    bitmaps = Ragged.from_arrow(batch["partners"])
    collector = LinkCollector(batch)
    for start, stop in pairwise(tiles.tolist()):
        packed = bitmaps.between(start, stop).values.reshape(stop - start, -1)
        pair_mask = np.unpackbits(packed, axis=1, count=stop - start).view(bool)
        overlaps = count_pairwise_overlaps(shingles.between(start, stop))
        union_sizes = np.add.outer(overlaps.diagonal(), overlaps.diagonal()) - overlaps
        collector.add(
            start, pair_mask & (overlaps / union_sizes >= similarity.threshold)
        )
    yield collector.rows()


def _find_links(
    docs: DataFrame,
    nodes: Measured,
    hot_keys: HotKeys,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    leaves = compute_leaf_members(nodes.where(col("shingles") > 0), similarity, scratch)
    prefilter = partial(_filter_candidates, min_shared=similarity.min_shared_tokens)
    candidates = scratch.store(
        map_groups(
            _assign_tiles(leaves, nodes.rows), _TILE_KEYS, prefilter, _CANDIDATE_SCHEMA
        )
    )

    candidate_nodes = nodes.rows.join(
        candidates.select("key").distinct(), "key", "left_semi"
    )
    candidate_lookup = scratch.keep(candidate_nodes.select("key", "copies", "first_id"))
    keyed_texts = docs.select(text_digest().alias("key"), "text")
    texts = lookup_join(
        keyed_texts, candidate_lookup, "key", "inner", hot_keys
    ).distinct()
    verify = partial(_verify_candidates, similarity=similarity)
    return map_groups(candidates.join(texts, "key"), _TILE_KEYS, verify, LINK_SCHEMA)


def _membership_columns(found: Column) -> dict[str, Column]:
    doc_id = col("doc_id").cast("long")
    is_representative = found["is_leading_text"] & doc_id.eqNullSafe(found["class_id"])
    return {
        "class_id": coalesce(found["class_id"], doc_id),
        "n_links": coalesce(found["n_links"], lit(0)),
        "kept": found.isNull() | is_representative,
    }


def assign_jaccard_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Link documents with similar word n-gram sets and group them into connected components.

    Adds or replaces these columns: `n_links` (the number of other rows linked directly), `class_id`
    (the smallest `doc_id` in the component) and `kept` (whether the row is that document). Every
    link meets the similarity threshold, and link counts are not capped. Words are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z lowercased.

    A text with fewer words than a shingle counts as one shingle. Identical texts are always linked,
    with null treated as empty, and a text without words has no other links. Null ids sort last.
    If different texts tie on the smallest id, one is kept deterministically, and all exact
    duplicates of that row are also marked `kept`. Empty input gives an empty result.
    """
    result_scratch = Scratch(docs.sparkSession, "near-duplicates")
    with Scratch(docs.sparkSession, "chosen-paths") as scratch:
        nodes = scratch.keep(_deduplicate_texts(docs, similarity))
        hot_keys = HotKeys(nodes.rows, "key", weight="copies")
        classes = compute_link_classes(
            nodes.rows,
            _find_links(docs, nodes, hot_keys, similarity, scratch),
            result_scratch,
        )
        # Compare digests before the join so the text can be pruned unless the caller selects it.
        is_leading_text = (col("class_key") == col("key")).alias("is_leading_text")
        memberships = classes.select("key", "class_id", "n_links", is_leading_text)
        return attach(docs, text_digest(), memberships, _membership_columns, hot_keys)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per `assign_jaccard_classes` class, preserving the input columns."""

    def deduplicate(df: DataFrame) -> DataFrame:
        representatives = assign_jaccard_classes(df, similarity).where("kept")
        linked = representatives.where(col("n_links") > 0).withColumn(
            "key", text_digest()
        )
        deduplicated = linked.dropDuplicates(["key"]).drop("key")
        return representatives.where(col("n_links") == 0).unionByName(deduplicated)

    return apply_preserving_columns(docs, deduplicate)
