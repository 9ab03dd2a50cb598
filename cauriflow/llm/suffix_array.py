"""Depth-limited suffix array construction by two-stage sorting (Itoh and Tanaka, 1999).

Only S-type suffixes (those smaller than their successor, about half) are sorted by comparison.
Each L-type suffix starts one byte before a smaller suffix, so their order can be induced from
their successors by scanning the buckets in ascending order.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cauriflow.llm.ragged import lengths_to_offsets

_ROWS_PER_COMPARISON = 2_048


def _prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the first `depth` bytes of every suffix as a view of the zero-padded text."""
    return sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)


def s_type_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes that are smaller than the next at the first differing byte."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    run_is_s_type = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _bucket_by_first_byte(
    text: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes stably sorted by first byte, and the size of each bucket."""
    first_bytes = text[suffixes]
    return suffixes[np.argsort(first_bytes, kind="stable")], np.bincount(
        first_bytes, minlength=256
    )


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by their first `depth` bytes."""
    suffixes = np.empty(len(text), np.int64)
    is_s_type = s_type_mask(text)
    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))

    # Stage 1: sort the S-type suffixes directly and place them at the end of each bucket.
    prefixes = _prefixes(text, depth)
    s_suffixes, s_sizes = _bucket_by_first_byte(text, np.flatnonzero(is_s_type))
    s_starts = bucket_offsets[1:] - s_sizes
    group_offsets = lengths_to_offsets(s_sizes)
    for byte in np.flatnonzero(s_sizes):
        group = s_suffixes[group_offsets[byte] : group_offsets[byte + 1]]
        sort_order = np.argsort(
            prefixes[group].view(f"S{depth}").ravel(), kind="stable"
        )
        suffixes[s_starts[byte] : bucket_offsets[byte + 1]] = group[sort_order]

    # Stage 2: scan the buckets and induce the position of each suffix's L-type predecessor.
    bucket_heads = bucket_offsets[:-1].copy()
    follows_l_type = np.append(False, ~is_s_type)

    def induce(successors: np.ndarray) -> None:
        l_suffixes, sizes = _bucket_by_first_byte(
            text, successors[follows_l_type[successors]] - 1
        )
        suffixes[
            np.arange(len(l_suffixes))
            + np.repeat(bucket_heads - lengths_to_offsets(sizes)[:-1], sizes)
        ] = l_suffixes
        bucket_heads[:] += sizes

    induce(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < bucket_heads[byte]:
            batch = suffixes[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce(batch)
        induce(suffixes[s_starts[byte] : bucket_offsets[byte + 1]])
    return suffixes


def compute_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, capped at `depth`."""
    prefixes = _prefixes(text, depth)
    lcp = np.empty(max(len(suffixes) - 1, 0), np.int64)
    for start in range(0, len(lcp), _ROWS_PER_COMPARISON):
        rows = prefixes[suffixes[start : start + _ROWS_PER_COMPARISON + 1]]
        mismatches = rows[1:] != rows[:-1]
        lengths = mismatches.argmax(axis=1)
        lengths[(lengths == 0) & ~mismatches[:, 0]] = depth
        lcp[start : start + len(lengths)] = lengths
    return lcp
