"""Vectorised 64-bit hashing of the words, shingles and byte n-grams in a batch of texts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from cauriflow.llm.ragged import Ragged, lengths_to_offsets, positions_within_rows

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_WORD_BYTE_TABLE = bytes(
    code if code >= 128 else ord(chr(code).lower()) if chr(code).isalnum() else 0
    for code in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def make_salt(seed: int | np.ndarray) -> np.ndarray:
    return (np.atleast_1d(seed).astype(np.uint64) + 1) * _GOLDEN_GAMMA


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from `width` to `target_width` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def hash_byte_ngrams(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash every n-gram of `length` bytes."""
    width = min(length, 8)
    prefixes = (
        _uint64_windows(data)[: max(len(data) - width + 1, 0)] & _LOW_BYTE_MASKS[width]
    )
    prefixes += make_salt(seed)
    return mix64(
        widen_windows(
            prefixes, width, length, lambda left, right: mix64(left) * 3 + right
        )
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The
    words of text `i` have indices from `boundaries[i]` up to, but excluding, `boundaries[i + 1]`.
    """

    eight_bytes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    boundaries: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Words":
        delimited = np.insert(texts.values, texts.offsets, 0)
        data = np.frombuffer(delimited.tobytes().translate(_WORD_BYTE_TABLE), np.uint8)
        in_word = data != 0
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = edges[::2].copy()
        boundaries = np.searchsorted(
            starts, texts.offsets + np.arange(len(texts.offsets))
        )
        return cls(_uint64_windows(data), starts, edges[1::2] - starts, boundaries)

    @cached_property
    def _heads(self) -> np.ndarray:
        return (
            self.eight_bytes[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )

    def prefixes(self, length: int) -> np.ndarray:
        """Return the first `length` bytes (at most eight) of each word, packed into a uint64."""
        return self._heads & _LOW_BYTE_MASKS[length]

    def hashes(self) -> np.ndarray:
        totals = self.prefixes(8)
        long_words = np.flatnonzero(self.lengths > 8)
        num_extra_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_extra_chunks)
        byte_offsets = 8 * (positions_within_rows(num_extra_chunks) + 1)
        chunks = self.eight_bytes[self.starts[word_indices] + byte_offsets]
        chunks &= _LOW_BYTE_MASKS[
            np.minimum(self.lengths[word_indices] - byte_offsets, 8)
        ]
        totals[long_words] += np.add.reduceat(
            mix64(chunks + make_salt(byte_offsets)),
            lengths_to_offsets(num_extra_chunks)[:-1],
        )
        return mix64(totals)


def hash_shingles(texts: Ragged, width: int) -> Ragged:
    """Hash every shingle of `width` words. A shorter text is one shingle, if it has any words."""
    words = Words.of(texts)
    word_counts = np.diff(words.boundaries)
    padded = np.insert(words.hashes(), np.repeat(words.boundaries[1:], width), 0)
    window_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for index in range(width):
        window_hashes *= _GOLDEN_GAMMA
        window_hashes += padded[index : index + len(window_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    offsets = lengths_to_offsets(shingle_counts)
    shifts = words.boundaries[:-1] + width * np.arange(len(texts)) - offsets[:-1]
    return Ragged(
        mix64(
            window_hashes[np.arange(offsets[-1]) + np.repeat(shifts, shingle_counts)]
        ),
        offsets,
    )
