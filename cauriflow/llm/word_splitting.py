r"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

Each special token is one word. The text between special tokens is split into matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A word boundary depends only on a few surrounding characters, so boundary detection is stateless
and vectorized over all bytes of a slice, without a regex engine.
"""

import re
import sys
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from cauriflow.llm.ragged import Ragged

OTHER, LETTER, NUMBER, BLANK = range(4)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@cache
def character_kinds() -> np.ndarray:
    """Return each code point's character class, using the `tokenizers` library's Unicode version."""
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    all_chars = (
        np.arange(len(char_classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    for char_class, exclude_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (BLANK, r"\S+"),
    ):
        matching_chars = Replace(Regex(exclude_pattern), "").normalize_str(all_chars)
        char_classes[np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")] = (
            char_class
        )
    return char_classes


class WordSplitter:
    """Finds word boundaries in slices of valid UTF-8 texts."""

    def __init__(self, char_classes: np.ndarray, special_tokens: list[bytes]):
        self._kinds = char_classes
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def special_spans(self, texts: Ragged) -> list[tuple[int, int]]:
        data = texts.values.data
        if not self._special.search(data):
            return []
        return [
            match.span()
            for start, stop in pairwise(texts.offsets.tolist())
            for match in self._special.finditer(data, start, stop)
        ]

    def _kinds_by_byte(self, data: np.ndarray) -> np.ndarray:
        char_classes = np.frombuffer(
            bytearray(data).translate(self._kinds[:256]), np.uint8
        )
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        non_ascii_bytes = data[non_ascii_indices]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii_indices] = self._kinds[code_points][
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return char_classes

    def word_starts(self, texts: Ragged) -> np.ndarray:
        """Return a per-byte mask of word starts, with an extra entry for the end of the slice."""
        char_classes = self._kinds_by_byte(texts.values)
        data = np.concatenate([texts.values, np.zeros(2, np.uint8)])
        special_spans = self.special_spans(texts)
        hard_boundaries = np.zeros(len(data), bool)
        hard_boundaries[texts.offsets] = hard_boundaries[
            np.array(special_spans, np.int64)
        ] = True

        starts = hard_boundaries[:-1].copy()
        starts[1:-1] |= char_classes[1:] != char_classes[:-1]

        # The last whitespace character before a word prefixes it if a space, else is its own word.
        is_whitespace = char_classes == BLANK
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-2]
        )
        starts[1:-1] &= ~(is_last_whitespace & (texts.values[:-1] == ord(" ")))
        starts[:-2] |= is_last_whitespace
        mid_char_starts = np.flatnonzero(
            is_last_whitespace & (texts.values[:-1] >= 0x80)
        )
        while len(mid_char_starts):
            starts[mid_char_starts], starts[mid_char_starts - 1] = False, True
            mid_char_starts = mid_char_starts[data[mid_char_starts - 1] < 0xC0] - 1

        apostrophes = np.flatnonzero(starts & (data[:-1] == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, start=1):
                matches = matches[
                    (data[matches + offset] == byte)
                    & ~hard_boundaries[matches + offset]
                ]
            starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True

        for start, stop in special_spans:
            starts[start + 1 : stop] = False
        return starts

    def words(self, texts: Ragged) -> Ragged:
        """Return one row per word, in order, sharing the input's byte buffer."""
        return Ragged(texts.values, np.flatnonzero(self.word_starts(texts)))
