"""License notice detection in a block of text, using conditional compression.

A block that contains a template compresses better with that template as Zstandard's raw-content
dictionary. Templates are ranked by bytes saved, which is cheap but insensitive to small changes in
wording. The candidates are then aligned with the block word by word, which distinguishes details
such as version 2 from version 3.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import zstandard

from cauriflow.errors import SettingError
from cauriflow.llm.license_templates import (
    CUES,
    DECISIVE_WORDS,
    NEGATIONS,
    TEMPLATES,
    Template,
)

_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_NEGATION_WINDOW = 2
# This strategy leaves literals uncompressed, so size differences reflect only dictionary matches.
_ZSTD_PARAMS = {"strategy": zstandard.STRATEGY_FAST, "target_length": 1, "min_match": 4}


@dataclass(frozen=True)
class Catalogue:
    """The templates to match, and the lowercase keywords (`cues`) that make a line a candidate.

    A template is a candidate if it saves at least `min_saving` times the bytes it saves on its own
    text. The match is confirmed if the fraction of words that differ is at most `max_changed` and
    no difference is decisive.
    """

    templates: tuple[Template, ...] = TEMPLATES
    cues: tuple[str, ...] = CUES
    min_saving: float = 0.15
    max_changed: float = 0.12

    def __post_init__(self):
        template_words = [
            normalize_words(template.wording) for template in self.templates
        ]
        if not (
            self.cues and template_words and all(map(self.has_cue, template_words))
        ):
            raise SettingError("a catalogue needs templates, and a cue in each of them")

    @cached_property
    def reach(self) -> int:
        """The maximum length in words of a confirmed match plus the preceding negation window."""
        max_length = max(
            len(normalize_words(template.wording)) for template in self.templates
        )
        return math.ceil(max_length * (1 + self.max_changed)) + _NEGATION_WINDOW

    @cached_property
    def _any_cue(self) -> re.Pattern:
        return re.compile(
            "|".join(re.escape(" ".join(normalize_words(cue))) for cue in self.cues)
        )

    def has_cue(self, words: Sequence[str]) -> bool:
        return bool(words and self._any_cue.search(" ".join(words)))


class Difference(NamedTuple):
    """A word-level mismatch between a template and a block. A missing word is an empty string."""

    expected: str
    found: str

    @property
    def is_decisive(self) -> bool:
        return any(word in DECISIVE_WORDS or word[:1].isdigit() for word in self)


Alignment = tuple[int, int, list[Difference]]


class Notice(NamedTuple):
    """A confirmed template match, with its word span in the block and the bytes saved."""

    license: str
    start: int
    end: int
    saving: int
    differences: list[Difference]


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, dropping punctuation, comment markers and clause numbers.

    The British spelling "licence" becomes "license", and a trailing ".0" is stripped from numbers.
    """
    unnumbered = re.sub(r"(?m)(?:^[^\w\n]*|(?<=[.:])\s+)\d[.)](?=\s)", " ", text)
    words = _WORD.findall(unnumbered.lower().replace("licenc", "licens"))
    return [word.removesuffix(".0") for word in words]


def align(template: Sequence[str], words: Sequence[str]) -> Alignment:
    """Return the word span with the smallest edit distance to the template, and its edits."""
    word_array = np.array(words, object)
    positions = np.arange(len(words) + 1)
    costs = np.zeros((len(template) + 1, len(words) + 1), np.int64)
    for row, word in enumerate(template, start=1):
        costs[row] = costs[row - 1] + 1
        costs[row, 1:] = np.minimum(
            costs[row, 1:], costs[row - 1, :-1] + (word_array != word)
        )
        costs[row] = np.minimum.accumulate(costs[row] - positions) + positions

    row = len(template)
    column = int(costs[-1].argmin())
    end, differences = column, []
    while row:
        expected = template[row - 1]
        actual = words[column - 1] if column else ""
        if column and costs[row, column] == costs[row - 1, column - 1] + (
            expected != actual
        ):
            row, column = row - 1, column - 1
        elif costs[row, column] == costs[row - 1, column] + 1:
            row, actual = row - 1, ""
        else:
            column, expected = column - 1, ""
        if expected != actual:
            differences.append(Difference(expected, actual))
    return column, end, differences[::-1]


def _encode_words(words: Sequence[str]) -> bytes:
    # Pad with spaces, because Zstandard never starts a match in the last bytes of its input.
    return f" {' '.join(words)} {'':16}".encode()


def _build_compressor(words: Sequence[str]) -> zstandard.ZstdCompressor:
    content = f" {' '.join(words)} ".encode() + bytes(16)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    params = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


class _TemplateCompressor:
    """A compressor that uses a template's words as its dictionary."""

    def __init__(self, template: Template):
        self.license = template.license
        self.words = normalize_words(template.wording)
        self._compressor = _build_compressor(self.words)
        encoded = _encode_words(self.words)
        self.own_saving = len(_build_compressor([]).compress(encoded)) - self.size_of(
            encoded
        )

    def size_of(self, data: bytes) -> int:
        return len(self._compressor.compress(data))


class LicenseMatcher:
    """Matches text against a catalogue. Workers cache it, as compressors are expensive to build.

    The bytes saved by a short template are indistinguishable from noise in a long text. Templates
    are therefore grouped by length, and each group scans a block in overlapping windows a few times
    as long as its templates.
    """

    def __init__(self, catalogue: Catalogue):
        self._catalogue = catalogue
        self._unprimed = _build_compressor([])
        self._by_step: dict[int, list[_TemplateCompressor]] = defaultdict(list)
        for template in map(_TemplateCompressor, catalogue.templates):
            max_length = len(template.words) * (1 + catalogue.max_changed)
            self._by_step[4 ** max(math.ceil(math.log(max_length, 4)), 2)].append(
                template
            )

    def _winners(
        self, window: list[str], step: int
    ) -> list[tuple[int, _TemplateCompressor]]:
        """Return the templates that meet `min_saving` on the window, most bytes saved first."""
        data = _encode_words(window)
        baseline_size = len(self._unprimed.compress(data))
        min_saving = self._catalogue.min_saving
        candidates = [
            (saving, template)
            for template in self._by_step[step]
            if (saving := baseline_size - template.size_of(data))
            >= min_saving * template.own_saving
        ]
        return sorted(candidates, key=lambda candidate: -candidate[0])

    def _confirmed(
        self, window: list[str], template: _TemplateCompressor
    ) -> Iterator[Alignment]:
        """Yield each alignment that is within the edit limit and has no decisive difference."""
        max_edits = self._catalogue.max_changed * len(template.words)
        while len(set(template.words).difference(window)) <= max_edits:
            start, end, differences = align(template.words, window)
            if len(differences) > max_edits or start == end:
                return
            if not any(difference.is_decisive for difference in differences):
                yield start, end, differences
            window = [*window[:start], *["|"] * (end - start), *window[end:]]

    def _matches(self, words: list[str]) -> Iterator[Notice]:
        for step in self._by_step:
            for offset in range(0, max(len(words) - step, 1), step):
                window = words[offset : offset + 2 * step]
                if not self._catalogue.has_cue(window):
                    continue
                for saving, template in self._winners(window, step):
                    for start, end, differences in self._confirmed(window, template):
                        yield Notice(
                            template.license,
                            offset + start,
                            offset + end,
                            saving,
                            differences,
                        )

    def notices(self, block: str) -> list[Notice]:
        """Return a block's non-overlapping notices in text order, excluding negated ones.

        Overlaps are resolved in favour of the notice that matches the most words, with ties broken
        by bytes saved.
        """
        words = normalize_words(block)

        def score(notice: Notice) -> tuple[int, int]:
            return (
                notice.end - notice.start - 2 * len(notice.differences),
                notice.saving,
            )

        is_covered = np.zeros(len(words), bool)
        notices = []
        for notice in sorted(self._matches(words), key=score, reverse=True):
            if not is_covered[notice.start : notice.end].any():
                is_covered[notice.start : notice.end] = True
                preceding_words = words[
                    max(notice.start - _NEGATION_WINDOW, 0) : notice.start
                ]
                if NEGATIONS.isdisjoint(preceding_words):
                    notices.append(notice)
        return sorted(notices, key=lambda notice: notice.start)
