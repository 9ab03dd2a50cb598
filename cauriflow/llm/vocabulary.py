"""Byte-level BPE vocabularies stored as flat arrays, with exact encoding of words into tokens."""

import heapq
import json
import os
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np

from cauriflow.errors import SettingError
from cauriflow.llm.ragged import Ragged
from cauriflow.llm.word_splitting import WordSplitter, character_kinds

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
NO_MERGE = np.iinfo(np.int32).max

_LONG_WORD_BYTES = 48


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Token bytes indexed by ID and BPE merge rules indexed by rank.

    The rule with rank `r` merges `lefts[r]` and `rights[r]` into `results[r]`.
    """

    spelling_bytes: np.ndarray
    spelling_offsets: np.ndarray
    byte_ids: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    results: np.ndarray
    special_ids: np.ndarray
    character_kinds: np.ndarray

    @cached_property
    def spellings(self) -> Ragged:
        return Ragged(self.spelling_bytes, self.spelling_offsets)

    @cached_property
    def specials(self) -> dict[bytes, tuple[int]]:
        return {
            self.spellings[token].tobytes(): (token,)
            for token in self.special_ids.tolist()
        }

    @cached_property
    def splitter(self) -> WordSplitter:
        return WordSplitter(self.character_kinds, list(self.specials))

    @cached_property
    def _pair_index(self) -> tuple[np.ndarray, np.ndarray]:
        pairs = self.lefts.astype(np.int64) << 32 | self.rights
        ranks = np.argsort(pairs)
        return np.append(pairs[ranks], np.iinfo(np.int64).max), np.append(
            ranks, NO_MERGE
        )

    @cached_property
    def _rank_by_pair(self) -> dict[tuple[int, int], int]:
        pairs = zip(self.lefts.tolist(), self.rights.tolist())
        return {pair: rank for rank, pair in enumerate(pairs)}

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs, ranks = self._pair_index
        lookup_keys = left_ids.astype(np.int64) << 32 | right_ids
        indices = np.searchsorted(pairs, lookup_keys)
        return np.where(pairs[indices] == lookup_keys, ranks[indices], NO_MERGE)

    def merge_word(self, word: np.ndarray) -> list[int]:
        """Encode a word as token IDs by repeatedly merging the lowest-rank pair, leftmost first."""
        ids: list[int | None] = [None, *self.byte_ids[word].tolist(), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        merge_heap: list[tuple[int, int]] = []

        def rank_at(pos: int) -> int | None:
            return self._rank_by_pair.get((ids[pos], ids[next_pos[pos]]))

        def push_candidate(pos: int) -> None:
            if (rank := rank_at(pos)) is not None:
                heapq.heappush(merge_heap, (rank, pos))

        for pos in range(1, len(word)):
            push_candidate(pos)
        while merge_heap:
            rank, pos = heapq.heappop(merge_heap)
            if rank_at(pos) == rank:
                ids[pos], ids[next_pos[pos]] = int(self.results[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token for token in ids if token is not None]

    def merge_words(self, words: Ragged) -> Ragged:
        """Encode words as token IDs. Short words are vectorized, with one merge each per step."""
        is_long = words.lengths > _LONG_WORD_BYTES
        output_ids = [np.empty(0, np.int32)]
        output_rows = [np.empty(0, np.int64)]
        for row in np.flatnonzero(is_long):
            output_ids.append(np.array(self.merge_word(words[row]), np.int32))
            output_rows.append(np.full(len(output_ids[-1]), row))

        in_short_word = np.repeat(~is_long, words.lengths)
        ids = self.byte_ids[words.values[in_short_word]]
        row_ids = words.owners[in_short_word]
        ranks = np.full(len(ids), NO_MERGE)
        stale = np.ones(len(ids), bool)
        while len(ids):
            same_word = row_ids[1:] == row_ids[:-1]
            positions = np.flatnonzero((stale[1:] | stale[:-1]) & same_word)
            ranks[positions] = self._ranks(ids[positions], ids[positions + 1])
            word_starts = np.flatnonzero(np.append(True, ~same_word))
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), word_starts
            )
            is_finished = best_merges >> 32 == NO_MERGE
            drop_mask = np.repeat(is_finished, np.diff(word_starts, append=len(ids)))
            output_ids.append(ids[drop_mask])
            output_rows.append(row_ids[drop_mask])

            positions = best_merges[~is_finished] & 0xFFFFFFFF
            ids[positions], ranks[positions] = self.results[ranks[positions]], NO_MERGE
            stale = np.zeros(len(ids), bool)
            stale[positions] = drop_mask[positions + 1] = True
            active = np.flatnonzero(~drop_mask)
            ids = ids[active]
            row_ids = row_ids[active]
            ranks = ranks[active]
            stale = stale[active]
        return Ragged.from_owners(
            np.concatenate(output_ids), np.concatenate(output_rows), len(words)
        )

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token IDs to bytes, skipping out-of-vocabulary IDs."""
        empty_id = len(self.spellings) - 1
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < empty_id), ids.values, empty_id
        )
        return self.spellings.take(valid_ids).joined(ids.offsets)


def _unicode_to_byte_map() -> dict[int, int]:
    """Map the placeholders in tokenizer files (U+0100 onward) to whitespace and unprintable bytes."""
    escaped_bytes = (
        byte
        for byte in range(256)
        if chr(byte).isspace() or not chr(byte).isprintable()
    )
    return dict(enumerate(escaped_bytes, start=256))


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise SettingError("only plain byte-level BPE tokenizers are supported")


def default_tokenizer_path() -> str:
    """Return the path to `DEFAULT_TOKENIZER` in the directory set by `TOKENIZER_DIR`."""
    if not os.environ.get("TOKENIZER_DIR"):
        raise SettingError("name a tokenizer file, or set TOKENIZER_DIR")
    return str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a `tokenizers` JSON file. Executors do not need access to the file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(config)
    ids = config["model"]["vocab"]
    byte_decoder = _unicode_to_byte_map()
    bytes_to_id = {
        text.translate(byte_decoder).encode("latin-1"): ids[text] for text in ids
    }
    special_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    id_to_bytes = {
        token: token_bytes for token_bytes, token in bytes_to_id.items()
    } | special_tokens
    padded_tokens = [
        id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 2)
    ]
    token_table = Ragged.from_rows(padded_tokens, np.uint8)
    raw_merges = config["model"]["merges"]
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges]
    return Vocabulary(
        spelling_bytes=token_table.values,
        spelling_offsets=token_table.offsets,
        byte_ids=np.array(
            [bytes_to_id[bytes([byte])] for byte in range(256)], np.int32
        ),
        lefts=np.array([ids[left] for left, _ in merges], np.int32),
        rights=np.array([ids[right] for _, right in merges], np.int32),
        results=np.array([ids[left + right] for left, right in merges], np.int32),
        special_ids=np.array(list(special_tokens), np.int32),
        character_kinds=character_kinds(),
    )
