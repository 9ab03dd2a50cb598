"""Exact token counting with a data-parallel transducer, without materializing tokens.

A transducer is sequential, but each chunk of text defines a map from entry states to exit states
and emitted counts, and these maps compose associatively (Ladner and Fischer, 1980; Mytkowicz,
Musuvathi and Schulte, 2014). Thousands of chunks, from one long text or many short ones, can
therefore run through the transducer in parallel, and a parallel prefix scan composes their maps.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from cauriflow.llm.counting_transducer import (
    START_STATE,
    CountingTransducer,
    check_compilable,
)
from cauriflow.llm.ragged import Ragged, lengths_to_offsets, positions_within_rows
from cauriflow.llm.rows import text_or_empty, valid_text
from cauriflow.llm.vocabulary import Vocabulary, default_tokenizer_path, load_vocabulary
from cauriflow.llm.word_splitting import WordSplitter
from cauriflow.llm.workers import MemoryMappedArrays, map_rows

CHUNK_BYTES = 160
LOOKBACK_BYTES = 24
MAX_STATES = 400_000

# A symbol is a byte plus these flags. One with no flags is padding and resets to the start state.
_CONTINUES_WORD = 1 << 8
_COUNTED = 1 << 9

_NO_STATE = -1


@dataclass(frozen=True)
class StateMaps:
    """Per-chunk maps from an entry state to the next chunk's entry state and the token count.

    Both arrays have one column per chunk. An entry state is a row index within its column.
    """

    exits: np.ndarray
    counts: np.ndarray

    def prefix_scan(self) -> "StateMaps":
        """Compose the maps with an inclusive prefix scan in O(log n) steps."""
        exits = self.exits.copy()
        counts = self.counts.copy()
        stride = 1
        while stride < exits.shape[1]:
            left_exits = exits[:, :-stride]
            counts[:, stride:] = counts[:, :-stride] + np.take_along_axis(
                counts[:, stride:], left_exits, 0
            )
            exits[:, stride:] = np.take_along_axis(exits[:, stride:], left_exits, 0)
            stride *= 2
        return StateMaps(exits, counts)


def _encode_symbols(texts: Ragged, splitter: WordSplitter) -> np.ndarray:
    """Encode texts as input symbols, reducing each special token to a word of its first byte."""
    symbols = texts.values.astype(np.int16) | _COUNTED
    symbols |= ~splitter.word_starts(texts)[1:] * np.int16(_CONTINUES_WORD)
    for start, stop in splitter.special_spans(texts):
        symbols[start] &= ~_CONTINUES_WORD
        symbols[start + 1 : stop] = 0
    return symbols


def _run_transducer(
    transducer: CountingTransducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run each chunk from its entry state and return the exit states and emitted counts."""
    counts = np.zeros(len(states), np.int32)
    for symbols in np.ascontiguousarray(chunks.T):
        states, emitted = transducer.step(states, symbols & 0xFF)
        counts += emitted * (symbols >= _COUNTED)
        states *= (symbols & _CONTINUES_WORD) > 0
    return states, counts


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, seeds: np.ndarray
) -> StateMaps:
    """Build each chunk's map over its seed state and every exit state of the previous chunk.

    All states converge at a word boundary, so most maps need a single entry.
    """
    entries, exits, counts = [], [], []
    pending_states = seeds
    while len(active := np.flatnonzero(pending_states != _NO_STATE)):
        exit_states = np.full_like(seeds, _NO_STATE)
        emitted = np.zeros(len(seeds), np.int64)
        exit_states[active], emitted[active] = _run_transducer(
            transducer, pending_states[active], chunks[active]
        )
        entries.append(pending_states)
        is_entry = np.stack(entries)[:, 1:] == exit_states[:-1]
        is_new = ~is_entry.any(axis=0) & (exit_states[:-1] != _NO_STATE)
        exits.append(
            np.append(np.where(is_new, len(entries), is_entry.argmax(axis=0)), 0)
        )
        counts.append(emitted)
        pending_states = np.insert(
            np.where(is_new, exit_states[:-1], _NO_STATE), 0, _NO_STATE
        )
    return StateMaps(np.stack(exits), np.stack(counts))


def count_slice_tokens(
    texts: Ragged,
    splitter: WordSplitter,
    transducer: CountingTransducer,
    chunk_bytes: int = CHUNK_BYTES,
    lookback: int = LOOKBACK_BYTES,
) -> np.ndarray:
    """Return the token count of each text. `chunk_bytes` and `lookback` only affect performance.

    Each chunk's map is seeded with the state reached by running the preceding `lookback` bytes.
    """
    if not len(texts.values):
        return np.zeros(len(texts), np.int64)
    chunk_counts = -(-texts.lengths // chunk_bytes)
    starts = np.repeat(
        texts.offsets[:-1], chunk_counts
    ) + chunk_bytes * positions_within_rows(chunk_counts)
    remaining = np.repeat(texts.offsets[1:], chunk_counts) - starts
    padded = np.pad(_encode_symbols(texts, splitter), (lookback, chunk_bytes))
    windows = sliding_window_view(padded, lookback + chunk_bytes)[starts]
    chunks = windows[:, lookback:] * (np.arange(chunk_bytes) < remaining[:, None])

    seeds, _ = _run_transducer(
        transducer, np.full(len(starts), START_STATE, np.int32), windows[:, :lookback]
    )
    cumulative_counts = (
        _build_state_maps(transducer, chunks, seeds).prefix_scan().counts[0]
    )
    return np.diff(np.append(0, cumulative_counts)[lengths_to_offsets(chunk_counts)])


@lru_cache(maxsize=1)
def _get_worker_transducer(
    vocabulary: MemoryMappedArrays[Vocabulary],
) -> CountingTransducer:
    return CountingTransducer(vocabulary.get())


def count_tokens(
    docs: DataFrame, tokenizer: str | None = None, limit: int = 1024
) -> DataFrame:
    """Add or replace `n_bytes`, `n_tokens` and `over_limit`, in one scan without a shuffle.

    `n_tokens` matches the length of the full text's encoding by the `tokenizers` library, with no
    special tokens added. A special token present in the text counts as one. Each worker caches its
    transducer across tasks and resets it once it exceeds `MAX_STATES` states.

    Null or empty text has zero bytes and tokens, and invalid UTF-8 is read as U+FFFD. `over_limit`
    is false at exactly `limit` tokens. Only the text column is read, so duplicate rows get the
    same count. Empty input returns an empty DataFrame.
    """
    vocabulary = load_vocabulary(tokenizer or default_tokenizer_path())
    check_compilable(vocabulary)
    shared_vocab = MemoryMappedArrays.ship(docs.sparkSession, vocabulary)

    def count_batch(texts: Ragged) -> pa.Array:
        transducer = _get_worker_transducer(shared_vocab)
        if transducer.state_count > MAX_STATES:
            transducer.forget()
        return pa.array(
            count_slice_tokens(texts, shared_vocab.get().splitter, transducer)
        )

    size_columns = {
        "n_bytes": octet_length(text_or_empty()).cast("long"),
        "n_tokens": map_rows(docs.sparkSession, count_batch, valid_text(), "long"),
    }
    return docs.withColumns(size_columns).withColumn(
        "over_limit", col("n_tokens") > limit
    )
