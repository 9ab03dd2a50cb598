"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2000).

Words share prefixes as in a trie. Each id is emitted on the first arc that determines it. States
that map the same suffixes to the same ids are merged, so words share suffixes as well. The result
is four flat arrays, which can be searched directly in a memory-mapped file.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count, groupby
from os.path import commonprefix

import numpy as np

from cauriflow.llm.ragged import Ragged

_END_SYMBOL = 256
_SYMBOL_BITS = 9

_Ids = tuple[int, ...]
_Entry = tuple[tuple[int, ...], _Ids]
_Arc = tuple[int, int, _Ids]


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Transducer arcs sorted by key. A key packs a state with a byte or the end-of-word symbol.

    State 0 is the only final state, and the last state is the start state.
    """

    keys: np.ndarray
    targets: np.ndarray
    output_ids: np.ndarray
    output_offsets: np.ndarray

    @classmethod
    def compile(cls, ids_by_word: Mapping[bytes, _Ids]) -> "Lexicon":
        """Build the states bottom-up from the sorted words, reusing states with identical arcs."""
        states: dict[tuple[_Arc, ...], int] = {(): 0}

        def build_state(entries: list[_Entry], depth: int, num_emitted: int) -> int:
            arcs = []
            for symbol, group in groupby(entries, lambda entry: entry[0][depth]):
                subtree = list(group)
                common_ids = (
                    commonprefix([ids for _, ids in subtree])
                    if subtree[1:]
                    else subtree[0][1]
                )
                target = (
                    0
                    if symbol == _END_SYMBOL
                    else build_state(subtree, depth + 1, len(common_ids))
                )
                arcs.append((symbol, target, common_ids[num_emitted:]))
            return states.setdefault(tuple(arcs), len(states))

        build_state(
            sorted(((*word, _END_SYMBOL), ids) for word, ids in ids_by_word.items()),
            0,
            0,
        )
        keys = [
            state << _SYMBOL_BITS | arc[0]
            for arcs, state in states.items()
            for arc in arcs
        ]
        targets = [target for arcs in states for _, target, _ in arcs]
        outputs = Ragged.from_rows(
            [ids for arcs in states for _, _, ids in arcs], np.int32
        )
        return cls(
            np.array(keys, np.int64),
            np.array(targets, np.int64),
            outputs.values,
            outputs.offsets,
        )

    @property
    def state_count(self) -> int:
        return int(self.keys[-1] >> _SYMBOL_BITS) + 1 if len(self.keys) else 1

    def look_up(self, words: Ragged) -> Ragged:
        """Return each word's token ids (empty if unknown). Traversal is vectorised across words."""
        if not len(self.keys):
            return Ragged(self.output_ids, np.zeros(len(words) + 1, np.int64))
        symbols = np.insert(
            words.values.astype(np.int16), words.offsets[1:], _END_SYMBOL
        )
        active_words = np.arange(len(words))
        starts = words.offsets[:-1] + active_words
        states = np.full(len(words), self.state_count - 1)
        accepted = np.zeros(len(words), bool)
        emitting_words, emitting_arcs = [], []
        for depth in count():
            lookup_keys = states << _SYMBOL_BITS | symbols[starts[active_words] + depth]
            arcs = np.searchsorted(self.keys[:-1], lookup_keys)
            has_arc = self.keys[arcs] == lookup_keys
            active_words = active_words[has_arc]
            arcs = arcs[has_arc]
            has_output = self.output_offsets[arcs + 1] > self.output_offsets[arcs]
            emitting_words.append(active_words[has_output])
            emitting_arcs.append(arcs[has_output])
            states = self.targets[arcs]
            accepted[active_words[states == 0]] = True
            active_words = active_words[states > 0]
            states = states[states > 0]
            if not len(active_words):
                break
        word_indices = np.concatenate(emitting_words)
        arcs = np.concatenate(emitting_arcs)
        paths = Ragged.from_owners(
            arcs[accepted[word_indices]],
            word_indices[accepted[word_indices]],
            len(words),
        )
        return (
            Ragged(self.output_ids, self.output_offsets)
            .take(paths.values)
            .joined(paths.offsets)
        )
