"""Compile a BPE vocabulary into a deterministic transducer that reads bytes and counts tokens.

A token sequence is the BPE encoding of its bytes if and only if no merge would apply across any of
its boundaries (Berglund, Martens and van der Merwe, 2024). An NFA can check this by tracking where
the current token may have started and which merges could cross that boundary. The weighted subset
construction (Mohri, 1997) determinizes it. Each DFA state is a set of active NFA states, and each
transition emits the change in the word's token count, which is negative when one long token
replaces several.

The full DFA is very large and texts visit few of its states, so transitions are compiled lazily.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from cauriflow.errors import SettingError
from cauriflow.llm.vocabulary import NO_MERGE, Vocabulary

START_STATE = 0

_LEFT, _RIGHT = 0, 1
_NIBBLE = 16

# (right token, rank) of a merge that would cross the boundary with the previous token.
_MergeConstraint = tuple[bytes, int]
# (current token prefix, constraints on its start, preceding token count minus the count emitted).
_NfaState = tuple[bytes, tuple[_MergeConstraint, ...], int]
# (last token of the encoding so far, active NFA states that may still complete a longer token).
_DfaState = tuple[bytes, tuple[_NfaState, ...]]


def check_compilable(vocabulary: Vocabulary) -> None:
    """Check that each merged token comes from one merge of earlier tokens, as in trained BPE."""
    ranks = np.arange(len(vocabulary.results))
    token_ranks = np.full(len(vocabulary.spellings), NO_MERGE)
    token_ranks[vocabulary.byte_ids], token_ranks[vocabulary.results] = -1, ranks
    max_input_ranks = np.maximum(
        token_ranks[vocabulary.lefts], token_ranks[vocabulary.rights]
    )
    if (token_ranks[vocabulary.results] != ranks).any() or (
        max_input_ranks >= ranks
    ).any():
        raise SettingError("each token must be made by one merge of earlier tokens")


class _MergeRules:
    """The NFA defined by the BPE merges, with its subset-construction transition function."""

    def __init__(self, vocabulary: Vocabulary):
        token_bytes = vocabulary.spellings.as_binary().to_pylist()
        self._merge_of: dict[bytes, tuple[bytes, bytes, int]] = {}
        self._merges_after: dict[tuple[bytes, int], list[_MergeConstraint]] = (
            defaultdict(list)
        )
        pairs = zip(vocabulary.lefts.tolist(), vocabulary.rights.tolist())
        for rank, pair in enumerate(pairs):
            left, right = (token_bytes[token_id] for token_id in pair)
            if self._is_token(left) and self._withstands(
                right, self._threats(left, right[0])
            ):
                self._merge_of[left + right] = (left, right, rank)
                self._merges_after[left, right[0]].append((right, rank))
        prefixes = (
            token[:end] for token in self._merge_of for end in range(1, len(token))
        )
        self._beginnings = {prefix: prefix for prefix in prefixes}

    def _is_token(self, candidate: bytes) -> bool:
        return len(candidate) == 1 or candidate in self._merge_of

    def _edge(self, token: bytes, side: int) -> Iterator[tuple[bytes, int]]:
        """Yield each token along one side of the merge tree, with the rank that consumes it."""
        yield token, NO_MERGE
        while merge := self._merge_of.get(token):
            token = merge[side]
            yield token, merge[2]

    def _threats(
        self, previous_token: bytes, byte: int
    ) -> tuple[_MergeConstraint, ...]:
        return tuple(
            constraint
            for subtoken, rank_limit in self._edge(previous_token, _RIGHT)
            for constraint in self._merges_after.get((subtoken, byte), ())
            if constraint[1] < rank_limit
        )

    def _withstands(
        self, candidate: bytes, constraints: tuple[_MergeConstraint, ...]
    ) -> bool:
        """Return whether `candidate` is a token that no cross-boundary merge would preempt."""
        if not self._is_token(candidate):
            return False
        rank_limits = dict(self._edge(candidate, _LEFT)) if constraints else {}
        return all(
            rank > rank_limits.get(subtoken, -1) for subtoken, rank in constraints
        )

    def successor(self, state: _DfaState, byte: int) -> tuple[_DfaState, int]:
        """Return the next state and token count delta. Exactly one NFA state ends a token per byte."""
        last_token, nfa_states = state
        active = []
        for prefix, constraints, residual in (
            *nfa_states,
            (b"", self._threats(last_token, byte), 0),
        ):
            prefix += bytes([byte])
            if self._withstands(prefix, constraints):
                completed_token, delta = prefix, residual + 1
            if prefix := self._beginnings.get(prefix):
                applicable = (
                    merge
                    for merge in constraints
                    if prefix.startswith(merge[0][: len(prefix)])
                )
                active.append((prefix, tuple(applicable), residual))
        return (
            completed_token,
            tuple((*nfa_state[:2], nfa_state[2] - delta) for nfa_state in active),
        ), delta


class CountingTransducer:
    """Lazily compiled transition tables that advance many byte streams in one vectorized step.

    Bytes are looked up by nibble: a state has one table row for each high nibble seen so far.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._rules = _MergeRules(vocabulary)
        self.forget()

    def forget(self) -> None:
        """Clear all compiled states to free memory. This invalidates existing state IDs."""
        self._states: list[_DfaState] = [(b"", ())]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._guesses: dict[_NfaState, _NfaState] = {}
        self._rows = np.zeros(_NIBBLE, np.int32)
        self._targets = np.zeros(_NIBBLE, np.int32)
        self._emitted = np.zeros(_NIBBLE, np.int16)
        self._next_row = _NIBBLE

    @property
    def state_count(self) -> int:
        return len(self._states)

    def step(
        self, states: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and token count delta for each stream's state and input byte."""
        arcs = self._rows.take(states * _NIBBLE + (data >> 4)) + (data & 15)
        targets = self._targets.take(arcs)
        if not targets.all():
            misses = np.flatnonzero(targets == START_STATE)
            keys, inverse = np.unique(
                states[misses] * np.int64(256) + data[misses], return_inverse=True
            )
            compiled = [self._compile(*divmod(key, 256)) for key in keys.tolist()]
            arcs[misses] = np.array(compiled)[inverse]
            targets[misses] = self._targets[arcs[misses]]
        return targets, self._emitted.take(arcs)

    def _compile(self, state_id: int, byte: int) -> int:
        next_state, delta = self._rules.successor(self._states[state_id], byte)
        target = self._numbers.get(next_state) or self._add_state(next_state)
        row_index = state_id * _NIBBLE + (byte >> 4)
        if not self._rows[row_index]:
            self._rows[row_index] = self._next_row
            self._next_row += _NIBBLE
            self._targets = _ensure_capacity(self._targets, self._next_row)
            self._emitted = _ensure_capacity(self._emitted, self._next_row)
        arc = int(self._rows[row_index]) + (byte & 15)
        self._targets[arc], self._emitted[arc] = target, delta
        return arc

    def _add_state(self, state: _DfaState) -> int:
        interned = (
            state[0],
            tuple(
                self._guesses.setdefault(nfa_state, nfa_state) for nfa_state in state[1]
            ),
        )
        self._numbers[interned] = len(self._states)
        self._states.append(interned)
        self._rows = _ensure_capacity(self._rows, len(self._states) * _NIBBLE)
        return len(self._states) - 1


def _ensure_capacity(table: np.ndarray, size: int) -> np.ndarray:
    return (
        table if size <= len(table) else np.concatenate([table, np.zeros_like(table)])
    )
