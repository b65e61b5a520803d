"""A deterministic token-counting transducer compiled from a BPE vocabulary.

The transducer reads the bytes of a text's pieces, each followed by `WORD_END`. Its state is the
pending byte suffix whose tokenization may still change; each transition emits the number of tokens
it finalizes. The full automaton has billions of states, so transitions are compiled on first use,
as in a lazy DFA, and cached in a fixed-size table.
"""

import numpy as np

from tillroll.llm.tokens.backtracking import BacktrackingEncoder, BoundedCache
from tillroll.llm.tokens.vocabulary import WORD_END, Vocabulary

# Sentinel for any special token. Like `WORD_END`, this byte never occurs in valid UTF-8.
SPECIAL_TOKEN_MARKER = b"\xfe"

_START_STATE = 0
_MAX_STATES = 600_000
_SLOT_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class CountingTransducer:
    """A token-counting transducer that compiles and caches states and transitions on demand."""

    def __init__(self, vocabulary: Vocabulary):
        encoder = BacktrackingEncoder(vocabulary)
        length_by_id = {
            token: len(symbols) for symbols, token in vocabulary.tokens.items()
        }
        self._token_lengths = BoundedCache(
            lambda word: tuple(map(length_by_id.get, encoder.encode(word)))
        )
        self._unfinished = {s[:end] for s in vocabulary.tokens for end in range(len(s))}
        self._word_end = vocabulary.word_end
        self._forget()

    def run(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process multiple ranges of `symbols` in lockstep, each from the start state.

        Returns the number of pending bytes at the end of each range and its emitted token count.
        """
        if len(self._pending) > _MAX_STATES:
            self._forget()
        longest_first = np.argsort(starts - ends)
        starts, lengths = starts[longest_first], (ends - starts)[longest_first]
        state = np.full(len(starts), _START_STATE, np.uint32)
        emitted = np.zeros(len(starts), np.int64)
        active_lanes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for step, lanes in enumerate(active_lanes):
            state[:lanes], counts = self._step(
                state[:lanes] << 8 | symbols[starts[:lanes] + step]
            )
            emitted[:lanes] += counts

        exits, inverse = np.unique(state, return_inverse=True)
        n_pending = np.array([len(self._pending[s]) for s in exits.tolist()], np.int64)[
            inverse
        ]
        original_order = np.argsort(longest_first)
        return n_pending[original_order], emitted[original_order]

    def _step(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and emitted token count for each packed (state, symbol) key."""
        transitions = self._table.take(_hash_to_slots(keys), axis=0)
        if len(cache_misses := np.flatnonzero(transitions[:, 0] != keys)):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            compiled = np.array(
                [(key, *self._compile(key)) for key in new_keys.tolist()], np.uint32
            )
            self._table[_hash_to_slots(new_keys)] = compiled
            transitions[cache_misses] = compiled[inverse]
        return transitions[:, 1], transitions[:, 2]

    def _compile(self, key: int) -> tuple[int, int]:
        pending, symbol = self._pending[key >> 8], bytes([key & 0xFF])
        if symbol == SPECIAL_TOKEN_MARKER:
            return _START_STATE, 1
        if symbol == WORD_END:
            return _START_STATE, (
                len(self._token_lengths[pending + self._word_end]) if pending else 0
            )

        # For any continuation of the word, the token covering the next byte starts at one of these
        # split points, and BPE encodes the preceding bytes independently of what follows.
        pending += symbol
        candidate_encodings = [
            self._token_lengths[pending[:split_idx]]
            for split_idx in range(len(pending) + 1)
            if pending[split_idx:] in self._unfinished
        ]
        finalized_lengths = _common_prefix(
            min(candidate_encodings), max(candidate_encodings)
        )
        return self._state_of(pending[sum(finalized_lengths) :]), len(finalized_lengths)

    def _state_of(self, pending: bytes) -> int:
        state = self._states.setdefault(pending, len(self._pending))
        if state == len(self._pending):
            self._pending.append(pending)
        return state

    def _forget(self) -> None:
        self._pending = [b""]
        self._states = {b"": _START_STATE}
        self._table = np.full((1 << _SLOT_BITS, 3), np.iinfo(np.uint32).max, np.uint32)


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return keys * _HASH_MULTIPLIER >> (32 - _SLOT_BITS)


def _common_prefix(first: tuple, second: tuple) -> tuple:
    while first != second[: len(first)]:
        first = first[:-1]
    return first
