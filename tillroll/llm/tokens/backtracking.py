"""Exact byte-pair encoding by backtracking instead of applying merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning BPE encodes their concatenated bytes as the same two tokens. At most one compatible sequence
therefore reaches any position, so a dead-end position never needs to be revisited, and
longest-match-first search takes time linear in the word length.
"""

import math
from collections.abc import Callable

import ahocorasick

from tillroll.llm.tokens.vocabulary import Vocabulary

_NO_TOKEN = -1
# About 25 MB of cached words, and just below a threshold at which a dict doubles in size.
_MEMO_ENTRIES = 170_000


class BoundedCache(dict):
    """A cache that calls `compute` on a miss and evicts all entries when full."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        self[key] = value = self._compute(key)
        return value


class BacktrackingEncoder:
    """Encodes individual words according to a vocabulary's BPE merge rules."""

    def __init__(self, vocabulary: Vocabulary):
        self._size = vocab_size = len(vocabulary.spellings)
        self._merge_rank = {
            left * vocab_size + right: rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self._rank = [-1] * vocab_size
        self._parts: list[tuple[int, int] | None] = [None] * vocab_size
        tokens = self._producible(vocabulary)

        self._length = [0] * vocab_size
        self._next_shorter = [_NO_TOKEN] * vocab_size
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for symbols, token in tokens.items():
            prefixes = (symbols[:end] for end in range(len(symbols) - 1, 0, -1))
            prefix_tokens = (tokens[prefix] for prefix in prefixes if prefix in tokens)
            self._next_shorter[token] = next(prefix_tokens, _NO_TOKEN)
            self._length[token] = len(symbols)
            self._matcher.add_word(symbols.decode("latin-1"), token)
        self._matcher.make_automaton()
        self._compatible = BoundedCache(
            lambda pair: self._stay_apart(*divmod(pair, vocab_size), math.inf)
        )

    def encode(self, word: bytes) -> list[int]:
        """Encode `word` as token ids. A complete word ends with the vocabulary's `word_end`."""
        length = self._length
        next_shorter = self._next_shorter
        compatible = self._compatible
        longest_match = [_NO_TOKEN] * (len(word) + 1)
        for last_idx, token in self._matcher.iter(word.decode("latin-1")):
            longest_match[last_idx + 1 - length[token]] = token

        dead_end = bytearray(len(word) + 1)
        tokens: list[int] = []
        position, token = 0, longest_match[0]
        while position < len(word):
            if token == _NO_TOKEN:
                dead_end[position] = True
                prev_token = tokens.pop()
                position -= length[prev_token]
                token = next_shorter[prev_token]
            elif dead_end[end := position + length[token]] or (
                tokens and not compatible[tokens[-1] * self._size + token]
            ):
                token = next_shorter[token]
            else:
                tokens.append(token)
                position, token = end, longest_match[end]
        return tokens

    def _producible(self, vocabulary: Vocabulary) -> dict[bytes, int]:
        """Return the tokens BPE can produce, recording each merged token's rank and source pair."""
        reachable = set(vocabulary.tokens.values()) - {
            merged for *_, merged in vocabulary.merges
        }
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, rank)
            ):
                reachable.add(merged)
                self._rank[merged], self._parts[merged] = rank, (left, right)
        return {
            symbols: token
            for symbols, token in vocabulary.tokens.items()
            if token in reachable
        }

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Return True if no merge ranked below `rank_limit` crosses the boundary between the tokens.

        Undoes their merges in reverse order and checks each pair that meets at the boundary.
        When two merges have equal rank, the left one is applied first.
        """
        rank, parts = self._rank, self._parts
        while self._merge_rank.get(left * self._size + right, math.inf) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit, left = rank[left], parts[left][1]
            elif parts[right]:
                rank_limit = rank[right] + 1
                right = parts[right][0]
            else:
                return True
        return False
