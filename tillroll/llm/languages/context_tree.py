"""A static byte-level PPM model with escape method C and full exclusion.

A byte is encoded in the longest context in which it was observed. Each longer context first emits
an escape, whose count is the number of distinct bytes observed there. Those bytes are then excluded
from the shorter context (Moffat, "Implementing the PPM data compression scheme", 1990).

An n-gram packs a byte and its context into one integer, with the current byte least significant
and earlier bytes in increasingly significant positions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillroll.llm.tasks import SLICE_BYTES, flatten_string_bytes

MAX_ORDER = 6

# Pads the context before a text's first byte. This value never occurs in UTF-8.
_PADDING_BYTE = 0xFF
_GRAM_BYTES = 8


def iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte of `texts`, in slices to bound memory on large texts.

    Each slice is paired with the offsets that delimit each text's n-grams within it.
    """
    content, offsets = flatten_string_bytes(texts)
    padded = np.insert(content, np.repeat(offsets[:-1], _GRAM_BYTES), _PADDING_BYTE)
    windows = np.ndarray(len(padded) - _GRAM_BYTES + 1, ">i8", padded, strides=1)
    for start in range(0, len(content), SLICE_BYTES):
        endpoints = np.array([start, min(start + SLICE_BYTES, len(content)) - 1])
        first, last = (
            endpoints
            + 1
            + _GRAM_BYTES * (np.searchsorted(offsets, endpoints, side="right") - 1)
        )
        ngrams = _last_bytes(windows[first : last + 1], order + 1)
        yield ngrams[ngrams & 0xFF != _PADDING_BYTE], (offsets - start).clip(
            0, SLICE_BYTES
        )


@dataclass(frozen=True)
class _SortedLookup:
    """A numeric lookup table that uses binary search over sorted keys."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class ContextTree:
    """One language's PPM contexts and their code lengths in bits, with a level per context order.

    Every byte observed in a context is also observed in its parent. The bytes excluded after an
    escape thus depend only on the context, so the saving from exclusion is part of its escape cost.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[tuple[_SortedLookup, _SortedLookup]] = []
        # The empty context falls back to a uniform (order -1) model where every byte has count 1.
        parent_counts = _SortedLookup(np.zeros(1, np.int64), np.ones(1))
        parent_totals = _SortedLookup(np.zeros(1, np.int64), np.full(1, 256.0))
        for depth in range(order + 1):
            level_ngrams, ngram_idx = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            count = np.bincount(ngram_idx, counts)
            contexts, context_idx = np.unique(level_ngrams >> 8, return_inverse=True)
            escapes = np.bincount(context_idx)
            total = np.bincount(context_idx, count) + escapes

            excluded = np.bincount(
                context_idx, parent_counts.get(_last_bytes(level_ngrams, depth), 0)
            )
            remaining_mass = 1 - excluded / parent_totals.get(
                _last_bytes(contexts, max(depth - 1, 0)), 0
            )
            byte_bits = _SortedLookup(level_ngrams, np.log2(total[context_idx] / count))
            escape_bits = _SortedLookup(
                contexts, np.log2(total / escapes * remaining_mass)
            )
            self._levels.append((byte_bits, escape_bits))
            parent_counts = _SortedLookup(level_ngrams, count)
            parent_totals = _SortedLookup(contexts, total)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact code length in bits of each n-gram's last byte, given its context."""
        bits = np.full(len(ngrams), 8.0)
        for depth, (byte_bits, escape_bits) in enumerate(self._levels):
            suffixes = _last_bytes(ngrams, depth + 1)
            bits = byte_bits.get(suffixes, bits + escape_bits.get(suffixes >> 8, 0))
        return bits


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & ((1 << 8 * count) - 1)
