"""Compute exact token counts without materializing the tokens.

Each text is split into fixed-size chunks, possibly mid-word. Each chunk is summarised independently
as a map from transducer entry state to exit state and number of tokens emitted. These maps compose
associatively, so a prefix scan over them gives the total count (Mytkowicz et al., "Data-parallel
finite-state machines", ASPLOS 2014). Spark distributes the texts across tasks, and each task
processes thousands of chunks in lockstep.
"""

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.tasks import (
    lengths_to_offsets,
    segment_indices,
    with_computed_columns,
)
from tillroll.llm.texts import sanitize_text
from tillroll.llm.tokens.transducer import SPECIAL_TOKEN_MARKER, CountingTransducer
from tillroll.llm.tokens.vocabulary import WORD_END, Vocabulary

_CHUNKS_AT_ONCE = 2**14
_FIRST_LOOKBACK = 24


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    chunk_bytes: int = 256,
) -> DataFrame:
    """Add `n_tokens`, the number of ids `encode_texts` would produce for each full text.

    Null and empty texts have zero tokens. Every row is counted, including duplicates. `chunk_bytes`
    affects performance only, never the result. No shuffle is required.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(vocabulary, chunk_bytes)
    )

    def count_batch(texts: pa.Array) -> list:
        return [counter.value.count(texts.to_pylist())]

    return with_computed_columns(
        docs, sanitize_text(text_col), "n_tokens long", count_batch
    )


class TokenCounter:
    """Counts tokens with a transducer that each worker compiles lazily from the vocabulary.

    The state at a chunk boundary is a suffix of the partial word before it, so the maps identify
    states by length. They cover lengths up to a lookback, plus one overflow state for longer ones.
    """

    def __init__(self, vocabulary: Vocabulary, chunk_bytes: int):
        if chunk_bytes < 1:
            raise ValueError("chunk_bytes must be positive")
        self._vocabulary = vocabulary
        self._chunk_bytes = chunk_bytes

    def count(self, texts: Iterable[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        split = self._vocabulary.splitter.pieces
        word_end, special_marker = (
            marker.decode(errors="surrogateescape")
            for marker in (WORD_END, SPECIAL_TOKEN_MARKER)
        )
        delimited = (
            word_end.join(map(word_end.join, split(text, special_as=special_marker)))
            + word_end
            for text in texts
        )
        return self._count(
            [t.encode(errors="surrogateescape") for t in delimited], _FIRST_LOOKBACK
        )

    def _count(self, streams: list[bytes], lookback: int) -> np.ndarray:
        symbols = np.frombuffer(b"".join(streams), np.uint8)
        offsets = lengths_to_offsets([len(stream) for stream in streams])
        chunk_counts = -(-np.diff(offsets) // self._chunk_bytes)
        text_idx, position = segment_indices(chunk_counts)
        starts = offsets[text_idx] + position * self._chunk_bytes
        ends = np.minimum(starts + self._chunk_bytes, offsets[text_idx + 1])
        word_starts = np.concatenate([[0], np.flatnonzero(symbols == WORD_END[0]) + 1])

        exits = np.full((len(starts), lookback + 2), lookback + 1, np.int32)
        emitted = np.zeros(exits.shape, np.int64)
        for batch_start in range(0, len(starts), _CHUNKS_AT_ONCE):
            batch = slice(batch_start, batch_start + _CHUNKS_AT_ONCE)
            chunk_idx, entry_state, exit_state, n_tokens = self._state_maps(
                symbols, word_starts, starts[batch], ends[batch], lookback
            )
            exits[batch_start + chunk_idx, entry_state] = np.minimum(
                exit_state, lookback + 1
            )
            emitted[batch_start + chunk_idx, entry_state] = n_tokens
        compose_prefix_maps(exits, emitted, position)

        last_chunk = lengths_to_offsets(chunk_counts)[1:] - 1
        counts = emitted[last_chunk, 0]
        if len(overflow_idx := np.flatnonzero(exits[last_chunk, 0] > lookback)):
            counts[overflow_idx] = self._count(
                [streams[i] for i in overflow_idx], 2 * lookback
            )
        return counts

    def _state_maps(
        self,
        symbols: np.ndarray,
        word_starts: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        lookback: int,
    ) -> tuple[np.ndarray, ...]:
        """Return (chunk index, entry state, exit state, token count) per chunk and entry state.

        A word end resets every state to the start state, so a chunk's entry states only need to be
        simulated separately up to its first word end.
        """
        next_word = np.searchsorted(word_starts, starts, side="right")
        converges = word_starts[next_word] <= ends
        sync_points = np.minimum(word_starts[next_word], ends)
        offset_in_word = starts - word_starts[next_word - 1]
        chunk_idx, entry_state = segment_indices(
            np.minimum(offset_in_word, lookback) + 1
        )
        head_exit, head_counts = self._transducer.run(
            symbols, starts[chunk_idx] - entry_state, sync_points[chunk_idx]
        )
        tail_exit, tail_counts = self._transducer.run(symbols, sync_points, ends)
        exit_state = np.where(converges[chunk_idx], tail_exit[chunk_idx], head_exit)
        return chunk_idx, entry_state, exit_state, head_counts + tail_counts[chunk_idx]

    @cached_property
    def _transducer(self) -> CountingTransducer:
        return CountingTransducer(self._vocabulary)


def compose_prefix_maps(
    exits: np.ndarray, emitted: np.ndarray, position: np.ndarray
) -> None:
    """Compose each text's chunk maps in place with an inclusive prefix scan (recursive doubling).

    Rows are chunks and columns are entry states. `position` is a chunk's 0-based index in its text.
    """
    stride = 1
    while len(right := np.flatnonzero(position >= stride)):
        left = right - stride
        gather_idx = right[:, None], exits[left]
        exits[right], emitted[right] = (
            exits[gather_idx],
            emitted[left] + emitted[gather_idx],
        )
        stride *= 2
