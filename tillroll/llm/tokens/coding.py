"""Encode texts to token ids and decode them back. Both run per partition, without a shuffle."""

import struct
from collections.abc import Iterable
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.llm.tasks import (
    lengths_to_offsets,
    flatten_string_bytes,
    with_computed_columns,
)
from tillroll.llm.texts import sanitize_text
from tillroll.llm.tokens.backtracking import BacktrackingEncoder, BoundedCache
from tillroll.llm.tokens.vocabulary import Vocabulary

_PACKED_ID_DTYPE = np.dtype("<u4")


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    *,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text without truncation, adding `token_ids` and `n_tokens`.

    `token_ids` is an array or, with `packed`, a binary of little-endian uint32 values as used in
    training shards. `round_trip` also adds `decoded`, the text decoded from the ids.
    No special tokens are inserted, but any that appear in a text are mapped to their ids. Null and
    empty texts have no tokens. Every row is encoded, including duplicates.
    """
    codec = docs.sparkSession.sparkContext.broadcast(TokenCodec(vocabulary))

    def encode_batch(texts: pa.Array) -> list:
        ids, offsets = codec.value.encode(texts.to_pylist())
        if packed:
            token_ids = [ids[start:end].tobytes() for start, end in pairwise(offsets)]
        else:
            token_ids = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
        columns = [token_ids, np.diff(offsets)]
        return [*columns, codec.value.decode(ids, offsets)] if round_trip else columns

    output_ddl = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    if round_trip:
        output_ddl += ", decoded string"
    return with_computed_columns(
        docs, sanitize_text(text_col), output_ddl, encode_batch
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode the token ids in `ids_col` (an array or packed binary) into a `decoded` column.

    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 becomes
    U+FFFD. If the vocabulary has no decoder, the result is the token names joined by spaces.
    """
    codec = df.sparkSession.sparkContext.broadcast(TokenCodec(vocabulary))

    def decode_batch(id_lists: pa.Array) -> list:
        if pa.types.is_list(id_lists.type):
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
        else:
            data, byte_offsets = flatten_string_bytes(id_lists.fill_null(b""))
            if (byte_offsets % _PACKED_ID_DTYPE.itemsize).any():
                raise ValueError(f"{ids_col} does not hold whole 32-bit ids")
            ids = data.view(_PACKED_ID_DTYPE)
            offsets = byte_offsets // _PACKED_ID_DTYPE.itemsize
        return [codec.value.decode(ids, offsets)]

    return with_computed_columns(df, col(ids_col), "decoded string", decode_batch)


class TokenCodec:
    """Encodes and decodes with a vocabulary, building lookup tables lazily on each worker."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets delimiting each text."""
        split = self._vocabulary.splitter.pieces
        encode_piece = self._piece_ids.__getitem__
        encoded = [
            b"".join(b"".join(map(encode_piece, batch)) for batch in split(text))
            for text in texts
        ]
        lengths = [len(ids) // _PACKED_ID_DTYPE.itemsize for ids in encoded]
        return np.frombuffer(b"".join(encoded), _PACKED_ID_DTYPE), lengths_to_offsets(
            lengths
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode the ids between each pair of consecutive `offsets` into a string."""
        unknown_idx = np.flatnonzero((ids < 0) | (ids >= len(self._offset_table)))
        data, byte_offsets = flatten_string_bytes(
            self._offset_table.take(np.delete(ids, unknown_idx))
        )
        separator_len = len(self._vocabulary.separator)
        return [
            str(data[start + separator_len : end], "utf-8", "replace")
            for start, end in pairwise(
                byte_offsets[offsets - np.searchsorted(unknown_idx, offsets)]
            )
        ]

    @cached_property
    def _offset_table(self) -> pa.Array:
        """An Arrow array of each token's bytes, prefixed with the separator and indexed by id."""
        separator = self._vocabulary.separator
        return pa.array(
            [separator + s for s in self._vocabulary.spellings], pa.large_binary()
        )

    @cached_property
    def _piece_ids(self) -> BoundedCache:
        encoder = BacktrackingEncoder(self._vocabulary)
        special_tokens = self._vocabulary.specials
        word_end = self._vocabulary.word_end

        def encode_piece(piece: str) -> bytes:
            if piece in special_tokens:
                return struct.pack("<I", special_tokens[piece])
            ids = encoder.encode(piece.encode() + word_end)
            return struct.pack(f"<{len(ids)}I", *ids)

        return BoundedCache(encode_piece)
