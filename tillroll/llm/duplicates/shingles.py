"""Hashed word shingles, MinHash sketches and pairwise set intersection sizes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.tasks import lengths_to_offsets

NUM_MINHASHES = 128
SKETCH_SCHEMA = (
    "digest binary, size long, minhashes array<int>, low_bits long, high_bits long"
)

_MULTIPLIERS = np.array(
    [xxhash.xxh3_64_intdigest(b"", n) | 1 for n in range(NUM_MINHASHES)], np.uint64
)
_HASH_MIX_CONSTANT = np.uint64(0x9E3779B97F4A7C15)
_HASH_BATCH_SIZE = 2**9
_COLUMNS_AT_ONCE = 2**11


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = tokens.flatten().dictionary_encode()
    vocab = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    lengths = tokens.value_lengths().to_numpy()

    # Zero-pad each text so that shingles do not cross text boundaries.
    pad_positions = np.repeat(lengths_to_offsets(lengths)[1:], width - 1)
    padded = np.insert(vocab_hashes[words.indices.to_numpy()], pad_positions, 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MIX_CONSTANT
        hashes ^= hashes >> 32

    starts = lengths_to_offsets(lengths + width - 1)[:-1]
    has_words = padded[starts] != xxhash.xxh3_64_intdigest(b"")
    ends = starts + np.maximum(lengths - width + 1, 1) * has_words
    return [
        _sorted_unique(hashes[start:end])
        for start, end in zip(starts, ends, strict=True)
    ]


def sketches(width: int, texts: pa.Array) -> list:
    """Compute the `SKETCH_SCHEMA` columns for each text's shingle set: its digest (null if empty),
    its size, its 128 minhashes, and a packed sketch with one bit per minhash.
    """
    sets = shingle_sets(texts, width)
    signatures = np.full((len(sets), NUM_MINHASHES), np.iinfo(np.uint64).max, np.uint64)
    for signature, shingles in zip(signatures, sets, strict=True):
        for start in range(0, len(shingles), _HASH_BATCH_SIZE):
            hashed = _MULTIPLIERS[:, None] * shingles[start : start + _HASH_BATCH_SIZE]
            np.minimum(signature, hashed.min(axis=1), out=signature)

    # The high bits of a minimum hash are mostly zero, so use lower bits to distinguish shingles.
    minhashes = (signatures >> 8).astype(np.int32)
    bits = np.packbits(minhashes & 1, axis=1).view(np.int64)
    return [
        [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ],
        [len(shingles) for shingles in sets],
        pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * NUM_MINHASHES, minhashes.ravel()
        ),
        bits[:, 0],
        bits[:, 1],
    ]


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes between the sets indexed by `left` and `right`.

    Computed as a product of incidence matrices restricted to values that occur in at least two
    sets, so the result is only valid for pairs of different indices.
    """
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_idx = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order]
    is_repeat = np.zeros(len(values) + 1, bool)
    is_repeat[1:-1] = np.diff(values[order]) == 0
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_idx = set_idx[is_shared]
    col_idx = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    intersections = np.zeros((len(left), len(right)))
    batch_starts = np.arange(
        0, col_idx.max(initial=-1) + 1 + _COLUMNS_AT_ONCE, _COLUMNS_AT_ONCE
    )
    for start, end in pairwise(np.searchsorted(col_idx, batch_starts)):
        batch_cols = col_idx[start:end] - col_idx[start]
        incidence = np.zeros((len(sets), batch_cols[-1] + 1), np.float32)
        incidence[set_idx[start:end], batch_cols] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
