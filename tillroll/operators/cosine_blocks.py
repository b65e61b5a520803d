"""Matrix operations on packed tiles, used by the tasks of `tillroll.operators.neighbours`.

Vectors are pandas rows of `item`, `features` and `weights`. A tile packs many vectors into one row
as a sparse matrix in coordinate (COO) format, storing each feature name once.
"""

import numpy as np
import pandas as pd

TILE_SCHEMA = (
    "items array<string>, features array<string>, "
    "rows array<int>, columns array<int>, weights array<double>"
)

# Similarities that agree to nine decimals count as tied.
_SCORE_SCALE = 10**9
# Exceeds the floating-point error of an angle computed from a cosine near 1.
_ANGLE_TOLERANCE = 1e-6


def pack_tile(vectors: pd.DataFrame) -> dict:
    """Pack `vectors` into the `TILE_SCHEMA` columns, preserving their order."""
    columns, features = pd.factorize(
        np.concatenate(list(vectors["features"]), dtype=object)
    )
    return {
        "items": vectors["item"].to_numpy(object),
        "features": features,
        "rows": np.arange(len(vectors), dtype=np.int32).repeat(
            vectors["weights"].map(len)
        ),
        "columns": columns.astype(np.int32),
        "weights": np.concatenate(list(vectors["weights"])),
    }


def compute_cosine_similarities(tile: dict, other: dict) -> np.ndarray:
    """Return the pairwise cosine similarities between the vectors of `tile` and `other`."""
    shared_features = pd.Index(tile["features"]).intersection(
        pd.Index(other["features"])
    )
    (left, left_sq_norms), (right, right_sq_norms) = _to_dense(
        tile, shared_features
    ), _to_dense(other, shared_features)
    return left @ right.T / np.sqrt(np.outer(left_sq_norms, right_sq_norms))


def cosines_to_angles(cosine: np.ndarray) -> np.ndarray:
    """Convert cosines to angles, which unlike cosines obey the triangle inequality."""
    return np.arccos(np.clip(cosine, -1.0, 1.0))


def pack_tile_with_bounds(vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Pack vectors with `cell`, `tile` and pivot `angle` columns into one tile with pruning bounds.

    A vector's `k`-th best score within the tile is a lower bound for its true neighbours. So none
    of those lies further from the pivot than the tile's `reach`, nor any member than its `radius`.
    """
    vectors = vectors.sort_values("item")
    tile = pack_tile(vectors)
    min_scores = np.full(len(vectors), -_SCORE_SCALE)
    if len(vectors) > k:
        # A vector is its own best match, so neighbour k is at least as good as match k + 1.
        min_scores = np.partition(
            _quantize_similarity(compute_cosine_similarities(tile, tile)), -k - 1
        )[:, -k - 1]
    pivot_angles = vectors["angle"].to_numpy()
    search_radii = (
        pivot_angles
        + cosines_to_angles((min_scores - 2) / _SCORE_SCALE)
        + _ANGLE_TOLERANCE
    )
    tile_keys = {name: vectors[name].iloc[0] for name in ("cell", "tile")}
    bounds = {
        "floors": min_scores,
        "radius": pivot_angles.max(),
        "reach": search_radii.max(),
    }
    return pd.DataFrame([tile | tile_keys | bounds])


def find_candidate_neighbours(tiles: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return candidate neighbours within one tile, or between two tiles in both directions."""
    first, *others = tiles.to_dict("records")
    if not others:
        similarity = compute_cosine_similarities(first, first)
        np.fill_diagonal(similarity, -2.0)
        return _select_top_candidates(first, first, similarity, k)
    similarity = compute_cosine_similarities(first, *others)
    return pd.concat(
        [
            _select_top_candidates(first, *others, similarity, k),
            _select_top_candidates(*others, first, similarity.T, k),
        ]
    )


def _select_top_candidates(
    tile: dict, other: dict, similarity: np.ndarray, k: int
) -> pd.DataFrame:
    """For each `tile` vector, return its top `k` matches in `other` that meet its minimum score."""
    scores = _quantize_similarity(similarity)
    num_cols = scores.shape[1]
    num_candidates = min(k, num_cols)
    row_idx = np.arange(len(scores)).repeat(num_candidates)
    col_idx = np.argpartition(scores * num_cols - np.arange(num_cols), -num_candidates)[
        :, -num_candidates:
    ].ravel()
    candidates = {
        "item": tile["items"][row_idx],
        "neighbour": other["items"][col_idx],
        "similarity": similarity[row_idx, col_idx],
        "score": scores[row_idx, col_idx],
    }
    return pd.DataFrame(candidates)[candidates["score"] >= tile["floors"][row_idx]]


def _to_dense(tile: dict, features: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense weight matrix for `features` and the squared norms over all features."""
    rows, weights = tile["rows"], tile["weights"]
    columns = features.get_indexer(tile["features"])[tile["columns"]]
    is_shared = columns >= 0
    dense = np.zeros((len(tile["items"]), len(features)))
    dense[rows[is_shared], columns[is_shared]] = weights[is_shared]
    return dense, np.bincount(rows, weights * weights, len(dense))


def _quantize_similarity(similarity: np.ndarray) -> np.ndarray:
    return np.floor(similarity * _SCORE_SCALE + 0.5).astype(np.int64)
