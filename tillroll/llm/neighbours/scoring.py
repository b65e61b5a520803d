"""Top-k inner product scoring between a block of queries and a block of vectors."""

import numpy as np
import pyarrow as pa

from tillroll.llm.tasks import lengths_to_offsets, segment_indices

# Hits store the negated score, so an ascending sort puts the best first and breaks ties by id.
HITS_SCHEMA = "query_id long, hits array<struct<loss double, id long>>"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more vectors of equal dimension to a float64 matrix, one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def top_k_hits(
    queries: pa.Table, block: pa.Table, k: int, eligible: np.ndarray | bool
) -> pa.Table:
    """Return the top `k` `eligible` rows of `block` for each query, excluding the query's own id.

    Candidates are selected by matrix multiplication. Its rounding error depends on a row's position
    in the block, so candidates are rescored component by component to ensure equal vectors tie.
    """
    query_ids = queries["id"].to_numpy()
    ids = block["id"].to_numpy()
    query_matrix = to_matrix(queries["vector"])
    block_matrix = to_matrix(block["vector"])
    eligible = eligible & (query_ids[:, None] != ids)
    approx_scores = np.where(eligible, query_matrix @ block_matrix.T, -np.inf)
    kth_index = max(len(ids) - k, 0)
    tolerance = (
        1e-11
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(block_matrix, axis=1).max()
    )
    thresholds = (
        np.partition(approx_scores, kth_index, axis=1)[:, kth_index] - tolerance
    )
    query_indices, row_indices = np.nonzero(
        eligible & (approx_scores >= thresholds[:, None])
    )

    scores = np.zeros(len(query_indices))
    for query_component, component in zip(query_matrix.T, block_matrix.T, strict=True):
        scores += query_component[query_indices] * component[row_indices]

    candidate_counts = np.bincount(query_indices, minlength=len(query_ids))
    top_k = np.lexsort((ids[row_indices], -scores, query_indices))[
        segment_indices(candidate_counts)[1] < k
    ]
    hits = pa.StructArray.from_arrays(
        [0 - scores[top_k], ids[row_indices[top_k]]], ["loss", "id"]
    )
    hit_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(np.minimum(candidate_counts, k)), hits
    )
    return pa.table({"query_id": query_ids, "hits": hit_lists})
