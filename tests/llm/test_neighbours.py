"""Test Hilbert key adjacency, and nearest neighbour search against brute force."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import SCHEMAS, read_table_rows, with_conflicting_columns
from tests.support import assert_rows, create_df
from tillroll.llm import queries
from tillroll.llm.neighbours import search as searching
from tillroll.llm.neighbours.curves import hilbert_keys
from tillroll.llm.neighbours.search import nearest_neighbours


def measure_recall(neighbours, vectors: np.ndarray, k: int) -> float:
    """Return recall@k against a brute-force inner product search.

    Also assert that every 20th vector has `k` neighbours, correctly scored and ranked.
    """
    rows_by_query = defaultdict(list)
    for row in sorted(neighbours.collect()):
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        scores[query_id] = -math.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == [scores[row.vec_id] for row in rows]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / k / len(rows_by_query)


def search(spark, vectors: np.ndarray, k: int, **options):
    df = create_df(spark, SCHEMAS["embeddings"], enumerate(vectors.tolist()))
    return nearest_neighbours(df, df.filter("vec_id % 20 = 0"), k, **options)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)), np.uint8)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(keys)].astype(int), axis=0)).sum(axis=1) == 1
    ).all()


def test_recall_on_sample_data(spark, data_root):
    rows = sorted(
        read_table_rows(data_root / "sf0.1", "embeddings"),
        key=lambda row: row["vec_id"],
    )
    neighbours = queries.nearest_embeddings(spark, str(data_root / "sf0.1"))
    assert (
        measure_recall(neighbours, np.array([row["embedding"] for row in rows]), 20)
        >= 0.95
    )


def test_clustered_vectors_with_varying_norms_need_only_a_narrow_window(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 32))[rng.integers(60, size=6000)]
    vectors = (centres + 0.1 * rng.normal(size=(6000, 32))) * rng.uniform(
        1, 1.2, (6000, 1)
    )
    result = search(spark, vectors, 10, recall_sample=100)
    assert result.window < 100 and result.recall >= 0.95
    assert measure_recall(result.neighbours, vectors, 10) >= 0.9


def test_handles_duplicate_vectors_regardless_of_tile_size(
    spark, as_if_large, monkeypatch
):
    vectors = np.random.default_rng(2).normal(size=(900, 8))
    vectors[::3] = 4 * vectors[0]
    baseline = search(spark, vectors, 5)
    assert measure_recall(baseline.neighbours, vectors, 5) == pytest.approx(
        baseline.recall
    )
    assert_rows(
        baseline.neighbours.filter("query_id = 0").select("vec_id"),
        zip([3, 6, 9, 12, 15]),
    )
    monkeypatch.setattr(searching, "_LISTS_PER_MERGE", 4)
    assert_rows(
        search(spark, vectors, 5, tile_rows=10).neighbours,
        baseline.neighbours.collect(),
    )


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1], [1, 1, 1]]
    rows = [
        (0, [1, 0]),
        (1, [2, 5]),
        (1, [2, 5]),
        (2, [-3, 0]),
        (3, [2, -1]),
        (None, [9, 9]),
    ]
    vectors = create_df(spark, SCHEMAS["embeddings"], [*rows, *enumerate(invalid, 10)])
    vectors = with_conflicting_columns(vectors, "score", "query_id")
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert_rows(result.neighbours, [(0, 1, 1, 2.0), (0, 2, 3, 2.0), (0, 3, 2, -3.0)])


def test_single_vector_has_no_neighbours(spark):
    assert_rows(search(spark, np.ones((1, 3)), 5).neighbours, [])
