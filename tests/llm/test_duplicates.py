"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_doc,
    documents,
    keeps_awkward_columns,
    make_docs,
    generate_text,
    run_reference_sql,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows
from tillroll.llm import queries
from tillroll.llm.duplicates import shingles, tiles
from tillroll.llm.duplicates.chosen_paths import PathSearchConfig
from tillroll.llm.duplicates.jaccard_join import jaccard_join, deduplicate_by_class


def brute_force_clusters(data_dir) -> list[tuple]:
    pairs = run_reference_sql(data_dir, "similar_pairs")
    link_counts = Counter(src for src, _ in pairs)
    class_ids = {
        row["doc_id"]: row["doc_id"] for row in read_table_rows(data_dir, "documents")
    }
    while pending := [
        (src, dst) for src, dst in pairs if class_ids[dst] < class_ids[src]
    ]:
        for src, dst in pending:
            class_ids[src] = min(class_ids[src], class_ids[dst])
    return [
        (doc_id, class_id, link_counts[doc_id])
        for doc_id, class_id in class_ids.items()
    ]


def make_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_clusters_and_link_counts_match_brute_force_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_rows(
        queries.near_duplicate_classes(spark, str(data_dir)),
        brute_force_clusters(data_dir),
    )


def test_finds_all_links_in_large_clusters_chains_and_shared_passages(
    spark, as_if_large, tmp_path
):
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(1, 120), rng.randint(0, 3), rng)
        for _ in range(150)
    ]
    texts += [make_words("chain", start, start + 64) for start in range(0, 120, 4)]
    texts += [f"{generate_text(2, 60)} {generate_text(100 + n, 30)}" for n in range(60)]
    texts += [
        generate_text(3, 20_000),
        apply_random_edits(generate_text(3, 20_000), 300, rng),
        generate_text(3, 12_000),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "three short words",
        "three\tshort\nwords ",
        "three short",
    ]
    rng.shuffle(texts)
    docs = queries.table(
        spark, write_corpus(tmp_path, documents=make_docs(texts)), "documents"
    )
    joined = jaccard_join(
        docs, PathSearchConfig(small_bucket=8, max_depth=3), sets_per_block=40
    )
    assert_rows(joined, brute_force_clusters(tmp_path))


def test_templates_and_quoted_passages_avoid_pairwise_comparison(
    spark, tmp_path, monkeypatch
):
    def spy_on_tiles(*args):
        compared_sets.extend((tiled := make_tiles(*args)).select("set_id").collect())
        return tiled

    compared_sets, make_tiles = [], tiles._tiles
    monkeypatch.setattr(tiles, "_tiles", spy_on_tiles)
    texts = [f"{make_words('form', 0, 60)} name{n // 2}" for n in range(300)]
    texts += [
        f"{make_words('quote', 0, 44)} {make_words(f'own{n}_', 0, 11)}"
        for n in range(200)
    ]
    docs = queries.table(
        spark, write_corpus(tmp_path, documents=make_docs(texts)), "documents"
    )
    assert_rows(jaccard_join(docs, sets_per_block=50), brute_force_clusters(tmp_path))
    assert len(compared_sets) < 50


def test_matches_pairs_at_threshold_but_not_below(spark):
    # 44 words yield 40 shingles and 54 words yield 50, so the Jaccard similarity is exactly 40/50.
    lengths = [44, 54] * 300 + [44, 55] * 50
    texts = [
        make_words(f"pair{n // 2}_", 0, length) for n, length in enumerate(lengths)
    ]
    expected = [(n, n - n % 2, 1) if n < 600 else (n, n, 0) for n in range(len(texts))]
    assert_rows(jaccard_join(documents(spark, make_docs(texts))), expected)


def test_clusters_identical_rows_and_keeps_one_row_per_class(spark):
    rows = [
        make_doc(5, generate_text(1)),
        make_doc(5, generate_text(1)),
        make_doc(9, generate_text(1) + " more"),
        make_doc(7, generate_text(2)),
    ]
    rows += [make_doc(None, generate_text(2)), make_doc(1, None), make_doc(2, None)]
    docs = with_conflicting_columns(documents(spark, rows), "n_links")
    classes = jaccard_join(docs)
    assert_rows(
        classes,
        [
            (5, 5, 2),
            (5, 5, 2),
            (9, 5, 2),
            (7, 7, 0),
            (None, None, 0),
            (1, 1, 0),
            (2, 2, 0),
        ],
    )
    deduped = deduplicate_by_class(docs, classes)
    assert deduped.columns == docs.columns and all(
        map(keeps_awkward_columns, deduped.collect())
    )
    assert_rows(deduped.select("doc_id"), zip([5, 7, None, 1, 2]))


def test_intersection_sizes_match_python_sets(monkeypatch):
    monkeypatch.setattr(shingles, "_COLUMNS_AT_ONCE", 7)
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcdef", k=rng.randrange(40))) for _ in range(30)]
    sets = shingles.shingle_sets(pa.array(texts), 2)
    left, right = np.arange(10), np.arange(10, 30)
    expected = [[len(set(sets[i]) & set(sets[j])) for j in right] for i in left]
    assert shingles.intersection_sizes(sets, left, right).tolist() == expected


def test_run_count_increases_with_recall_and_depth():
    assert (
        PathSearchConfig(recall=0.9).runs
        < PathSearchConfig().runs
        < PathSearchConfig(max_depth=8).runs
    )
    assert PathSearchConfig(threshold=1).runs == 1
    with pytest.raises(ValueError):
        PathSearchConfig(recall=1)
