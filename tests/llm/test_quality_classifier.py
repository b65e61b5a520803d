"""Test the compression-based quality classifier on held-out labels."""

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    collect_by_id,
    documents,
    keeps_awkward_columns,
    make_docs,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df
from tillroll.llm import queries
from tillroll.llm.quality_classifier import fit_quality_model


def generate_junk_text(seed: int, n_words: int = 80) -> str:
    """Generate synthetic low-quality text."""
    return "$$$ ".join(generate_text(seed, n_words).upper().split())


def test_held_out_scores_are_accurate_and_calibrated(spark, data_root):
    rows = collect_by_id(queries.quality_scores(spark, str(data_root / "sf0.1")))
    labelled_rows = [
        (rows[r["doc_id"]], r["quality"])
        for r in read_table_rows(data_root / "sf0.1", "labels")
    ]
    score, quality = np.array(
        [(row.score, label) for row, label in labelled_rows if row.held_out]
    ).T
    assert (score[quality == 1] >= 0.5).mean() >= 0.98
    assert (score[quality == 0] < 0.5).mean() >= 0.9
    assert ((score - quality) ** 2).mean() <= 0.02
    assert score.mean() == pytest.approx(quality.mean(), abs=0.02)


def test_scores_are_independent_of_held_out_labels_and_metadata(
    spark, tmp_path, data_root
):
    data_dir = data_root / "sf0.001"
    rows = collect_by_id(queries.quality_scores(spark, str(data_dir)))
    docs = [
        row | {"lang": None, "source": "other"}
        for row in read_table_rows(data_dir, "documents")
    ]
    flipped_labels = [
        (label["doc_id"], label["quality"] ^ rows[label["doc_id"]].held_out)
        for label in read_table_rows(data_dir, "labels")
    ]
    modified_dir = write_corpus(tmp_path, documents=docs[::-1], labels=flipped_labels)
    assert collect_by_id(queries.quality_scores(spark, modified_dir)) == rows


def test_fits_on_capped_sample_with_invalid_labels_and_scores_full_texts(spark):
    texts = [generate_text(n) if n % 2 else generate_junk_text(n) for n in range(80)]
    labels = [(n, n % 2) for n in range(80)] * 2 + [
        (1, None),
        (2, 7),
        (None, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        with_conflicting_columns(documents(spark, make_docs(texts) * 2)),
        with_conflicting_columns(create_df(spark, SCHEMAS["labels"], labels)),
        examples_per_label=20,
    )
    unseen = [
        generate_text(100),
        generate_text(101, 2000) + generate_junk_text(102, 90_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, make_docs(unseen)), "score", "margin"
    )
    good, junk_with_good_prefix, null, empty, *_ = rows = model.score(docs).collect()
    assert good.score > 0.8 and junk_with_good_prefix.score < 0.2
    assert null.score == empty.score == pytest.approx(0.5, abs=0.1)
    assert all(0 <= row.score <= 1 and keeps_awkward_columns(row) for row in rows)


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(2, 1), (3, 1)], 0.75), ([(0, 0), (1, 1)], 0.5)]
)
def test_falls_back_to_base_rate_when_a_class_has_no_training_text(spark, marks, score):
    docs = documents(spark, make_docs(EDGE_CASE_TEXTS))
    model = fit_quality_model(docs, create_df(spark, SCHEMAS["labels"], marks))
    assert all(row.score == pytest.approx(score) for row in model.score(docs).collect())
