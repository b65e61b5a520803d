"""Test code lengths against a reference PPM coder, and predictions on held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_doc,
    documents,
    keeps_awkward_columns,
    make_docs,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)
from tillroll.llm import queries
from tillroll.llm.languages import context_tree
from tillroll.llm.languages.context_tree import ContextTree, iter_byte_ngrams
from tillroll.llm.languages.identify import LanguageModel, fit_language_model

TRAINING_DOCS = [
    make_doc(n, generate_text(n, lang=lang), lang=lang)
    for n in range(20)
    for lang in SYLLABLES
]


def iter_byte_contexts(text: str, order: int):
    """Yield each byte with its preceding contexts, longest first."""
    padded = b"\xff" * order + text.encode()
    for pos in range(order, len(padded)):
        yield padded[pos], [
            padded[pos - length : pos] for length in range(order, -1, -1)
        ]


def reference_code_length(train_texts: list[str], text: str, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for example in train_texts:
        for byte, contexts in iter_byte_contexts(example, order):
            for context in contexts:
                counts_by_context[context][byte] += 1

    def probability(byte: int, contexts: list[bytes]) -> float:
        escape_prob, excluded = 1.0, set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob *= len(counts) / total
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return -sum(
        math.log2(probability(*pair)) for pair in iter_byte_contexts(text, order)
    )


def build_context_tree(train_texts: list[str], order: int) -> ContextTree:
    ngrams = np.concatenate(
        [batch for batch, _ in iter_byte_ngrams(pa.array(train_texts), order)]
    )
    return ContextTree(*np.unique(ngrams, return_counts=True), order)


@pytest.mark.parametrize("slice_bytes", [5, 2**20])
@pytest.mark.parametrize("order", [0, 1, 3, 6])
def test_code_lengths_match_reference(monkeypatch, order, slice_bytes):
    monkeypatch.setattr(context_tree, "SLICE_BYTES", slice_bytes)
    train_texts = [generate_text(1), "", generate_text(2, lang="de"), "\x00\x00a"]
    texts = [
        generate_text(1),
        generate_text(3),
        generate_text(4, lang="es"),
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    [bits] = LanguageModel(
        order, {"en": build_context_tree(train_texts, order)}
    ).code_lengths(pa.array(texts))
    assert bits == pytest.approx(
        [reference_code_length(train_texts, text, order) for text in texts]
    )


@pytest.mark.parametrize("context", [b"the", b"xhe", b"xyz"])
def test_next_byte_probabilities_sum_to_one(context):
    ngrams = int.from_bytes(context) << 8 | np.arange(256)
    assert np.exp2(
        -build_context_tree([generate_text(1)], 3).bits(ngrams)
    ).sum() == pytest.approx(1)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, tmp_path, data_root
):
    docs = read_table_rows(data_root / "sf0.01", "documents")
    rows = collect_by_id(queries.predicted_languages(spark, str(data_root / "sf0.01")))
    held_out = [row for row in docs if rows[row["doc_id"]].held_out]
    assert (
        np.mean([rows[row["doc_id"]].lang_pred == row["lang"] for row in held_out])
        >= 0.99
    )
    for row in held_out:
        row["lang"] = "xx"
    assert (
        collect_by_id(
            queries.predicted_languages(spark, write_corpus(tmp_path, documents=docs))
        )
        == rows
    )


def test_handles_edge_cases_and_scores_long_texts_without_truncation(spark):
    edge_case_docs = [
        make_doc(None, None),
        make_doc(1, "", lang="empty"),
        make_doc(2, "no label", lang=None),
    ]
    train_df = with_conflicting_columns(
        documents(spark, TRAINING_DOCS * 2 + edge_case_docs)
    )
    model = fit_language_model(train_df, examples_per_language=20, max_grams=600)
    assert list(model.trees) == ["de", "en", "es"]

    texts = [
        None,
        "",
        "12 + 3 = 15 😂",
        "日本語のテキスト",
        generate_text(1, 3000) + generate_text(2, 3000, "de") * 150,
    ]
    docs = with_conflicting_columns(documents(spark, make_docs(texts)), "score")
    *without_letters, unknown_script, mostly_german = rows = model.identify(
        docs
    ).collect()
    assert {(row.lang_pred, row.score) for row in without_letters} == {("und", 0.0)}
    assert unknown_script.lang_pred in SYLLABLES and unknown_script.score < 0.01
    assert (mostly_german.lang_pred, mostly_german.score) == ("de", 1.0)
    assert all(map(keeps_awkward_columns, rows))


def test_breaks_ties_by_language_code(spark):
    docs = documents(
        spark,
        [
            make_doc(1, generate_text(1), lang="nn"),
            make_doc(2, generate_text(1), lang="nb"),
        ],
    )
    rows = fit_language_model(docs).identify(docs).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("nb", 0.5)}


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, [make_doc(1, generate_text(1), lang=None)])
    assert fit_language_model(docs).identify(docs).first().lang_pred == "und"
