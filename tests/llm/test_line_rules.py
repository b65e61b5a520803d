"""Test line cleaning on hand-picked examples, and text statistics against reference SQL."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    keeps_awkward_columns,
    make_docs,
    generate_text,
    run_reference_sql,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, evaluate_column_function
from tillroll.llm import line_rules, queries
from tillroll.llm.line_rules import LineRules, clean_lines, with_text_statistics


def test_reports_first_failed_rule_for_each_line(spark):
    reasons = {
        "A whole sentence.": None,
        'She said: "Stop!"': None,
        "One sentence ends. The next is cut o": None,
        "Tea & cake cost $5, which is 10% off.": None,
        "これは文です。": None,
        "Go!": None,
        " \t": None,
        f"The privacy policy is discussed here. {'At length. ' * 20}": None,
        "© 2024 Example. All Rights Reserved.": "boilerplate",
        "Terms of use | Privacy | Contact": "boilerplate",
        "News | Sport | Weather.": "navigation",
        "Shop > Garden > Tools": "navigation",
        "[Read more]": "navigation",
        "a heading without an end": "punctuation",
        "see example.org": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "words### with$$$ symbols.": "punctuation",
    }
    assert evaluate_column_function(spark, LineRules().reason, list(reasons)) == reasons


def test_removes_failed_lines_and_rejects_documents_losing_over_half(spark):
    page = "Home\nIt stays.\n\nSo does it.\nA | B | C"
    texts = [page, "Kept.\nlost", "Kept.\nloses", None, " \n"]
    cleaned = clean_lines(documents(spark, make_docs(texts)))
    assert_rows(
        cleaned.select(
            "doc_id", "clean_text", "n_navigation_lines", "lost_share", "kept"
        ),
        [
            (0, "It stays.\n\nSo does it.", 2, 15 / 37, True),
            (1, "Kept.", 0, 0.5, True),
            (2, "Kept.", 0, 6 / 11, False),
            (3, "", 0, 0.0, False),
            (4, " \n", 0, 0.0, False),
        ],
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_statistics_match_sql_on_edge_case_repetitive_and_long_texts(
    spark, tmp_path, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(line_rules, "_START_BITS", 62)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\t", "\n"], k=n)) for n in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000) + " " + generate_text(1, 9000),
        "w " * 40_000,
    ]
    data_dir = write_corpus(tmp_path, documents=make_docs(texts))
    result = queries.line_quality(spark, data_dir)
    assert_rows(
        result.select(result.columns[:6]),
        run_reference_sql(data_dir, "text_statistics"),
    )


def test_base_rules_fail_below_ten_words_or_above_twenty_percent_repetition(
    spark, tmp_path
):
    def make_text(n_unique: int, repeated_phrase: str = "") -> str:
        return " ".join(
            [repeated_phrase, *map(str, range(n_unique - 1)), repeated_phrase, "end."]
        )

    texts = [
        make_text(9),
        make_text(10),
        make_text(40, "a b c d e"),
        make_text(39, "a b c d e"),
    ]
    result = queries.line_quality(
        spark, write_corpus(tmp_path, documents=make_docs(texts))
    )
    assert_rows(
        result.select("doc_id", "base_failed", "kept"),
        [(0, True, False), (1, False, True), (2, False, True), (3, True, False)],
    )


def test_filter_matches_quality_labels_on_sample_data(spark, data_root):
    result = queries.line_quality(spark, str(data_root / "sf0.01"))
    rows = collect_by_id(result)
    labels = read_table_rows(data_root / "sf0.01", "labels")
    expected = run_reference_sql(data_root / "sf0.01", "text_statistics")
    assert sorted(row[:6] for row in rows.values()) == sorted(expected)
    labelled_rows = [(rows[label["doc_id"]], label["quality"]) for label in labels]
    matches = [
        row.kept == quality for row, quality in labelled_rows if not row.base_failed
    ]
    assert sum(matches) >= 0.99 * len(matches)


def test_plan_has_no_python_udf_or_shuffle(spark, data_root, capsys):
    queries.line_quality(spark, str(data_root / "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))


def test_preserves_extra_columns_and_duplicate_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, make_docs(["Fine."]) * 2), "kept", "n_words"
    )
    rows = with_text_statistics(clean_lines(docs)).collect()
    assert [(row.kept, row.n_words) for row in rows] == [(True, 1)] * 2
    assert all(map(keeps_awkward_columns, rows))
