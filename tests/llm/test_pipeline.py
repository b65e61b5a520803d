"""End-to-end tests for the corpus pipeline. The credential used here is fake."""

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_doc,
    documents,
    keeps_awkward_columns,
    make_docs,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tillroll.llm.__main__ import main
from tillroll.llm.queries import QUERIES
from tillroll.plans.scratch import materialize


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {n: generate_text(n, lang="en" if n % 2 else "de") for n in range(12)}
    clean_texts[9] = f"{generate_text(9, 79)} password=<redacted>"
    rows = [
        make_doc(
            n,
            text.replace("<redacted>", "MadeUp0ForThe1Test"),
            lang="en" if n % 2 else "de",
        )
        | {"source": "a" if n < 8 else "b"}
        for n, text in clean_texts.items()
    ]
    rejected = [
        make_doc(20, None),
        make_doc(21, "1 2 3"),
        make_doc(22, "日本語のテキスト", lang=None),
    ]
    duplicates = [
        make_doc(23, clean_texts[11], source="c"),
        make_doc(24, f"{clean_texts[11]} Shly.", source="c"),
    ]
    data_dir = write_corpus(tmp_path, documents=rows + rejected + duplicates)

    result = corpus_pipeline.run(spark, data_dir).collect()
    assert Counter(row.doc_id for row in result if row.source == "b") == {
        8: 2,
        9: 2,
        10: 2,
        11: 2,
    }
    assert Counter(row.source for row in result) == {"a": 4, "b": 8}
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    for row in result:
        assert (
            row.token_ids
            == tokenizer.encode(clean_texts[row.doc_id], add_special_tokens=False).ids
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, name, stage):
    rows = [
        *make_docs(EDGE_CASE_TEXTS) * 2,
        make_doc(50, generate_text(1)),
        make_doc(51, generate_text(2, 3000) * 100),
    ]
    rows += [make_doc(None, generate_text(3), lang=None, source=None, n_chars=None)]
    output_cols = (
        "score",
        "lang_pred",
        "secrets",
        "copies",
        "taken",
        "credits",
        "n_links",
    )
    docs = with_conflicting_columns(documents(spark, rows), *output_cols)
    result = materialize(stage(spark, docs, ""))
    assert result.dtypes == docs.dtypes
    assert None in [row.doc_id for row in result.collect()]
    for row in result.collect():
        assert keeps_awkward_columns(row) and {row[col] for col in output_cols} == {
            "mine"
        }


def test_final_stage_encodes_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, make_docs(EDGE_CASE_TEXTS) * 2), "token_ids"
    )
    rows = corpus_pipeline.encode_tokens(spark, docs, "").collect()
    assert [bool(row.token_ids) for row in rows] == [
        bool(t and t.strip()) for t in EDGE_CASE_TEXTS
    ] * 2


def test_pipeline_on_empty_corpus_writes_no_rows(spark, tmp_path):
    corpus_pipeline.main([write_corpus(tmp_path), str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).isEmpty()


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables_writes_no_rows(spark, tmp_path, name):
    main([name, write_corpus(tmp_path), str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).isEmpty()


@pytest.mark.parametrize("name", ["language_id", "secret_scan", "bpe_encoding"])
def test_stage_uses_one_python_worker_per_task_and_small_arrow_batches(
    spark, capsys, name
):
    dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, [make_doc(1, generate_text(1))]), ""
    ).explain()
    assert capsys.readouterr().out.count("EvalPython") == 1
    assert int(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")) <= 2**22
