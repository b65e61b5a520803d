"""From raw documents to token ids for training, in five stages.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves its input schema, including extra columns. Empty input produces empty
output at every stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when

from tillroll.llm.duplicates.jaccard_join import jaccard_join, deduplicate_by_class
from tillroll.llm.languages.identify import fit_language_model
from tillroll.llm.mixing.mix import mix_sources
from tillroll.llm.queries import rotating_weights, table, load_word_vocabulary
from tillroll.llm.secret_scan import redact, filter_findings, scan_secrets
from tillroll.llm.texts import sanitize_text, word_count
from tillroll.llm.tokens.coding import encode_texts
from tillroll.plans.scratch import materialize, scratch_scope
from tillroll.session import get_or_create_session

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language identification score is below `MIN_LANGUAGE_SCORE`.

    The model is trained on the `lang` labels but predicts from text alone, so unlabelled documents
    can pass the filter. Documents whose text is null or contains no letters are dropped.
    """
    predictions = fit_language_model(docs).identify(_pack_rows(docs, "text"))
    return predictions.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest `doc_id` per cluster.

    Rows with a null id or no words are never treated as duplicates and are always kept.
    """
    return deduplicate_by_class(docs, jaccard_join(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every reported credential and recompute `n_chars` for the modified rows.

    No rows are dropped. Rows with no findings or with null text are returned unchanged.
    """
    scanned = scan_secrets(
        _pack_rows(docs, "text"), owner_col="row.source", repository_col="row.doc_id"
    )
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    redacted_row = (
        col("row").withField("text", col("text")).withField("n_chars", length)
    )
    row = when(F.size(filter_findings()) > 0, redacted_row).otherwise(col("row"))
    return redact(scanned, filter_findings()).select(inline(array(row)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three copies each, to match source weights 1, 2, 3, 1, ...

    The total word count is approximately preserved. Repeated documents keep their `doc_id`, null
    is treated as a separate source, and documents with no words are dropped.
    """
    size = word_count(sanitize_text("row.text"))
    mix = mix_sources(
        _pack_rows(docs, "doc_id", "source"), size, rotating_weights(docs)
    )
    return mix.rows().select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `lang`, `source`, `token_ids` and `n_tokens`.

    Null text produces no tokens.
    """
    projected = docs.select("doc_id", "lang", "source", "text")
    return encode_texts(projected, load_word_vocabulary(spark)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing intermediate results to shared scratch storage."""
    docs = table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    for stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args(argv)
    spark = get_or_create_session("corpus pipeline")
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


def _pack_rows(docs: DataFrame, *cols: str) -> DataFrame:
    """Pack each document into a `row` struct and select `cols` alongside it.

    Nesting prevents name collisions with the columns that an operator adds.
    """
    return docs.select(struct("*").alias("row"), *cols)


if __name__ == "__main__":
    main()
