"""Queries that run each operator on a full input table and return one summary row per input row."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc_nulls_last,
    broadcast,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from tillroll.llm.duplicates.jaccard_join import jaccard_join
from tillroll.llm.languages.identify import fit_language_model
from tillroll.llm.line_rules import RULES, clean_lines, with_text_statistics
from tillroll.llm.mixing.flow import Source
from tillroll.llm.mixing.mix import MAX_PATTERNS, mix_sources
from tillroll.llm.neighbours.search import nearest_neighbours
from tillroll.llm.quality_classifier import fit_quality_model
from tillroll.llm.secret_scan import SECRET_RULES, filter_findings, scan_secrets
from tillroll.llm.tasks import create_small_df
from tillroll.llm.texts import sanitize_text, word_count
from tillroll.llm.tokens.coding import encode_texts
from tillroll.llm.tokens.counting import count_tokens
from tillroll.llm.tokens.vocabulary import Vocabulary, load_vocabulary
from tillroll.llm.warc.archives import read_archives, write_archives
from tillroll.plans.scratch import materialize, new_scratch_folder

CONTEXT_TOKENS = 2048


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def load_word_vocabulary(spark: SparkSession, folder: str | None = None) -> Vocabulary:
    """Load the lowercase word BPE vocabulary from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return load_vocabulary(
        spark, f"{folder or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )


def rotating_weights(docs: DataFrame) -> dict[Source, int]:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    sorted_df = sources.orderBy(asc_nulls_last("source"))
    return dict(
        zip((row.source for row in sorted_df.take(MAX_PATTERNS + 1)), cycle((1, 2, 3)))
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix using `rotating_weights`."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    doc_sizes = materialize(
        docs.withColumn("size", word_count(sanitize_text("text"))).drop("text")
    )
    mix = mix_sources(doc_sizes, col("size"), rotating_weights(doc_sizes))
    source_stats = [
        (source, size, mix.targets[source]) for source, size in mix.sizes.items()
    ]
    sources = create_small_df(
        spark, source_stats, "name string, source_size long, target double"
    )
    return mix.documents.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    ).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes base checks and line cleaning.

    A document fails the base checks if it has fewer than 10 words or over 20% are in repeated runs.
    """
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = (col("n_words") < 10) | (
        100 * col("n_repeat_words") > 20 * col("n_words")
    )
    return with_text_statistics(clean_lines(docs)).select(
        "doc_id",
        *stat_cols,
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        "lost_share",
        *(f"n_{rule}_lines" for rule in RULES),
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    vocabulary = load_word_vocabulary(spark, tokenizer_dir)
    return encode_texts(docs, vocabulary, packed=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read the records back."""
    output_dir = output or new_scratch_folder(spark)
    write_archives(table(spark, sf_dir, "pages"), output_dir)
    return read_archives(spark, output_dir, content=False).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
        "status",
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans as `kind:start:end`, with counts by kind and verdict.

    Sources are treated as owners and documents as repositories. `base_sha256` hashes the full-match
    spans of the always-reported rules; `spans` also includes live secrets found by the other rules.
    """
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    base_kinds = [rule.name for rule in SECRET_RULES if rule.always_reported]

    def filter_by(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def to_span(secret: Column) -> Column:
        start, end = (
            when(secret["kind"].isin(*base_kinds), secret[f"match_{bound}"]).otherwise(
                secret[bound]
            )
            for bound in ("start", "end")
        )
        precedence = array_position(
            lit([rule.name for rule in SECRET_RULES]), secret["kind"]
        )
        label = concat_ws(":", secret["kind"], start, end)
        return struct(
            start.alias("start"), precedence.alias("precedence"), label.alias("label")
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, to_span))["label"], ",")

    return scan_secrets(docs, owner_col="source", repository_col="doc_id").select(
        "doc_id",
        *(
            F.size(filter_by("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by("kind", *base_kinds)), 256).alias("base_sha256"),
        format_spans(filter_findings()).alias("spans"),
        *(
            F.size(filter_by("verdict", v)).cast("long").alias(f"n_{v}")
            for v in ("live", "example")
        ),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 1/3 of the labels."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(1, of=3)
    model = fit_quality_model(docs, table(spark, sf_dir, "labels").filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "margin",
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and edge count (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(table(spark, sf_dir, "documents"))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 1/4 of the documents from training."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = _in_fold(2, of=4)
    model = fit_language_model(docs.filter(~held_out))
    return model.identify(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    vectors = table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    ).neighbours


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, load_word_vocabulary(spark, tokenizer_dir)).select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


QUERIES = {
    query.__name__: query
    for query in (
        source_mix,
        line_quality,
        bpe_round_trip,
        warc_round_trip,
        secret_spans,
        quality_scores,
        near_duplicate_classes,
        predicted_languages,
        nearest_embeddings,
        token_counts,
    )
}
