"""Train one context tree per language and classify texts by minimum code length."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, row_number, xxhash64

from tillroll.llm.languages.context_tree import MAX_ORDER, ContextTree, iter_byte_ngrams
from tillroll.llm.tasks import prepare_workers, create_small_df, with_computed_columns
from tillroll.llm.texts import sanitize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_HASH_RANGE = 2**40


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one context tree per trained language, sorted by name."""

    order: int
    trees: dict[str, ContextTree]

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `lang_pred`, `score` and `bits_per_byte`, computed over each full text.

        The prediction is the language with the shortest code length, with ties broken by name.
        The score is its posterior probability over all languages and an uncompressed baseline, so
        it is near 0 for an unseen script. Texts that are null or have no letters get `und`, score 0
        and a null code length, as do all texts if the model has no languages. Rows are scored
        independently, including duplicates, and no shuffle is needed.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        return with_computed_columns(
            docs,
            sanitize_text(text_col),
            "lang_pred string, score double, bits_per_byte double",
            lambda texts: model.value.predict(texts),
        )

    def predict(self, texts: pa.Array) -> list:
        """Compute the output columns of `identify` for a batch of non-null texts."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores, bits_per_byte = np.zeros((2, len(texts)))
        is_scorable = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            self.trees
        )
        if is_scorable.any():
            scorable_texts = texts.filter(is_scorable)
            bits = self.code_lengths(scorable_texts)
            sizes = pc.binary_length(scorable_texts).to_numpy()
            min_bits = bits.min(axis=0)
            log_odds = np.vstack([min_bits - bits, min_bits - 8.0 * sizes])
            predictions[is_scorable] = np.array(list(self.trees), object)[
                bits.argmin(axis=0)
            ]
            scores[is_scorable] = np.exp2(-np.logaddexp2.reduce(log_odds, axis=0))
            bits_per_byte[is_scorable] = min_bits / sizes
        return [predictions, scores, pa.array(bits_per_byte, mask=~is_scorable)]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, indexed by language and text.

        Each distinct n-gram in a slice is looked up once per language.
        """
        bits = np.zeros((len(self.trees), len(texts)))
        for ngrams, offsets in iter_byte_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            text_idx = np.flatnonzero(np.diff(offsets))
            for totals, tree in zip(bits, self.trees.values(), strict=True):
                totals[text_idx] += np.add.reduceat(
                    tree.bits(unique_ngrams)[indices], offsets[text_idx]
                )
        return bits


def fit_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 3,
    examples_per_language: int = 5000,
    max_grams: int = 1_000_000,
) -> LanguageModel:
    """Train a model on labelled documents, using contexts of up to `order` bytes.

    Languages with more than `examples_per_language` rows are downsampled by text hash to about that
    many full texts. The `max_grams` budget is split evenly across languages, each keeping its most
    frequent n-grams. This caps the model at about 60 bytes per n-gram regardless of corpus size.

    Rows with a null label or null or empty text add no n-grams, and duplicate texts count once.
    Raises `ValueError` if there are more than `MAX_LANGUAGES` distinct labels.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    spark = docs.sparkSession
    label = col(lang_col).cast("string")
    labelled = docs.select(label, sanitize_text(text_col)).toDF("lang", "text")
    lang_counts = labelled.dropna(subset="lang").groupBy("lang").count()
    languages = lang_counts.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds over {MAX_LANGUAGES} languages")

    hash_fraction = pmod(xxhash64("text"), lit(_HASH_RANGE)) / _HASH_RANGE
    sample = (
        labelled.join(
            broadcast(create_small_df(spark, languages, "lang string, rows long")),
            "lang",
        )
        .filter(hash_fraction * col("rows") < examples_per_language)
        .select("lang", "text")
        .distinct()
    )
    prepare_workers(spark)
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    ngram_counts = (
        sample.mapInArrow(
            partial(_count_ngrams, order), "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= max_grams // max(len(languages), 1))
        .toArrow()
    )
    trees = {
        lang: ContextTree(
            lang_rows["gram"].to_numpy(), lang_rows["count"].to_numpy(), order
        )
        for lang, lang_rows in _group_by_language(ngram_counts)
    }
    return LanguageModel(order, trees)


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, lang_rows in _group_by_language(batch):
            for ngrams, _ in iter_byte_ngrams(lang_rows["text"], order):
                unique_ngrams, counts = pa.array(ngrams).value_counts().flatten()
                labels = pa.repeat(lang, len(unique_ngrams))
                yield pa.record_batch(
                    {"lang": labels, "gram": unique_ngrams, "count": counts}
                )


def _group_by_language[T: (pa.Table, pa.RecordBatch)](
    rows: T,
) -> Iterator[tuple[str, T]]:
    for lang in sorted(rows["lang"].unique().to_pylist()):
        yield lang, rows.filter(pc.equal(rows["lang"], lang))
