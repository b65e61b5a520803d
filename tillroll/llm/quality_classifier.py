"""Score text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good text and the other on bad text. Texts are compressed in small,
independent blocks, because over a long text the compressor would adapt to the text itself and stop
relying on either dictionary.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from tillroll.llm.tasks import with_computed_columns
from tillroll.llm.texts import sanitize_text
from tillroll.plans.scratch import materialize

_BLOCK_BYTES = 1024
_DICTIONARY_BYTES = 2**16
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 3

# Text length at which the evidence weight is 0.5. Shorter texts score closer to the base rate.
_HALF_EVIDENCE_BYTES = 128


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries trained on bad and good text."""

    bad: bytes
    good: bytes

    def margins(self, texts: Sequence[bytes]) -> list[float]:
        """Return each text's bytes saved per input byte by the good dictionary over the bad one."""
        compress_bad = _create_compressor(self.bad).compress
        compress_good = _create_compressor(self.good).compress
        return [
            sum(
                len(compress_bad(block)) - len(compress_good(block))
                for block in _split_into_blocks(text)
            )
            / (len(text) or 1)
            for text in texts
        ]


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and the coefficients that map their margin to a probability."""

    dictionaries: CompressionDictionaries
    coefficients: tuple[float, ...]

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the full text's `margin` and `score`, the probability that the text is good.

        Null or empty text has a margin of 0 and scores close to the base rate of good examples.
        Each row is scored independently, including duplicates, and no shuffle is needed.
        """
        text = sanitize_text(text_col).cast("binary")
        dictionaries = self.dictionaries
        docs_with_margins = with_computed_columns(
            docs,
            text,
            "margin double",
            lambda texts: [dictionaries.margins(texts.to_pylist())],
        )
        logit = sum(
            c * feature
            for c, feature in zip(
                self.coefficients, _calibration_features(text), strict=True
            )
        )
        return docs_with_margins.withColumn("score", 1 / (1 + exp(-logit)))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    examples_per_label: int = 2000,
    excerpt_bytes: int = 4096,
) -> QualityModel:
    """Fit a quality model on the documents that `labels` marks as good (1) or bad (0).

    Up to `examples_per_label` documents per label are sampled by id hash. The dictionaries are
    trained on up to `excerpt_bytes` from a pseudorandom offset in each document, which bounds the
    data collected to the driver. The score is calibrated on out-of-fold margins of the full
    sampled texts.

    Null or invalid labels, and labels without a matching document, are ignored; duplicate rows
    count once. Unless both labels are present, the model returns a constant score, which is 0.5
    if neither is present.
    """
    texts = docs.select(id_col, sanitize_text(text_col).cast("binary")).toDF(
        "id", "text"
    )
    doc_labels = labels.select(id_col, col(label_col).cast("int")).toDF("id", "label")
    valid_labels = doc_labels.filter(col("label").isin(0, 1)).distinct()
    valid_labels = materialize(valid_labels.join(texts.select("id").distinct(), "id"))
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    base_logit = float(
        np.log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1))
    )
    if len(label_counts) < 2:
        return QualityModel(CompressionDictionaries(b"", b""), (base_logit, 0.0, 0.0))

    sample = materialize(_sample_by_label(texts, valid_labels, examples_per_label))
    excerpts = sorted(sample.select(_excerpt(excerpt_bytes), "label", "fold").collect())
    fold_dictionaries = [
        _train_dictionaries([e for e in excerpts if e.fold != fold])
        for fold in range(_NUM_FOLDS)
    ]
    out_of_fold = _with_out_of_fold_margins(sample, fold_dictionaries).select(
        "label", *_calibration_features(col("text"))
    )
    coefficients = _calibrate(
        np.array(sorted(out_of_fold.collect())), label_counts, base_logit
    )
    return QualityModel(_train_dictionaries(excerpts), coefficients)


def _sample_by_label(texts: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Draw a stratified sample and assign folds, keeping duplicate texts in the same fold.

    Ids are sampled first so that only the sampled texts are shuffled.
    """
    bad_sample, good_sample = (
        labels.filter(col("label") == label)
        .orderBy(xxhash64("id"), "id")
        .limit(per_label)
        for label in (0, 1)
    )
    return (
        texts.join(broadcast(bad_sample.union(good_sample)), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .select("label", "text", pmod(xxhash64("text"), lit(_NUM_FOLDS)).alias("fold"))
    )


def _excerpt(size: int) -> Column:
    """Build a (hash, excerpt) struct. The hash gives a deterministic, pseudorandom sort order."""
    num_offsets = greatest(length("text") - size + 1, lit(1))
    content = substring("text", pmod(F.hash("text"), num_offsets) + 1, size)
    return struct(F.hash("text"), content.alias("content")).alias("excerpt")


def _train_dictionaries(examples: Sequence[Row]) -> CompressionDictionaries:
    def train_for_label(label: int) -> bytes:
        blocks = [
            b
            for e in examples
            if e.label == label
            for b in _split_into_blocks(e.excerpt.content)
        ]
        try:
            return zstandard.train_dictionary(
                _DICTIONARY_BYTES, blocks, k=256, d=8, level=_COMPRESSION_LEVEL
            ).as_bytes()
        except zstandard.ZstdError:
            # Not enough training data: fall back to using the raw text as the dictionary.
            return b"".join(blocks)[:_DICTIONARY_BYTES]

    return CompressionDictionaries(train_for_label(0), train_for_label(1))


def _with_out_of_fold_margins(
    sample: DataFrame, fold_dictionaries: Sequence[CompressionDictionaries]
) -> DataFrame:
    def compute_margins(examples: pa.StructArray) -> list:
        margins = np.zeros(len(examples))
        for fold, dictionaries in enumerate(fold_dictionaries):
            in_fold = examples.field("fold").to_numpy() == fold
            margins[in_fold] = dictionaries.margins(
                examples.field("text").filter(in_fold).tolist()
            )
        return [margins]

    return with_computed_columns(
        sample, struct("text", "fold"), "margin double", compute_margins
    )


def _calibration_features(text: Column) -> list[Column]:
    """Return the features: intercept, evidence weight, and evidence-weighted margin in percent."""
    evidence_weight = length(text) / (length(text) + _HALF_EVIDENCE_BYTES)
    return [lit(1.0), evidence_weight, evidence_weight * col("margin") * 100]


def _calibrate(
    examples: np.ndarray, label_counts: dict[int, int], base_logit: float
) -> tuple[float, ...]:
    """Fit Platt scaling on (label, *features) rows, weighted by inverse sampling probability."""
    labels = examples[:, 0].astype(int)
    features = examples[:, 1:]
    sample_counts = np.bincount(labels, minlength=2)
    weights = (np.array([label_counts[0], label_counts[1]]) / sample_counts)[labels]
    weights /= weights.mean()
    targets = np.where(labels, sample_counts[1] + 1, 1) / (sample_counts[labels] + 2)
    prior = np.array([base_logit, 0, 0])
    l2_penalty = np.array([4, 0.02, 0.02])

    def compute_loss(candidate: np.ndarray) -> float:
        logit = features @ candidate
        log_loss = weights @ (np.logaddexp(0, logit) - targets * logit)
        return log_loss + l2_penalty @ (candidate - prior) ** 2 / 2

    coefficients = prior
    for _ in range(30):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (weights * (probabilities - targets)) + l2_penalty * (
            coefficients - prior
        )
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + np.diag(l2_penalty)
        newton_step = np.linalg.solve(hessian, gradient)
        coefficients = min(
            (coefficients - newton_step / 2**halvings for halvings in range(8)),
            key=compute_loss,
        )
    return tuple(coefficients.tolist())


def _split_into_blocks(text: bytes) -> list[bytes]:
    return [
        bytes(text[offset : offset + _BLOCK_BYTES])
        for offset in range(0, len(text), _BLOCK_BYTES)
    ]


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=dict_data, write_dict_id=False
    )
