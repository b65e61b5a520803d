"""Predict missing merchant category codes (MCCs)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, log1p

from tillroll.functions.text import ONLINE
from tillroll.functions.times import midnight
from tillroll.operators.cleaning import (
    normalise_transactions,
    deduplicate_transactions,
    with_cents,
)
from tillroll.operators.ranking import count_by, most_frequent
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize
from tillroll.plans.sizing import materialize_if_large

# Ordered from most to least predictive.
_PREDICTOR_KEYS = (["merchant_id"], ["is_online", "amount_band"])


def predict_missing_mcc(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Train on transactions before `cutoff` that have an MCC, and predict the MCC of all others.

    The prediction is the merchant's most frequent MCC. Unseen merchants fall back to the most
    frequent MCC for the amount band and channel, then to the most frequent overall. Transactions
    are deduplicated, and any existing MCC is returned as `actual_mcc`.
    """
    features = normalise_transactions(with_cents(transactions)).withColumns(
        {
            "is_online": col("city") == ONLINE,
            "amount_band": floor(2 * log1p(F.abs(col("cents") / 100))),
        }
    )
    feature_cols = [name for keys in _PREDICTOR_KEYS for name in keys]
    is_before_cutoff = col("txn_time").isNotNull() & (
        col("txn_time") < midnight(cutoff)
    )
    is_training = is_before_cutoff & col("mcc").isNotNull()
    counts = materialize(
        count_by(
            deduplicate_transactions(
                features.filter(is_training), *feature_cols, "mcc"
            ),
            *feature_cols,
            "mcc"
        )
    )

    predictions = features.filter(~is_training).withColumn(
        "predicted_mcc", _get_most_frequent_mcc(counts).scalar()
    )
    for keys in reversed(_PREDICTOR_KEYS):
        predictions = (
            lookup_join(
                predictions,
                materialize_if_large(_get_most_frequent_mcc(counts, *keys)),
                keys,
            )
            .withColumn("predicted_mcc", coalesce("guess", "predicted_mcc"))
            .drop("guess")
        )
    return deduplicate_transactions(
        predictions, col("mcc").alias("actual_mcc"), "predicted_mcc"
    )


def _get_most_frequent_mcc(counts: DataFrame, *group_cols: str) -> DataFrame:
    return (
        counts.groupBy(*group_cols, "mcc")
        .agg(F.sum("transaction_count").alias("count"))
        .groupBy(*group_cols)
        .agg(most_frequent(col("mcc"), col("count")).alias("guess"))
    )
