"""Fraud scoring with logistic regression on features available at the time of purchase.

Every feature has low cardinality, so the model is trained on counts of feature combinations, which
grow far more slowly than the number of transactions. It is then applied as a column expression.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    exp,
    floor,
    hour,
    length,
    lit,
    log1p,
    pmod,
    sign,
    split,
    xxhash64,
)

from tillroll.functions.payment import transaction_type
from tillroll.functions.text import ONLINE, is_blank
from tillroll.functions.times import midnight, time_bucket
from tillroll.models.training import order_deterministically, sparse_vector
from tillroll.operators.cleaning import (
    filter_not_null,
    normalise_transactions,
    with_cents,
)
from tillroll.operators.sessions import aggregate_time_slots
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize
from tillroll.plans.sizing import materialize_if_large

_HOUR = timedelta(hours=1)

# Feature 0 is the binned log amount. Each categorical signal is hashed into its own index range.
_SIGNALS = (
    "sign",
    "hour",
    "is_abroad",
    "is_online",
    "mcc",
    "way_of_use",
    "has_error",
    "haste",
)
_FEATURES_PER_SIGNAL = 512
# Shrinks the weights of rare values; its effect decreases as the number of labels grows.
_REGULARIZATION_STRENGTH = 3.0
# Round scores for reproducibility: floating-point sums over partitions vary slightly between runs.
_SCORE_DECIMALS = 6

# A transaction's features take about 200 bytes in a hash table, so this is about 50 MB per task.
_ROWS_PER_TASK = 250_000
_ID_BUCKETS = 4096


def predict_fraud_scores(
    transactions: DataFrame, labels: DataFrame, cutoff: date
) -> DataFrame:
    """Train on labelled transactions before `cutoff` and score all transactions on or after it.

    Transactions are deduplicated. Labels from `cutoff` on are only passed through as `is_fraud`.
    """
    timestamped_txns = filter_not_null(transactions, "txn_time")
    base_features = materialize(
        _partition_features_by_id(timestamped_txns)
        .dropDuplicates(["txn_id"])
        .join(labels, "txn_id", "left")
        .withColumn("is_later", col("txn_time") >= midnight(cutoff))
        .filter(col("is_later") | col("is_fraud").isNotNull())
    )
    features = _with_haste(base_features, timestamped_txns)
    score = _fit_score_column(features.filter(~col("is_later")))
    return features.filter("is_later").select(
        "txn_id", "is_fraud", score.alias("fraud_score")
    )


def _feature_index(signal: str, value: Column) -> Column:
    """Hash `value` to a feature index within the range reserved for `signal`."""
    offset = 1 + _SIGNALS.index(signal) * _FEATURES_PER_SIGNAL
    return (offset + pmod(F.hash(value), _FEATURES_PER_SIGNAL)).alias(signal)


def _extract_row_features(transactions: DataFrame) -> DataFrame:
    """Extract row-level features and drop all text columns."""
    log_amount = floor(2 * log1p(F.abs(col("cents") / 100))) / 2
    return normalise_transactions(with_cents(transactions)).select(
        "txn_id",
        "txn_time",
        "card_id",
        coalesce(log_amount, lit(0)).alias("size"),
        _feature_index("sign", sign("cents")),
        _feature_index("hour", hour("txn_time")),
        _feature_index("is_abroad", length("location") > 2),
        _feature_index("is_online", col("city") == ONLINE),
        _feature_index("mcc", col("mcc")),
        _feature_index("way_of_use", transaction_type(col("use_chip"))),
        _feature_index("has_error", ~is_blank(col("error_text"))),
    )


def _partition_features_by_id(transactions: DataFrame) -> DataFrame:
    """Extract row features and repartition by `txn_id`, scaling the partition count with the input.

    Spark would size partitions by compressed bytes, which greatly underestimates their memory use.
    Skew is detected by counting ids per hash bucket, and skewed buckets are deduplicated before
    the shuffle.
    """
    bucket = pmod(xxhash64("txn_id"), lit(_ID_BUCKETS))
    bucket_counts = dict(transactions.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    parallelism = transactions.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(total_rows // _ROWS_PER_TASK + 1, parallelism)
    # A bucket is skewed if it exceeds the mean by more than a quarter of a partition's rows.
    skew_threshold = total_rows / _ID_BUCKETS + total_rows / num_partitions / 4
    is_skewed = bucket.isin(
        [
            bucket_id
            for bucket_id, count in bucket_counts.items()
            if count > skew_threshold
        ]
    )

    features = _extract_row_features(transactions)
    deduplicated = features.filter(is_skewed).dropDuplicates(["txn_id"])
    return (
        features.filter(~is_skewed)
        .unionByName(deduplicated)
        .repartition(num_partitions, "txn_id")
    )


def _with_haste(rows: DataFrame, uses: DataFrame) -> DataFrame:
    """Add the velocity feature `haste`.

    It encodes the time since the card's first transaction in `uses` within the same clock hour.
    """
    hourly_slots = aggregate_time_slots(
        filter_not_null(uses, "card_id"), "card_id", "txn_time", _HOUR
    )
    multi_txn_slots = materialize_if_large(
        hourly_slots.filter(col("last") > col("first")).drop("last")
    )
    rows_with_slot = rows.withColumn("slot", time_bucket(col("txn_time"), _HOUR))
    elapsed_seconds = coalesce((col("txn_time") - col("first")).cast("long"), lit(0))
    velocity_feature = _feature_index("haste", ceil(log1p(elapsed_seconds)))
    return lookup_join(rows_with_slot, multi_txn_slots, ["card_id", "slot"]).select(
        "*", velocity_feature
    )


def _fit_score_column(labelled_features: DataFrame) -> Column:
    label = (col("is_fraud") == 1).cast("double").alias("label")
    weighted_samples = materialize(
        labelled_features.groupBy("size", *_SIGNALS, label).count()
    )
    sample_count, label_count, fraud_count = weighted_samples.agg(
        F.count("*"), F.sum("count"), F.sum(col("count") * col("label"))
    ).first()
    if not fraud_count or fraud_count == label_count:
        # Training requires both classes, so fall back to a constant score.
        return lit(1.0 if fraud_count else 0.0)

    vector = sparse_vector(
        1 + len(_SIGNALS) * _FEATURES_PER_SIGNAL,
        array(lit(0), *_SIGNALS),
        array("size", *[lit(1.0)] * len(_SIGNALS)),
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_REGULARIZATION_STRENGTH / label_count,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    training_data = order_deterministically(
        weighted_samples, sample_count, *weighted_samples.columns
    ).withColumn("features", vector)
    return _predict_probability(estimator.fit(training_data))


def _predict_probability(model: LogisticRegressionModel) -> Column:
    # Pass the weights as a string so they reach the JVM in one call and are constant-folded there.
    serialized_weights = " ".join(map(str, model.coefficients.toArray()))
    weights = split(lit(serialized_weights), " ").cast("array<double>")
    log_odds = model.intercept + weights[0] * col("size")
    for signal in _SIGNALS:
        log_odds += weights[col(signal)]
    return F.round(1 / (1 + exp(-log_odds)), _SCORE_DECIMALS)
