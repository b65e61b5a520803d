"""Ticket size (purchase amount) analytics: percentiles, outliers and refund matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tillroll.functions.money import TOTAL_TYPE, cents_to_dollars
from tillroll.operators.cleaning import (
    filter_not_null,
    deduplicate_transactions,
    filter_valid_amounts,
    filter_purchases,
)
from tillroll.operators.clipping import sigma_clip
from tillroll.operators.ordered import exact_percentiles, with_previous
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize


def ticket_percentiles_by_city(transactions: DataFrame) -> DataFrame:
    """Compute the exact minimum, p50, p90, p99 and maximum purchase amount per city."""
    percentiles = {"min_amount": 0, "p50": 50, "p90": 90, "p99": 99, "max_amount": 100}
    return exact_percentiles(
        filter_purchases(transactions), ["city"], "cents", percentiles
    ).select(
        "city",
        col("value_count").alias("transaction_count"),
        *[cents_to_dollars(col(name)).alias(name) for name in percentiles],
    )


def amount_outliers(transactions: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find purchases above their category's upper Tukey fence, Q3 + `iqr_multiplier` * IQR.

    Transactions are deduplicated.
    """
    purchases = filter_not_null(filter_purchases(transactions), "mcc")
    quartiles = exact_percentiles(
        deduplicate_transactions(purchases, "mcc", "cents"),
        ["mcc"],
        "cents",
        {"lower": 25, "upper": 75},
    )
    q1 = cents_to_dollars(col("lower"))
    q3 = cents_to_dollars(col("upper"))
    upper_fence = (q3 + iqr_multiplier * (q3 - q1)).cast(TOTAL_TYPE)
    fences = materialize(quartiles.select("mcc", upper_fence.alias("upper_fence")))
    outliers = (
        lookup_join(purchases, fences, ["mcc"], "inner")
        .withColumn("amount", cents_to_dollars(col("cents")))
        .filter(col("amount") > col("upper_fence"))
    )
    return deduplicate_transactions(
        outliers, "client_id", "mcc", "amount", "upper_fence"
    )


def clipped_ticket_by_category(
    transactions: DataFrame, sigmas: int = 3, max_iterations: int = 10
) -> DataFrame:
    """Compute the mean purchase amount per category after iterative sigma clipping."""
    amounts = sigma_clip(
        filter_not_null(filter_purchases(transactions), "mcc"),
        "mcc",
        "cents",
        sigmas,
        max_iterations,
    )
    inlier_count = when(col("is_kept"), col("copies")).otherwise(0)
    return amounts.groupBy("mcc").agg(
        F.sum(inlier_count).alias("kept_count"),
        F.sum(col("copies") - inlier_count).alias("removed_count"),
        (
            F.sum(cents_to_dollars(col("cents")) * inlier_count).cast("double")
            / F.sum(inlier_count)
        ).alias("mean_amount"),
    )


def match_refunds(transactions: DataFrame) -> DataFrame:
    """Match each refund to the latest purchase with the same card, merchant and amount.

    This is an as-of join: the purchase must be at or before the refund time. Transactions are
    deduplicated. Refunds and candidate purchases are unioned and ordered by time, so a card with
    identical recurring payments needs one ordered scan instead of a many-to-many join.
    """
    join_keys = ["card_id", "merchant_id", "as_refund"]
    required_cols = [*join_keys, "txn_time", "cents"]
    cents = col("cents")
    is_refund = cents < 0
    valid_txns = filter_valid_amounts(transactions).withColumn(
        "as_refund", when(is_refund, cents).otherwise(-cents)
    )
    can_match = col("card_id").isNotNull() & col("merchant_id").isNotNull()
    can_match &= col("txn_time").isNotNull()

    refunds = materialize(
        deduplicate_transactions(valid_txns.filter(is_refund), *required_cols)
    )
    refund_keys = refunds.select(*join_keys).distinct()
    candidates = lookup_join(
        valid_txns.filter(can_match & ~is_refund), refund_keys, join_keys, "left_semi"
    )
    timeline = (
        deduplicate_transactions(candidates, *required_cols)
        .unionByName(refunds.filter(can_match))
        .withColumn("is_refund", is_refund)
        .withColumn("purchase", when(~is_refund, struct("txn_id", "txn_time")))
    )
    matched = with_previous(
        timeline, join_keys, ["txn_time", "is_refund", "txn_id"], "purchase"
    )
    return (
        matched.filter("is_refund")
        .unionByName(refunds.filter(~can_match), allowMissingColumns=True)
        .select(
            "txn_id",
            cents_to_dollars(cents).alias("amount"),
            col("previous_purchase.txn_id").alias("purchase_txn_id"),
            col("previous_purchase.txn_time").alias("purchase_time"),
        )
    )
