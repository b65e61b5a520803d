"""Merchant analytics: conflicting MCCs, terminal errors and compromised card detection."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    regexp_replace,
    some,
    split,
    transform,
)

from tillroll.functions.payment import transaction_type
from tillroll.functions.text import strip_padding
from tillroll.functions.times import month_of
from tillroll.operators.cleaning import filter_not_null, normalise_transactions
from tillroll.operators.ranking import count_by, most_frequent
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize


def merchant_code_conflicts(transactions: DataFrame) -> DataFrame:
    """Find merchants whose transactions are split across multiple MCCs in the category reports.

    `main_mcc` is the most frequent code, and `other_count` counts the rows with any other code.
    """
    count = col("transaction_count")
    return (
        count_by(
            filter_not_null(normalise_transactions(transactions), "merchant_id", "mcc"),
            "merchant_id",
            "mcc",
        )
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("code_count"),
            F.sum(count).alias("transaction_count"),
            most_frequent(col("mcc"), count).alias("main_mcc"),
            (F.sum(count) - F.max(count)).alias("other_count"),
        )
        .filter(col("code_count") > 1)
    )


def terminal_error_rates(transactions: DataFrame) -> DataFrame:
    """Compute the `share` of transactions with each terminal `message`, per transaction type.

    Messages are separated by commas or semicolons. Numbers are replaced with `#`, so numbered
    retries are grouped as one message. Messages are deduplicated within each row.
    """
    raw_messages = split(regexp_replace("error_text", "[0-9]+", "#"), "[,;]")
    # Add an empty sentinel message to every row, so its count is the total row count.
    sentinel = array(lit(""))
    messages = coalesce(
        array_union(transform(raw_messages, strip_padding), sentinel), sentinel
    )
    classified = transactions.withColumn(
        "transaction_type", transaction_type(col("use_chip"))
    )
    counts = materialize(
        count_by(
            classified.withColumn("message", explode(messages)),
            "transaction_type",
            "message",
        )
    )
    is_total = col("message") == ""
    count = col("transaction_count")
    totals = counts.filter(is_total).select(
        "transaction_type", count.alias("type_total")
    )
    return lookup_join(counts.filter(~is_total), totals, ["transaction_type"]).select(
        *counts.columns, (count / col("type_total")).alias("share")
    )


def common_points_of_purchase(
    transactions: DataFrame,
    labels: DataFrame,
    lookback: timedelta = timedelta(hours=720),
) -> DataFrame:
    """Find the merchants and months in which cards were used shortly before their first fraud.

    Transactions from a card's first fraud onwards are excluded, and those within `lookback` before
    it are flagged as suspect. `lift` is the suspect share of a merchant's cards divided by that of
    all cards in the month; a high value indicates a possible point of compromise.
    """
    card_txns = filter_not_null(transactions, "card_id", "txn_time")
    txn_time = col("txn_time")
    first_fraud = col("first_fraud")
    fraud_ids = materialize(labels.filter(col("is_fraud") == 1).select("txn_id"))
    fraud_txns = lookup_join(card_txns, fraud_ids, ["txn_id"], "left_semi")
    fraud_cards = materialize(
        fraud_txns.groupBy("card_id").agg(F.min(txn_time).alias("first_fraud"))
    )

    group_keys = ["month_start", "card_id"]
    counts = materialize(
        lookup_join(filter_not_null(card_txns, "merchant_id"), fraud_cards, ["card_id"])
        .filter(first_fraud.isNull() | (txn_time < first_fraud))
        .withColumn("month_start", month_of(txn_time))
        .groupingSets(
            [["merchant_id", *group_keys], group_keys], "merchant_id", *group_keys
        )
        .agg(some(first_fraud - txn_time <= lit(lookback)).alias("is_suspect"))
        .groupBy("merchant_id", "month_start")
        .agg(
            F.count("*").alias("card_count"),
            count_if("is_suspect").alias("fraud_card_count"),
        )
        .filter(col("fraud_card_count") > 0)
    )
    share = col("fraud_card_count") / col("card_count")
    baseline = counts.filter(col("merchant_id").isNull()).select(
        "month_start", share.alias("usual")
    )
    return lookup_join(
        filter_not_null(counts, "merchant_id"), baseline, ["month_start"]
    ).select(*counts.columns, (share / col("usual")).alias("lift"))
