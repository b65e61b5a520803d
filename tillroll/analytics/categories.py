"""Merchant category (MCC) analytics: frequency by location, spend and co-occurrence."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    lit,
    size,
    stack,
    when,
)

from tillroll.functions.labels import count_label
from tillroll.functions.money import zero_if_null
from tillroll.functions.times import month_of
from tillroll.operators.cleaning import (
    filter_not_null,
    normalise_transactions,
    filter_valid_amounts,
)
from tillroll.operators.dimensions import (
    with_category_description,
    domestic,
    with_is_domestic,
    filter_known_mcc,
)
from tillroll.operators.itemsets import find_frequent_itemsets
from tillroll.operators.periods import previous_month_value
from tillroll.operators.ranking import with_category_ranks, count_by, top_k_per_group
from tillroll.operators.spend import aggregate_spend, with_average_amount
from tillroll.plans.scratch import materialize


def category_summary(transactions: DataFrame, states: DataFrame) -> DataFrame:
    """Count places, distinct MCCs and transactions in the city, state and country reports."""
    location_scope = when(col("is_domestic"), "state").when(
        ~col("is_domestic"), "country"
    )
    stacked_scopes = stack(
        lit(2),
        *[lit("city"), col("city")],
        *[when(col("mcc").isNotNull(), location_scope), col("location")],
    )
    scoped_df = with_is_domestic(normalise_transactions(transactions), states).select(
        stacked_scopes.alias("scope", "place"), "any_mcc"
    )
    # Placeholder rows ensure that scopes with no transactions still appear with zero counts.
    placeholder_df = transactions.sparkSession.range(1).select(
        explode(lit(["city", "state", "country"])).alias("scope"),
        lit(0).alias("transaction_count"),
    )
    return (
        count_by(filter_not_null(scoped_df, "scope"), "scope", "place", "any_mcc")
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            count_distinct("place").alias("place_count"),
            count_distinct("any_mcc").alias("category_count"),
            F.sum("transaction_count").alias("transaction_count"),
        )
    )


def category_ranks_by_city(transactions: DataFrame) -> DataFrame:
    """Rank MCCs by transaction count within each city, including missing MCCs."""
    counts = count_by(
        normalise_transactions(transactions), "city", col("any_mcc").alias("mcc")
    )
    return (
        with_category_ranks(counts, "city")
        .withColumnRenamed("group_total", "city_total")
        .withColumn("category_text", count_label(col("mcc"), col("transaction_count")))
    )


def category_ranks_by_location(
    transactions: DataFrame, categories: DataFrame, states: DataFrame
) -> DataFrame:
    """Rank MCCs by transaction count within each state or country, and add their descriptions."""
    counts = count_by(
        filter_not_null(normalise_transactions(transactions), "location", "mcc"),
        "location",
        "mcc",
    )
    ranks = with_is_domestic(with_category_ranks(counts, "location"), states)
    return with_category_description(ranks, categories).select(
        "location",
        "is_domestic",
        "mcc",
        "description",
        "transaction_count",
        col("group_total").alias("location_total"),
        "category_rank",
    )


def known_category_statistics(
    transactions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the count, total and average amount per MCC in `categories`, or zeros if unused."""
    spend = aggregate_spend(
        filter_valid_amounts(transactions), col("any_mcc").alias("mcc")
    )
    category_spend = categories.join(
        filter_known_mcc(spend, categories), "mcc", "left"
    ).withColumns(
        {
            "transaction_count": coalesce("transaction_count", lit(0)),
            "total_amount": zero_if_null(col("total_amount")),
        }
    )
    return with_average_amount(category_spend)


def top_categories_by_client(
    transactions: DataFrame, categories: DataFrame, k: int = 3
) -> DataFrame:
    """Return each client's `k` most frequent categories and total count across all categories."""
    counts = count_by(
        filter_not_null(normalise_transactions(transactions), "client_id", "mcc"),
        "client_id",
        "mcc",
    )
    top_df = with_category_ranks(counts, "client_id").filter(col("category_rank") <= k)
    return with_category_description(top_df, categories).select(
        "client_id",
        "category_rank",
        "mcc",
        "description",
        "transaction_count",
        col("group_total").alias("client_total"),
    )


def top_categories_by_spend(
    transactions: DataFrame, categories: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top `k` categories by spend per location, with their rank by transaction count."""
    spend = aggregate_spend(
        filter_not_null(filter_valid_amounts(transactions), "location", "mcc"),
        "location",
        "mcc",
    )
    spend_order = [desc("total_amount"), "mcc"]
    top_df = top_k_per_group(
        with_category_ranks(spend, "location"),
        ["location"],
        spend_order,
        k,
        "spend_rank",
    )
    return with_category_description(top_df, categories).select(
        "location",
        "spend_rank",
        "mcc",
        "description",
        "total_amount",
        col("category_rank").alias("count_rank"),
    )


def category_lift_by_state(
    transactions: DataFrame, categories: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute each category's transaction `share` per state and `lift` (share / national share)."""
    valid_df = filter_not_null(normalise_transactions(transactions), "mcc")
    counts = materialize(domestic(count_by(valid_df, "location", "mcc"), states))
    count = col("transaction_count")
    state_share = count / F.sum(count).over(Window.partitionBy("state"))
    national_share = (
        F.sum(count).over(Window.partitionBy("mcc")) / counts.agg(F.sum(count)).scalar()
    )
    lift_df = counts.withColumns(
        {"share": state_share, "lift": state_share / national_share}
    )
    return with_category_description(lift_df, categories).select(
        "state", "mcc", "description", "transaction_count", "share", "lift"
    )


def category_rank_changes(
    transactions: DataFrame, states: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top `k` categories per state and month, with their previous month's rank."""
    valid_df = filter_not_null(normalise_transactions(transactions), "txn_time", "mcc")
    month = month_of(col("txn_time")).alias("month_start")
    counts = domestic(count_by(valid_df, "location", month, "mcc"), states)
    return (
        with_category_ranks(counts, "state", "month_start")
        .withColumn(
            "previous_rank", previous_month_value("category_rank", "state", "mcc")
        )
        .filter(col("category_rank") <= k)
        .select(
            "state",
            "month_start",
            "category_rank",
            "mcc",
            "transaction_count",
            "previous_rank",
        )
    )


def frequent_category_sets(
    transactions: DataFrame, min_support: Fraction = Fraction(1, 100), max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of categories, using one basket per client and month."""
    baskets = (
        filter_not_null(
            normalise_transactions(transactions), "client_id", "txn_time", "mcc"
        )
        .groupBy("client_id", month_of(col("txn_time")))
        .agg(collect_set("mcc").alias("items"))
    )
    return find_frequent_itemsets(baskets, min_support, max_size).select(
        array_join("items", " | ").alias("codes"),
        size("items").alias("set_size"),
        "basket_count",
        "support",
    )
