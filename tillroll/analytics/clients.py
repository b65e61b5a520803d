"""Client analytics: spend rankings, profiles and rolling totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, unix_date, when

from tillroll.functions.money import TOTAL_TYPE, integer_divide, total_dollars
from tillroll.functions.times import day_of
from tillroll.operators.cleaning import filter_not_null, filter_valid_amounts
from tillroll.operators.ordered import with_running_totals
from tillroll.operators.ranking import global_top_k, most_frequent, top_k_per_group
from tillroll.operators.spend import (
    aggregate_spend,
    spend_measures,
    with_average_amount,
)


def top_clients(transactions: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` clients by total spend."""
    spend = aggregate_spend(_priced_client_transactions(transactions), "client_id")
    totals = spend.select("client_id", "total_amount", "transaction_count")
    return global_top_k(totals, [desc("total_amount"), "client_id"], k, "spend_rank")


def top_clients_by_city(transactions: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` clients by spend in each city, with the city's total and client count.

    The number of clients per city is unbounded, so city totals use an aggregate rather than a
    window. Both sides of the join reuse the same shuffle.
    """
    spend = aggregate_spend(
        _priced_client_transactions(transactions), "city", "client_id"
    )
    top_k = top_k_per_group(
        spend, ["city"], [desc("total_amount"), "client_id"], k, "spend_rank"
    )
    city_totals = spend.groupBy("city").agg(
        F.sum("total_amount").alias("city_amount"), F.count("*").alias("client_count")
    )
    return top_k.join(city_totals, "city").select(
        "city", "spend_rank", "client_id", "total_amount", "city_amount", "client_count"
    )


def client_profile(transactions: DataFrame) -> DataFrame:
    """Summarise each client's spend, city and category counts, top category and last activity."""
    is_city_group = col("city").isNotNull()
    count = col("transaction_count")
    profile = (
        _priced_client_transactions(transactions)
        .groupingSets(
            [["client_id", "city"], ["client_id", "mcc"]], "client_id", "city", "mcc"
        )
        .agg(*spend_measures(), F.max("txn_time").alias("last_time"))
        .groupBy("client_id")
        .agg(
            F.sum(when(is_city_group, count)).alias("transaction_count"),
            F.sum(when(is_city_group, col("total_amount"))).alias("total_amount"),
            count_if(col("city") != "").alias("city_count"),
            F.count("mcc").alias("category_count"),
            most_frequent(col("mcc"), count).alias("top_mcc"),
            F.max("last_time").alias("last_time"),
        )
    )
    return with_average_amount(profile).select(
        "client_id",
        "transaction_count",
        "total_amount",
        "average_amount",
        "city_count",
        "category_count",
        "top_mcc",
        "last_time",
    )


def client_spend_ranking(transactions: DataFrame) -> DataFrame:
    """Rank all clients by spend, with their decile and the cumulative spend up to their rank."""
    totals = aggregate_spend(
        _priced_client_transactions(transactions), "client_id"
    ).select(
        lit(True).alias("everyone"),
        (-col("total_amount")).alias("highest_first"),
        "client_id",
        "total_amount",
        lit(1).alias("clients"),
    )
    ranked = with_running_totals(
        totals,
        ["everyone"],
        ["highest_first", "client_id"],
        ["clients", "total_amount"],
    )
    rank = col("running_clients")
    cumulative = col("running_total_amount")
    grand_total = col("overall_total_amount")
    return ranked.select(
        "client_id",
        "total_amount",
        rank.alias("spend_rank"),
        (integer_divide((rank - 1) * 10, col("overall_clients")) + 1)
        .cast("int")
        .alias("decile"),
        cumulative.cast(TOTAL_TYPE).alias("cumulative_amount"),
        when(grand_total > 0, cumulative / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
    )


def client_rolling_spend(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Compute each client's daily spend, trailing total and running total.

    The trailing window covers `days` calendar days. Spend is pre-aggregated by day, so even the
    largest window partition has at most one row per day.
    """
    daily = (
        _priced_client_transactions(filter_not_null(transactions, "txn_time"))
        .groupBy("client_id", day_of(col("txn_time")).alias("txn_date"))
        .agg(total_dollars(col("cents")).alias("day_amount"))
    )
    client_window = Window.partitionBy("client_id").orderBy(unix_date("txn_date"))
    running_total = F.sum("day_amount").over(client_window)
    expired_total = F.sum("day_amount").over(
        client_window.rangeBetween(Window.unboundedPreceding, -days)
    )
    return daily.withColumns(
        {
            "trailing_amount": (running_total - coalesce(expired_total, lit(0))).cast(
                TOTAL_TYPE
            ),
            "running_amount": running_total,
        }
    )


def _priced_client_transactions(transactions: DataFrame) -> DataFrame:
    return filter_valid_amounts(filter_not_null(transactions, "client_id"))
