"""Spend trends: cohort retention and drivers of year-over-year change."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, months_between, year

from tillroll.functions.money import (
    TOTAL_TYPE,
    zero_if_null,
    rounded_divide,
    total_dollars,
)
from tillroll.functions.times import month_of
from tillroll.operators.cleaning import (
    filter_not_null,
    deduplicate_transactions,
    filter_valid_amounts,
    filter_purchases,
)
from tillroll.operators.spend import merged_measures, aggregate_spend


def client_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute active clients and spend by cohort (month of first purchase) and month offset.

    Transactions are deduplicated and refunds are excluded. `retention` is the active share of the
    cohort. Cohorts are derived from monthly aggregates, so each window partition has at most one
    row per month.
    """
    purchases = filter_purchases(filter_not_null(transactions, "client_id", "txn_time"))
    month_offset = (
        months_between("month", "cohort_month").cast("int").alias("month_offset")
    )
    active_clients = col("active_clients")
    cohort_size = first(active_clients).over(
        Window.partitionBy("cohort_month").orderBy("month_offset")
    )
    return (
        deduplicate_transactions(
            purchases, "client_id", month_of(col("txn_time")).alias("month"), "cents"
        )
        .groupBy("client_id", "month")
        .agg(total_dollars(col("cents")).alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("client_id"))
        )
        .groupBy("cohort_month", month_offset)
        .agg(F.count("*").alias("active_clients"), F.sum("spend").alias("total_amount"))
        .select(
            "cohort_month",
            "month_offset",
            cohort_size.alias("cohort_size"),
            active_clients,
            (active_clients / cohort_size).alias("retention"),
            "total_amount",
        )
    )


def spend_change_drivers(transactions: DataFrame) -> DataFrame:
    """Decompose each location's year-over-year spend change using price-volume-mix analysis.

    `volume_effect` is the change in transaction count times the previous year's mean amount.
    `ticket_effect` is the change in mean amount times the current year's count, summed over MCCs
    present in both years. `mix_effect` is the residual: spend that shifted between MCCs. Means are
    exact and each product is rounded to cents, so the three effects sum to the total change.
    """
    count = col("transaction_count")
    total = col("total_amount")
    previous_count = col("previous_count")
    previous_total = col("previous_amount")
    valid_txns = filter_not_null(
        filter_valid_amounts(filter_not_null(transactions, "txn_time")), "location"
    )
    mcc_spend = aggregate_spend(
        valid_txns, "location", "any_mcc", year("txn_time").alias("txn_year")
    )
    ticket_effect = rounded_divide(
        total * previous_count - previous_total * count, previous_count
    )
    yearly_spend = (
        _with_previous_year(mcc_spend, "location", "any_mcc")
        .groupBy("location", "txn_year")
        .agg(
            *merged_measures(),
            zero_if_null(F.sum(ticket_effect)).alias("ticket_effect")
        )
    )
    mix_effect = total - previous_total - col("volume_effect") - col("ticket_effect")
    volume_effect = rounded_divide(
        previous_total * (count - previous_count), previous_count
    )
    return (
        filter_not_null(_with_previous_year(yearly_spend, "location"), "previous_count")
        .withColumn("volume_effect", volume_effect)
        .select(
            "location",
            "txn_year",
            previous_total,
            total,
            "volume_effect",
            mix_effect.cast(TOTAL_TYPE).alias("mix_effect"),
            "ticket_effect",
        )
    )


def _with_previous_year(spend: DataFrame, *keys: str) -> DataFrame:
    def previous_year_value(column: str) -> Column:
        return F.max(column).over(
            Window.partitionBy(*keys).orderBy("txn_year").rangeBetween(-1, -1)
        )

    return spend.withColumns(
        {
            "previous_count": previous_year_value("transaction_count"),
            "previous_amount": previous_year_value("total_amount"),
        }
    )
