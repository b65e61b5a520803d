"""Spend aggregations: transaction counts, totals and average amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillroll.functions.money import (
    zero_if_null,
    rounded_average,
    total_dollars,
    truncated_average,
)


def spend_measures() -> list[Column]:
    """Return the `transaction_count` and `total_amount` aggregates over non-null `cents`."""
    return [
        F.count("cents").alias("transaction_count"),
        total_dollars(col("cents")).alias("total_amount"),
    ]


def merged_measures() -> list[Column]:
    """Return the aggregates that roll up partial `spend_measures` results."""
    return [F.sum(name).alias(name) for name in ("transaction_count", "total_amount")]


def aggregate_spend(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute `spend_measures` per group. Also supports streaming DataFrames."""
    return df.groupBy(*keys).agg(*spend_measures())


def with_average_amount(spend: DataFrame) -> DataFrame:
    """Add `average_amount`, the average transaction amount truncated to whole cents."""
    average = truncated_average(col("total_amount"), col("transaction_count"))
    return spend.withColumn("average_amount", average)


def overall_spend(by_city: DataFrame) -> DataFrame:
    """Roll up all cities into one row. Unlike the per-city average, `mean_ticket` is rounded."""
    count = coalesce(F.sum("transaction_count"), lit(0))
    total = zero_if_null(F.sum("total_amount"))
    return by_city.agg(
        F.count("*").alias("city_count"),
        count.alias("transaction_count"),
        total.alias("total_amount"),
        rounded_average(total, count).alias("mean_ticket"),
    )
