"""Incrementally update city statistics from new transactions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, lit, some, when

from tillroll.functions.times import midnight
from tillroll.operators.cleaning import filter_valid_amounts
from tillroll.operators.spend import (
    merged_measures,
    aggregate_spend,
    with_average_amount,
)
from tillroll.storage.published import publish
from tillroll.storage.table import BatchId, Table


def merge_statistics_since(
    transactions: DataFrame, cutoff: date, path: str
) -> DataFrame:
    """Merge transactions posted on or after `cutoff` with the stored pre-cutoff statistics.

    The pre-cutoff statistics are computed on the first run only and stored in `path/history`. Each
    run merges them with the recomputed increment and publishes the result to `path/current`, so new
    rows are included without double counting. Rows with a null `posted_at` belong to the increment.
    """
    history = Table(transactions.sparkSession, f"{path}/history")
    batch_id = BatchId(f"posted before {cutoff}")
    if history.exists() and not history.holds(batch_id):
        raise FileExistsError(
            f"{path} holds a history with another cutoff than {cutoff}"
        )
    posted_at = col("posted_at")
    cutoff_ts = midnight(cutoff)
    history.replace(
        aggregate_spend(
            filter_valid_amounts(transactions.filter(posted_at < cutoff_ts)), "city"
        ),
        batch_id,
    )
    increment = transactions.filter(posted_at.isNull() | (posted_at >= cutoff_ts))
    return publish(_merge_statistics(history, increment), f"{path}/current")


class StoredCityStatistics:
    """Transaction count, total and average amount per city, across all distinct merged batches."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path)

    def merge(self, transactions: DataFrame, batch_id: BatchId) -> None:
        """Merge `transactions` into the statistics, unless `batch_id` is already committed."""
        self._table.replace(_merge_statistics(self._table, transactions), batch_id)

    def read(self) -> DataFrame:
        """Return the statistics, with each city's outcome in the latest merge as `merge_state`."""
        return self._table.read()


def _merge_statistics(table: Table, increment: DataFrame) -> DataFrame:
    aggregates = aggregate_spend(filter_valid_amounts(increment), "city").withColumn(
        "is_new", lit(True)
    )
    if table.exists():
        existing = table.read().withColumn("is_new", lit(False))
        aggregates = aggregates.unionByName(existing.select(*aggregates.columns))
    merge_state = when(every("is_new"), "inserted").when(some("is_new"), "updated")
    city_totals = aggregates.groupBy("city").agg(
        *merged_measures(), merge_state.otherwise("unchanged").alias("merge_state")
    )
    return with_average_amount(city_totals).select(
        "city", "transaction_count", "total_amount", "average_amount", "merge_state"
    )
