"""Streaming jobs that distinguish on-time transactions from those posted late."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_diff,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import zero_if_null, total_dollars
from tillroll.functions.times import day_of, month_of
from tillroll.operators.cleaning import (
    filter_not_null,
    deduplicate_transactions,
    with_cents,
)
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize
from tillroll.plans.sizing import materialize_if_large
from tillroll.storage.table import BatchId, Table
from tillroll.streaming.sinks import add_to_stored_totals, start

LATE_FOLDER = "late"


def daily_close(
    transactions: DataFrame, output: str, every: str | None = None, grace_days: int = 3
) -> StreamingQuery:
    """Maintain daily totals that close after `grace_days`, with late postings totaled separately.

    Lateness is based on `posted_at` rather than arrival time, so a replay gives the same totals.
    The late rows are also appended to the `late` table under `output`.
    """
    spark = transactions.sparkSession
    totals = Table(spark, output)
    late_table = Table(spark, f"{output}/{LATE_FOLDER}")
    delay_days = date_diff(day_of(col("posted_at")), day_of(col("txn_time")))
    is_late = coalesce(delay_days > grace_days, lit(False))
    on_time_cents = when(~is_late, col("cents"))
    late_cents = when(is_late, col("cents"))

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        late_table.append(batch_df.filter(is_late).drop("cents"), batch_id)
        daily_totals = batch_df.groupBy(day_of(col("txn_time")).alias("txn_date")).agg(
            count(on_time_cents).alias("transaction_count"),
            zero_if_null(total_dollars(on_time_cents)).alias("total_amount"),
            count(late_cents).alias("late_count"),
            zero_if_null(total_dollars(late_cents)).alias("late_amount"),
        )
        totals.replace(add_to_stored_totals(daily_totals, totals, "txn_date"), batch_id)

    return start(
        filter_not_null(with_cents(transactions), "txn_time", "cents"),
        output,
        process_batch,
        every=every,
    )


def ingest_once(
    transactions: DataFrame,
    output: str,
    every: str | None = None,
    allowed_delay: timedelta = timedelta(hours=72),
) -> StreamingQuery:
    """Append each transaction exactly once, even if redelivered, with an `is_late` flag.

    Batches are deduplicated against the output table, so there is no unbounded streaming state.
    A duplicate has the same `posted_at` as its original, so each batch checks only the IDs stored
    for the months in which its own rows were posted.
    """
    table = Table(transactions.sparkSession, output, partition_by=["posted_month"])
    is_late = col("posted_at") - col("txn_time") > lit(allowed_delay)
    derived_columns = {
        "is_late": coalesce(is_late, lit(False)),
        "posted_month": month_of(col("posted_at")),
    }

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.exists():
            incoming_ids = materialize(
                deduplicate_transactions(batch_df, "posted_month")
            )
            stored_ids = (
                table.read()
                .filter(_build_pruning_filter(incoming_ids))
                .select("txn_id")
            )
            seen_ids = materialize_if_large(
                stored_ids.join(incoming_ids, "txn_id", "left_semi")
            )
            batch_df = lookup_join(batch_df, seen_ids, ["txn_id"], "left_anti")
        table.append(batch_df.distinct(), batch_id)

    return start(
        transactions.withColumns(derived_columns), output, process_batch, every=every
    )


def _build_pruning_filter(df: DataFrame) -> Column:
    """Build a filter that prunes partitions and row groups that cannot hold duplicates of `df`."""
    month = col("posted_month")
    months, min_id, max_id = df.agg(
        collect_set(month.cast("string")), F.min("txn_id"), F.max("txn_id")
    ).first()
    partition_filter = month.isNull() | month.cast("string").isin(months)
    return partition_filter & col("txn_id").between(min_id, max_id)
