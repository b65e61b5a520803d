"""Detect bursts of rapid transactions on the same card."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, some, when
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.times import time_bucket
from tillroll.operators.cleaning import filter_not_null, deduplicate_transactions
from tillroll.operators.sessions import (
    assign_events_to_sessions,
    aggregate_time_slots,
    get_period_ranges,
    with_session_start,
)
from tillroll.plans.scratch import materialize
from tillroll.storage.table import BatchId, Table
from tillroll.streaming.sinks import start

INPUT_COLUMNS = ("txn_id", "card_id", "txn_time", "merchant_id")

# The transaction history is partitioned into periods of this length.
_PERIOD = timedelta(weeks=8)


def card_bursts(
    transactions: DataFrame,
    output: str,
    every: str | None = None,
    gap: timedelta = timedelta(minutes=10),
    min_size: int = 3,
) -> StreamingQuery:
    """Maintain a table of card sessions with `min_size` or more transactions at most `gap` apart.

    Transactions are deduplicated. A late one can complete, extend or merge earlier sessions at any
    time, so the full history is kept in the `uses` table under `output`. Each batch processes only
    its own cards in the periods it can affect, and rewrites only the bursts it changes.
    """
    spark = transactions.sparkSession
    bursts = Table(spark, output, key=["card_id", "first_time"])
    history = Table(spark, f"{output}/uses", partition_by=["period"])

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        history.append(batch_df.withColumn("batch", lit(batch_id.number)), batch_id)
        new_events = events = history.last_write()
        slots = _aggregate_card_slots(new_events, batch_id, gap)
        if bursts.exists():
            periods = _find_periods_to_recompute(
                new_events, bursts.read(), gap * max(min_size - 1, 1)
            )
            events = history.read().filter(col("period").isin(periods))
            cards = new_events.select("card_id").distinct()
            slots = _aggregate_card_slots(events, batch_id, gap).join(
                cards, "card_id", "left_semi"
            )
        changed_slots = materialize(_filter_changed_session_slots(slots, gap, min_size))

        # A stored burst that starts inside a session has been merged into that session.
        superseded = changed_slots.filter(col("first_before") > col("session_start"))
        bursts.upsert(
            _aggregate_bursts(
                assign_events_to_sessions(
                    changed_slots, events, "card_id", "txn_time", gap
                ),
                min_size,
            ),
            batch_id,
            deleted=superseded.withColumnRenamed("first_before", "first_time"),
        )

    period = time_bucket(col("txn_time"), _PERIOD).alias("period")
    stream = filter_not_null(transactions, "card_id", "txn_time").select(
        *INPUT_COLUMNS, period
    )
    return start(stream, output, process_batch, every=every)


def _find_periods_to_recompute(
    new_events: DataFrame, bursts: DataFrame, reach: timedelta
) -> set[int]:
    """Return the periods that fully cover every existing session a new event can affect.

    A session too small to be a burst lies within `reach` of any event that affects it. A burst can
    be arbitrarily long, but its time range is stored.
    """
    txn_time = col("txn_time")
    affected = set().union(
        *get_period_ranges(
            new_events, txn_time - lit(reach), txn_time + lit(reach), _PERIOD
        )
    )
    burst_ranges = get_period_ranges(
        bursts, col("first_time"), col("last_time"), _PERIOD
    )
    return affected.union(
        *[periods for periods in burst_ranges if not affected.isdisjoint(periods)]
    )


def _aggregate_card_slots(
    events: DataFrame, batch_id: BatchId, gap: timedelta
) -> DataFrame:
    """Aggregate events by card and time slot.

    Each slot gets a row count, a flag for whether this batch added to it, and its earliest event
    time from previous batches.
    """
    is_new = col("batch") == batch_id.number
    aggregations = (
        count("*").alias("rows"),
        some(is_new).alias("has_new"),
        F.min(when(~is_new, col("txn_time"))).alias("first_before"),
    )
    return aggregate_time_slots(events, "card_id", "txn_time", gap, *aggregations)


def _filter_changed_session_slots(
    slots: DataFrame, gap: timedelta, min_size: int
) -> DataFrame:
    """Keep slots of sessions with a new event and at least `min_size` rows before deduplication."""
    window = Window.partitionBy("card_id", "session_start")
    is_candidate = some("has_new").over(window) & (
        F.sum("rows").over(window) >= min_size
    )
    sessionized = with_session_start(slots, "card_id", gap).withColumn(
        "is_wanted", is_candidate
    )
    return sessionized.filter("is_wanted").select(
        "card_id", "slot", "session_start", "first_before"
    )


def _aggregate_bursts(events: DataFrame, min_size: int) -> DataFrame:
    return (
        deduplicate_transactions(
            events, "card_id", "session_start", "txn_time", "merchant_id"
        )
        .groupBy("card_id", col("session_start").alias("first_time"))
        .agg(
            F.max("txn_time").alias("last_time"),
            count("*").alias("transaction_count"),
            count_distinct("merchant_id").alias("merchant_count"),
        )
        .filter(col("transaction_count") >= min_size)
    )
