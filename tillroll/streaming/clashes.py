"""Alerts for cards that are used in two states or countries within a short time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lag,
    last,
    lit,
    row_number,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import integer_divide
from tillroll.functions.text import ONLINE, place_key
from tillroll.functions.times import time_bucket
from tillroll.operators.cleaning import (
    filter_not_null,
    filter_with_location,
    deduplicate_transactions,
)
from tillroll.operators.sessions import get_period_ranges
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize
from tillroll.plans.sizing import estimate_stored_bytes
from tillroll.storage.table import BatchId, Table
from tillroll.streaming.sinks import start

USE_COLUMNS = ("txn_id", "card_id", "txn_time", "merchant_city", "merchant_state")

# The transaction history is partitioned into periods of this length.
_PERIOD = timedelta(weeks=8)
_TIMESTAMP_RESOLUTION = timedelta(microseconds=1)

# Cards are prefiltered for location changes in spans of this many slots (one day by default).
_SLOTS_PER_SPAN = 24
_CARD_SPAN_KEYS = ("card_id", "span")

# History larger than this multiple of the batch size is first semi-joined to the batch's spans.
_LONG_PAST = 4


def location_clashes(
    transactions: DataFrame,
    output: str,
    every: str | None = None,
    within: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Maintain a table of transactions made at most `within` after the card was used elsewhere.

    Each alert counts the conflicting earlier transactions and identifies the latest. Online
    purchases are excluded and transactions are deduplicated. A late one can create or change later
    alerts, so the full history is kept in the `uses` table under `output`. Each batch recomputes
    alerts only around its own event times, and only for cards with multiple locations in that span.
    """
    spark = transactions.sparkSession
    alerts = Table(spark, output, key=["txn_id"])
    history = Table(spark, f"{output}/uses", partition_by=["period"])
    txn_time = col("txn_time")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # After a restart the history may already contain this batch, which only adds duplicates.
        history_df = history.read() if alerts.exists() else None
        history.append(batch_df, batch_id)
        new_events = history.last_write()
        events = _assign_spans(new_events, within).withColumn(
            "new_slot", time_bucket(txn_time, within)
        )
        if history_df is not None:
            lookback = lit(2 * within)
            lookahead = lit((_SLOTS_PER_SPAN + 1) * within)
            periods = set().union(
                *get_period_ranges(
                    new_events, txn_time - lookback, txn_time + lookahead, _PERIOD
                )
            )
            past_events = _assign_spans(
                history_df.filter(col("period").isin(periods)), within
            )
            if estimate_stored_bytes(history_df) > _LONG_PAST * estimate_stored_bytes(
                new_events
            ):
                affected_spans = materialize(events.select(*_CARD_SPAN_KEYS).distinct())
                past_events = materialize(
                    lookup_join(
                        past_events, affected_spans, _CARD_SPAN_KEYS, "left_semi"
                    )
                )
            events = events.unionByName(past_events, allowMissingColumns=True)
        alerts.upsert(_clashes(_suspect_slots(events, within), within), batch_id)

    is_in_person = place_key(col("merchant_city")) != ONLINE
    in_person = filter_with_location(
        filter_not_null(transactions, "card_id", "txn_time")
    ).filter(is_in_person)
    period = time_bucket(txn_time, _PERIOD).alias("period")
    stream = in_person.select("txn_id", "card_id", "txn_time", "location", period)
    return start(stream, output, process_batch, every=every)


def _slot_to_span(slot: Column) -> Column:
    return integer_divide(slot, _SLOTS_PER_SPAN)


def _assign_spans(uses: DataFrame, within: timedelta) -> DataFrame:
    """Add a `span` column, replicating events in a span's last slot to the next span.

    The overlap gives each span all the events its slots need for their lookback.
    """
    slot = time_bucket(col("txn_time"), within)
    return uses.withColumn(
        "span", explode(sequence(_slot_to_span(slot), _slot_to_span(slot + 1)))
    )


def _suspect_slots(uses: DataFrame, within: timedelta) -> DataFrame:
    """Return the slots where new events (non-null `new_slot`) may create or change an alert.

    A card with a single location in a span has no conflicts there. Aggregating by card and span
    filters out those spans, so their events need not be replicated, deduplicated and sorted.
    """
    candidates = materialize(
        uses.groupBy(*_CARD_SPAN_KEYS)
        .agg(
            (F.min("location") != F.max("location")).alias("has_moved"),
            F.min("new_slot").alias("first_slot"),
            (F.max("new_slot") + 1).alias("last_slot"),
        )
        .filter(col("has_moved") & col("first_slot").isNotNull())
        .drop("has_moved")
    )
    slot = col("slot")
    return (
        _replicate_to_next_slot(
            lookup_join(uses, candidates, _CARD_SPAN_KEYS, "inner"), within
        )
        .filter(_slot_to_span(slot) == col("span"))
        .filter(slot.between(col("first_slot"), col("last_slot")))
    )


def _replicate_to_next_slot(uses: DataFrame, within: timedelta) -> DataFrame:
    """Assign each event to its own time slot and the next.

    Each slot then has every event its own can conflict with, so hot cards can be split by time.
    """
    slot = time_bucket(col("txn_time"), within)
    return uses.withColumn("slot", explode(array(slot, slot + 1)))


def _clashes(slots: DataFrame, within: timedelta) -> DataFrame:
    """Compute alerts for each slot's own events, using window counts instead of a self-join.

    The conflict count is the number of recent events minus those in the same location. The latest
    conflict is the event just before the card's current run of events in that location.
    """
    txn_time = col("txn_time")
    location = col("location")
    lookback_ticks = within // _TIMESTAMP_RESOLUTION

    def count_recent_events(*keys: str) -> Column:
        window = Window.partitionBy("card_id", "slot", *keys)
        expired = window.orderBy("tick").rangeBetween(
            Window.unboundedPreceding, -lookback_ticks - 1
        )
        return row_number().over(window.orderBy("tick", "txn_id")) - count("*").over(
            expired
        )

    slot_window = Window.partitionBy("card_id", "slot").orderBy("tick", "txn_id")
    previous = lag(struct("txn_id", "location")).over(slot_window)
    return (
        deduplicate_transactions(slots, "card_id", "slot", "txn_time", "location")
        .withColumn("tick", time_bucket(txn_time, _TIMESTAMP_RESOLUTION))
        .withColumn("came_from", when(previous["location"] != location, previous))
        .withColumn("came_from", last("came_from", ignorenulls=True).over(slot_window))
        .withColumn(
            "clash_count", count_recent_events() - count_recent_events("location")
        )
        .filter(
            (col("slot") == time_bucket(txn_time, within)) & (col("clash_count") > 0)
        )
        .select(
            "txn_id",
            "card_id",
            "txn_time",
            "location",
            "clash_count",
            col("came_from.txn_id").alias("previous_txn_id"),
            col("came_from.location").alias("previous_location"),
        )
    )
