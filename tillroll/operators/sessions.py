"""Sessionization: consecutive events share a session if they are at most a given gap apart.

Time is bucketed into slots as wide as the gap. Events in one slot always share a session, so
sessions are built from slots instead of events. Even for a hot key, events are aggregated before
the shuffle, and its window partition holds at most one row per time slot.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when

from tillroll.functions.times import time_bucket
from tillroll.plans.joins import lookup_join


def aggregate_time_slots(
    events: DataFrame, key: str, time_col: str, gap: timedelta, *measures: Column
) -> DataFrame:
    """Aggregate events per `key` and `slot` into their `first` and `last` time and `measures`."""
    return events.groupBy(key, time_bucket(col(time_col), gap).alias("slot")).agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last"), *measures
    )


def with_session_start(slots: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add each slot's `session_start` time to the output of `aggregate_time_slots`."""
    slot_window = Window.partitionBy(key).orderBy("slot")
    is_same_session = col("first") - lag("last").over(slot_window) <= lit(gap)
    new_session_start = when(is_same_session, None).otherwise(col("first"))
    return slots.withColumn("session_start", F.max(new_session_start).over(slot_window))


def assign_events_to_sessions(
    slots: DataFrame, events: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Return the `events` that fall in the materialized `slots`, each with its `session_start`."""
    slotted_events = events.withColumn("slot", time_bucket(col(time_col), gap))
    session_starts = slots.select(key, "slot", "session_start")
    return lookup_join(slotted_events, session_starts, [key, "slot"], "inner").drop(
        "slot"
    )


def get_period_ranges(
    df: DataFrame, start_time: Column, end_time: Column, period: timedelta
) -> list[range]:
    """Collect the distinct period ranges that rows span. The date range bounds the result size."""
    bounds = (
        df.select(time_bucket(start_time, period), time_bucket(end_time, period))
        .distinct()
        .collect()
    )
    return [range(low, high + 1) for low, high in bounds]
