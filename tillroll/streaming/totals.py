"""Streaming counts and totals.

Spark keeps one state row per group and performs partial aggregation before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.csv_fields import get_field_by_position
from tillroll.functions.payment import transaction_type
from tillroll.functions.text import normalise_mcc, is_present, place_key
from tillroll.functions.times import day_of
from tillroll.operators.cleaning import (
    filter_not_null,
    filter_with_location,
    with_cents,
    with_fields,
)
from tillroll.operators.dimensions import with_category_description, domestic
from tillroll.operators.ranking import with_category_ranks, count_by
from tillroll.operators.spend import aggregate_spend, with_average_amount
from tillroll.plans.scratch import materialize
from tillroll.storage.table import BatchId, Table
from tillroll.streaming.sinks import start_aggregate, upsert_changes


def amount_by_client(
    transactions: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a running transaction count and total amount per client.

    Rows with a null `client_id` form a single group.
    """
    spend_df = aggregate_spend(
        filter_not_null(with_cents(transactions), "cents"), "client_id"
    )
    return upsert_changes(spend_df, output, ["client_id"], every)


def city_statistics(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain spend statistics per city from a stream of CSV lines.

    Header rows need no special handling: their amount fails to parse, so they are filtered out.
    """
    fields_df = with_fields(lines).select(
        *[
            get_field_by_position(col("fields"), name).alias(name)
            for name in ("amount", "merchant_city")
        ]
    )
    valid_df = filter_not_null(with_cents(fields_df), "merchant_city", "cents")
    stats_df = with_average_amount(
        aggregate_spend(valid_df, place_key(col("merchant_city")).alias("city"))
    )
    return upsert_changes(stats_df, output, ["city"], every)


def chip_usage(
    transactions: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain running counts by transaction date and type."""
    counts_df = count_by(
        filter_not_null(transactions, "txn_time"),
        day_of(col("txn_time")).alias("txn_date"),
        transaction_type(col("use_chip")).alias("transaction_type"),
    )
    return upsert_changes(counts_df, output, ["txn_date", "transaction_type"], every)


def weekly_location_spend(
    transactions: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain spend per location over seven-day windows that slide by one day."""
    valid_df = filter_not_null(
        with_cents(filter_with_location(transactions)), "txn_time", "cents"
    )
    weekly_df = aggregate_spend(
        valid_df, "location", window("txn_time", "7 days", "1 day")
    ).select(
        "location",
        day_of(col("window.start")).alias("window_start"),
        "transaction_count",
        "total_amount",
    )
    return upsert_changes(weekly_df, output, ["location", "window_start"], every)


def top_categories_by_state(
    transactions: DataFrame,
    categories: DataFrame,
    states: DataFrame,
    output: str,
    every: str | None = None,
    k: int = 3,
) -> StreamingQuery:
    """Maintain the top `k` categories by transaction count for each US state.

    Each micro-batch overwrites the table with a ranking computed from the running counts, so a
    category that drops out of the top `k` leaves no stale row.
    """
    table = Table(transactions.sparkSession, output)

    def write_ranking(batch_df: DataFrame, batch_id: BatchId) -> None:
        ranked_df = with_category_ranks(
            domestic(materialize(batch_df), states), "state"
        )
        top_df = with_category_description(
            ranked_df.filter(col("category_rank") <= k), categories
        )
        columns = ["state", "category_rank", "mcc", "description", "transaction_count"]
        table.replace(top_df.select(*columns), batch_id)

    normalised_df = filter_with_location(transactions).withColumn(
        "mcc", normalise_mcc(col("mcc"))
    )
    counts_df = count_by(
        normalised_df.filter(is_present(col("mcc"))), "location", "mcc"
    )
    return start_aggregate(counts_df, table, write_ranking, "complete", every)
