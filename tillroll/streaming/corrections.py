"""City totals updated incrementally from a stream of corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, stack, when
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import lenient_cents, zero_if_null, total_dollars
from tillroll.functions.text import place_key
from tillroll.ingest.corrections import Ledger, effects, latest_changes
from tillroll.operators.cleaning import filter_not_null
from tillroll.operators.spend import aggregate_spend
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize
from tillroll.storage.table import BatchId, Table
from tillroll.streaming.sinks import add_to_stored_totals, start


def corrected_city_totals(
    corrections: DataFrame,
    transactions: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the count and total of `transactions` per city as `corrections` arrive.

    Transactions are deduplicated. Each batch retracts the old contribution of the transactions it
    changes and adds the new one. Old values are looked up in the small `corrected` table under
    `output`. Only a first correction falls back to the `base` ledger, which is written once and
    never shuffled. The totals are committed first: if the job fails before `corrected` is
    committed, the retried batch computes the same changes and updates only that table.
    """
    spark = transactions.sparkSession
    base = Ledger(spark, f"{output}/base")
    base.create(transactions.select(*_contribution_columns()))
    corrected = Table(spark, f"{output}/corrected", key=["txn_id"])
    totals = Table(spark, output)
    totals.replace(
        aggregate_spend(filter_not_null(base.current(), "cents"), "city"),
        BatchId("transactions"),
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        latest = latest_changes(batch_df)
        changelog = materialize(
            effects(
                latest,
                _lookup_current_entries(latest.select("txn_id"), corrected, base),
            )
        )
        city_totals = add_to_stored_totals(
            _compute_city_deltas(changelog), totals, "city"
        )
        totals.replace(city_totals.filter(col("transaction_count") > 0), batch_id)
        corrected.upsert(changelog.select("after.*"), batch_id)

    changes = corrections.select(
        *_contribution_columns(), "changed_at", "change_id", "change_type"
    )
    return start(changes, output, process_batch, every=every)


def _contribution_columns() -> list[Column]:
    return [
        col("txn_id"),
        place_key(col("merchant_city")).alias("city"),
        lenient_cents(col("amount")).alias("cents"),
    ]


def _lookup_current_entries(
    txn_ids: DataFrame, corrected: Table, base: Ledger
) -> DataFrame:
    if not corrected.exists():
        return base.entries_of(txn_ids)
    matched = materialize(
        lookup_join(corrected.read(), txn_ids, ["txn_id"], "left_semi")
    )
    return matched.unionByName(
        base.entries_of(materialize(txn_ids.join(matched, "txn_id", "left_anti")))
    )


def _compute_city_deltas(changelog: DataFrame) -> DataFrame:
    """Compute the net change in count and total per city: `after` entries minus `before` ones."""
    unpivoted = stack(lit(2), *[lit(True), "after"], *[lit(False), "before"])
    is_after = col("is_after")
    cents = col("entry.cents")
    added = when(is_after, cents)
    retracted = when(~is_after, cents)
    return (
        changelog.select(unpivoted.alias("is_after", "entry"))
        .filter(~col("entry.is_void"))
        .groupBy("entry.city")
        .agg(
            (count(added) - count(retracted)).alias("transaction_count"),
            (
                zero_if_null(total_dollars(added))
                - zero_if_null(total_dollars(retracted))
            ).alias("total_amount"),
        )
    )
