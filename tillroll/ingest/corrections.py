"""Upsert corrections (replacements, voids and missing rows) into a stored transaction table.

The change with the latest `changed_at` takes precedence, with ties broken by highest `change_id`.
An *entry* is a transaction together with the last change applied to it. Voided transactions are
kept as tombstones, so a late-arriving older change cannot restore them. Merges are therefore
idempotent and order-independent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from tillroll.operators.ranking import top_k_per_group
from tillroll.plans.scratch import materialize
from tillroll.storage.buckets import VersionedBucketedTable

_CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")

# Maximum number of IDs to push down to the scan for bucket pruning and row group skipping.
_MAX_FILTER_IDS = 1000


class Ledger:
    """A table with one entry per transaction, bucketed and sorted by `txn_id`.

    Reads are plain scans. A merge shuffles only the changes and writes a new table version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedBucketedTable(spark, path, "txn_id")

    def create(self, transactions: DataFrame) -> None:
        """Initialise the ledger from the uncorrected `transactions`, unless it already exists."""
        if not self.versions.folders:
            initial_metadata = {
                "changed_at": lit(None).cast("timestamp_ntz"),
                "change_id": lit(None).cast("long"),
                "is_void": lit(False),
                "origin": lit("original"),
            }
            self.versions.write(
                transactions.dropDuplicates(["txn_id"]).withColumns(initial_metadata)
            )

    def merge(self, changes: DataFrame) -> None:
        """Upsert `changes`. Skip the write if the IDs and change metadata show that none is new."""
        latest = latest_changes(changes)
        entries = self.versions.read()
        if not effects(latest, entries).isEmpty():
            self.versions.write(merged(latest, entries))

    def entries_of(self, ids: DataFrame) -> DataFrame:
        """Return the entries whose `txn_id` is in the materialized `ids` DataFrame."""
        id_rows = ids.take(_MAX_FILTER_IDS + 1)
        if len(id_rows) <= _MAX_FILTER_IDS:
            return self.versions.read().filter(
                col("txn_id").isin([row.txn_id for row in id_rows])
            )
        return self.versions.read().join(ids, "txn_id", "left_semi")

    def current(self) -> DataFrame:
        """Return the non-voided transactions with their `origin`: original, replaced or inserted."""
        return (
            self.versions.read()
            .filter(~col("is_void"))
            .drop("is_void", *_CHANGE_ORDER_COLUMNS)
        )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Select the latest change for each transaction and materialize the result."""
    return materialize(
        top_k_per_group(
            changes, ["txn_id"], [desc(name) for name in _CHANGE_ORDER_COLUMNS], 1
        )
    )


def effects(winners: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the `before` (null for inserts) and `after` images of each change that takes effect."""
    return (
        _join_changes_to_entries(winners, entries, "left")
        .filter("is_news")
        .select("before", "after")
    )


def merged(winners: DataFrame, entries: DataFrame) -> DataFrame:
    """Return all entries after upserting `winners`, the latest change for each transaction."""
    current_entry = when(col("is_news"), col("after")).otherwise(col("before"))
    return (
        _join_changes_to_entries(winners, entries, "full")
        .select(current_entry.alias("entry"))
        .select("entry.*")
    )


def _join_changes_to_entries(
    winners: DataFrame, entries: DataFrame, how: str
) -> DataFrame:
    """Join changes to entries on `txn_id`. The key is unique on both sides, so there is no skew."""
    existing = entries.select(
        "txn_id",
        struct("*").alias("before"),
        struct(*_CHANGE_ORDER_COLUMNS).alias("last_change"),
    )
    is_newer = coalesce(struct(*_CHANGE_ORDER_COLUMNS) > col("last_change"), lit(True))
    origin = when(col("before.origin") != "inserted", "replaced").otherwise("inserted")
    return (
        winners.join(existing, "txn_id", how)
        .withColumns({"is_void": col("change_type") == "void", "origin": origin})
        .withColumn("is_news", col("change_id").isNotNull() & is_newer)
        .select("is_news", "before", struct(*entries.columns).alias("after"))
    )
