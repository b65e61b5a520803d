"""Track every version of each transaction (SCD Type 2) so that past results can be audited."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode, lag, lead, lit, sequence, when

from tillroll.functions.money import integer_divide
from tillroll.operators.cleaning import filter_not_null
from tillroll.operators.ordered import with_running_totals
from tillroll.plans.scratch import materialize
from tillroll.storage.buckets import VersionedBucketedTable

_VERSION_COLUMNS = (
    "txn_id",
    "version_no",
    "change_id",
    "action",
    "valid_from",
    "valid_to",
    "is_current",
)
_VERSIONS_PER_PAGE = 1000


class TransactionHistory:
    """A table with one row per source transaction and per change, with all transaction columns.

    A transaction's versions are numbered from 1: the original, then the changes ordered by
    `changed_at` and `change_id`. Each version is valid from its change until the next. Its `action`
    is `original`, `voided` (with null attributes), `inserted` (first version, or after a void) or
    `replaced`. The latest version is flagged `is_current` unless voided. Batches may arrive in any
    order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedBucketedTable(spark, path, "txn_id")

    def create(self, transactions: DataFrame) -> None:
        """Write `transactions` as the original versions, unless the history already exists."""
        if not self.versions.folders:
            null_timestamp = lit(None).cast("timestamp_ntz")
            initial_metadata = {
                "version_no": lit(1),
                "change_id": lit(None).cast("long"),
                "action": lit("original"),
                "valid_from": null_timestamp,
                "valid_to": null_timestamp,
                "is_current": lit(True),
            }
            originals = transactions.dropDuplicates(["txn_id"]).withColumns(
                initial_metadata
            )
            self.versions.write(
                originals.select(*_VERSION_COLUMNS, *_get_attribute_columns(originals))
            )

    def merge(self, changes: DataFrame) -> None:
        """Insert new changes and renumber the versions of the affected transactions.

        New changes are detected from the stored change IDs. The full history is scanned once, and
        only if there are new changes. Unaffected transactions are copied bucket by bucket, without
        a shuffle.
        """
        existing = self.versions.read()
        incoming = materialize(
            _changes_to_versions(changes, _get_attribute_columns(existing))
        )
        txn_ids = incoming.select("txn_id").distinct()
        applied_ids = (
            filter_not_null(existing, "change_id")
            .join(txn_ids, "txn_id", "left_semi")
            .select("change_id")
        )
        new_versions = materialize(
            incoming.join(materialize(applied_ids), "change_id", "anti")
        )

        def rebuild_versions(affected: DataFrame) -> DataFrame:
            versions = affected.select(*new_versions.columns).unionByName(new_versions)
            return _in_sequence(versions).hint("rebalance", "txn_id")

        if not new_versions.isEmpty():
            self.versions.revise(new_versions.select("txn_id"), rebuild_versions)

    def read(self) -> DataFrame:
        """Return all transaction versions."""
        return self.versions.read()


def _get_attribute_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in _VERSION_COLUMNS]


def _changes_to_versions(changes: DataFrame, attribute_columns: list[str]) -> DataFrame:
    is_void = col("change_type") == "void"
    return changes.select(
        "txn_id",
        "change_id",
        when(is_void, "voided").otherwise("replaced").alias("action"),
        col("changed_at").alias("valid_from"),
        *[when(~is_void, col(name)).alias(name) for name in attribute_columns],
    ).distinct()


def _in_sequence(versions: DataFrame) -> DataFrame:
    """Number each transaction's versions and derive `valid_to`, `action` and `is_current`.

    Changes may be skewed toward one transaction, so no step moves all its versions to one task.
    """
    counted = versions.withColumn("count", lit(1))
    ordered = with_running_totals(
        counted, ["txn_id"], ["valid_from", "change_id"], ["count"]
    )
    version_no = col("running_count").cast("int").alias("version_no")
    numbered = ordered.select(*versions.columns, version_no)

    action = col("action")
    is_insert = col("after").isNull() | (col("after") == "voided")
    status_columns = {
        "is_current": col("valid_to").isNull() & (action != "voided"),
        "action": when(action.isin("original", "voided"), action)
        .when(is_insert, "inserted")
        .otherwise("replaced"),
    }
    return (
        _with_adjacent_versions(numbered)
        .withColumns(status_columns)
        .select(*_VERSION_COLUMNS, *_get_attribute_columns(versions))
    )


def _with_adjacent_versions(versions: DataFrame) -> DataFrame:
    """Add the previous version's action as `after` and the next version's start as `valid_to`.

    Each window partition holds one page of a transaction's versions, plus one overlapping version
    on either side. Rows with a null `txn_id` belong to no transaction, so both columns are null.
    """
    version_no = col("version_no")
    has_id = col("txn_id").isNotNull()
    lag_page, page, lead_page = (
        integer_divide(version_no + offset, _VERSIONS_PER_PAGE) for offset in (-1, 0, 1)
    )
    window = Window.partitionBy("txn_id", "_page").orderBy("version_no")
    adjacent_values = {
        "after": when(has_id, lag("action").over(window)),
        "valid_to": when(has_id, lead("valid_from").over(window)),
    }
    return (
        versions.withColumn("_page", explode(sequence(lag_page, lead_page)))
        .withColumns(adjacent_values)
        .filter(col("_page") == page)
        .drop("_page")
    )
