"""Ingest jobs that run against a data directory.

Jobs that write data do so under `output` (by default, a new directory in the shared scratch space)
and return the stored data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.ingest import audit, publish
from tillroll.ingest.corrections import Ledger
from tillroll.ingest.history import TransactionHistory
from tillroll.ingest.increments import merge_statistics_since
from tillroll.ingest.load import LoadedExports
from tillroll.plans.scratch import new_scratch_folder
from tillroll.sources.tables import Tables
from tillroll.storage import published


def load_transactions(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Load the exports into a typed table and quarantine invalid lines."""
    exports = LoadedExports(spark, output or new_scratch_folder(spark))
    exports.load(Tables(spark, data_dir).lines)
    return exports.transactions()


def rejected_lines(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Quarantine export lines that fail any report's validation, with the rejection reason."""
    rejected = audit.rejected_lines(Tables(spark, data_dir).lines)
    return published.publish(rejected, output or new_scratch_folder(spark))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count header, blank, short, duplicate and quoted-comma lines in each export file."""
    return audit.audit_files(Tables(spark, data_dir).lines)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every export column from all its values."""
    return audit.infer_schema(Tables(spark, data_dir).lines)


def clean_transactions(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Publish cleaned, deduplicated transactions."""
    tables = Tables(spark, data_dir)
    cleaned = publish.clean_transactions(
        tables.transactions, tables.categories, tables.states
    )
    return published.publish(cleaned, output or new_scratch_folder(spark))


def export_by_location(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Export CSV partitioned by state or country, then read it back to compute control totals."""
    transactions = Tables(spark, data_dir).transactions
    exported = publish.export_by_location(
        transactions, output or new_scratch_folder(spark)
    )
    return publish.export_control_totals(exported)


def route_by_location(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Route transactions to domestic, international and rejected partitions."""
    tables = Tables(spark, data_dir)
    path = output or new_scratch_folder(spark)
    routed = publish.route_by_location(tables.transactions, tables.states, path)
    return routed.select("txn_id", "route", "location", "mcc")


def publish_protected_spend(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Publish category spend by location, rolling up or suppressing groups of under ten clients."""
    groups = publish.protected_spend(Tables(spark, data_dir).transactions)
    return published.publish(groups, output or new_scratch_folder(spark))


def upsert_corrections(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Upsert corrections into the transaction ledger, creating it first if it does not exist."""
    tables = Tables(spark, data_dir)
    ledger = Ledger(spark, output or new_scratch_folder(spark))
    ledger.create(tables.transactions)
    ledger.merge(tables.corrections)
    return ledger.current().drop(
        "card_id", "merchant_id", "zip", "error_text", "posted_at"
    )


def transaction_history(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Merge corrections into the stored transaction version history."""
    tables = Tables(spark, data_dir)
    history = TransactionHistory(spark, output or new_scratch_folder(spark))
    history.create(tables.transactions)
    history.merge(tables.corrections)
    return history.read().drop(
        "card_id",
        "use_chip",
        "merchant_id",
        "merchant_state",
        "zip",
        "error_text",
        "posted_at",
    )


def merge_city_statistics(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    cutoff: date = date(2024, 12, 1),
) -> DataFrame:
    """Store city statistics for rows posted before `cutoff`, then merge the rest incrementally."""
    transactions = Tables(spark, data_dir).transactions
    return merge_statistics_since(
        transactions, cutoff, output or new_scratch_folder(spark)
    )
