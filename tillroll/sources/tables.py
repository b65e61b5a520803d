"""The card issuer's Parquet tables, read with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.lines import read_table_lines

_TRANSACTION_DETAILS_SCHEMA = (
    "txn_time timestamp_ntz, client_id bigint, card_id bigint, amount string, use_chip string, "
    "merchant_id bigint, merchant_city string, merchant_state string, zip string, mcc string, "
    "error_text string, posted_at timestamp_ntz"
)

SCHEMAS = {
    "card_transactions": f"txn_id bigint, {_TRANSACTION_DETAILS_SCHEMA}",
    "transaction_lines": "file_name string, line_no bigint, line_text string",
    "transaction_corrections": (
        "change_id bigint, txn_id bigint, changed_at timestamp_ntz, change_type string, "
        + _TRANSACTION_DETAILS_SCHEMA
    ),
    "fraud_labels": "txn_id bigint, is_fraud int",
    "mcc_dim": "mcc string, description string",
    "us_states": "state_code string",
}


@dataclass(frozen=True)
class Tables:
    """A data directory in which each table is a file or directory named `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the table `name`."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the table `name` without applying any transformations."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @property
    def transactions(self) -> DataFrame:
        """Transactions with raw string fields. Rows that share a `txn_id` are duplicates."""
        return self.read("card_transactions")

    @property
    def lines(self) -> DataFrame:
        """The lines of the CSV exports; see `tillroll.sources.lines`."""
        return read_table_lines(self.read("transaction_lines"))

    @property
    def corrections(self) -> DataFrame:
        """Change records that update, insert or void transactions."""
        return self.read("transaction_corrections")

    @property
    def fraud_labels(self) -> DataFrame:
        """Fraud labels, at most one per transaction."""
        return self.read("fraud_labels")

    @property
    def categories(self) -> DataFrame:
        """Dimension table with one description per merchant category code."""
        return self.read("mcc_dim")

    @property
    def states(self) -> DataFrame:
        """State codes that identify domestic locations."""
        return self.read("us_states")
