"""Load CSV exports into a typed table idempotently."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, nullif, when, xxhash64

from tillroll.functions.csv_fields import as_id, as_time, get_field_by_position
from tillroll.functions.money import cents_to_dollars
from tillroll.functions.text import trimmed
from tillroll.ingest.audit import LOOSE_AMOUNT, validate_lines
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize
from tillroll.storage.table import Table

_PARSERS = {"txn_id": as_id, "txn_time": as_time, "client_id": as_id}
_TEXT_COLUMNS = ("use_chip", "merchant_city", "merchant_state", "mcc")


class ExportConflictError(OSError):
    """An incoming line differs from the one loaded with the same file name and line number."""


class LoadedExports:
    """A table of typed transactions, quarantined lines and receipts for previous loads.

    All three are partitions of one table, so a load parses each line once and commits atomically.
    A receipt records the count and checksum of a file's loaded lines. Each load carries the
    receipts forward, so previously loaded lines are read only for files whose contents changed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, partition_by=["section"])

    def load(self, lines: DataFrame) -> None:
        """Append the numbered `lines` that are not yet loaded, regardless of arrival order.

        If any line conflicts with a loaded line, raise `ExportConflictError` and write nothing.
        """
        receipt_columns = {
            "lines": lit(1).cast("long"),
            "digest": xxhash64("line_no", "line_text"),
        }
        lines = lines.filter(~col("is_header")).withColumns(receipt_columns)
        if not self._table.exists():
            self._table.append(_parse_and_route_lines(lines))
            return

        receipts = materialize(_build_load_receipts(self._table.last_write()))
        loaded_files = receipts.select("file_name")
        new_lines = lookup_join(lines, loaded_files, ["file_name"], "left_anti")
        changed_files = materialize(
            loaded_files.join(
                _build_load_receipts(lines).subtract(receipts), "file_name", "semi"
            )
        )
        if not changed_files.isEmpty():
            new_lines = new_lines.unionByName(self._not_loaded(lines, changed_files))
        prior_receipts = receipts.withColumn("section", lit("receipts"))
        self._table.append(
            _parse_and_route_lines(new_lines).unionByName(
                prior_receipts, allowMissingColumns=True
            )
        )

    def transactions(self) -> DataFrame:
        """Return complete records with a valid amount. Unparseable IDs and timestamps are null."""
        columns = ["file_name", "line_no", *_PARSERS, "amount", *_TEXT_COLUMNS]
        return self._section("transactions").select(*columns)

    def quarantine(self) -> DataFrame:
        """Return the quarantined data lines with their source location and rejection reason."""
        return self._section("quarantine").select(
            "file_name", "line_no", "reason", "line_text"
        )

    def _section(self, name: str) -> DataFrame:
        return self._table.read().filter(col("section") == name)

    def _not_loaded(self, lines: DataFrame, file_names: DataFrame) -> DataFrame:
        join_keys = ["file_name", "line_no"]
        existing = self._table.read().filter(col("section") != "receipts")
        loaded_digests = lookup_join(
            existing.select(*join_keys, "digest"),
            file_names,
            ["file_name"],
            "left_semi",
        )
        unmatched = materialize(
            lookup_join(lines, file_names, ["file_name"], "left_semi")
            .join(
                loaded_digests.withColumnRenamed("digest", "loaded"), join_keys, "left"
            )
            .filter(~col("loaded").eqNullSafe(col("digest")))
        )
        if conflict := unmatched.filter(col("loaded").isNotNull()).first():
            raise ExportConflictError(
                f"{conflict.file_name}: line {conflict.line_no} differs from the one loaded before"
            )
        return unmatched.drop("loaded")


def _build_load_receipts(df: DataFrame) -> DataFrame:
    aggregations = F.sum("lines").alias("lines"), bit_xor("digest").alias("digest")
    return df.groupBy("file_name").agg(*aggregations)


def _parse_and_route_lines(lines: DataFrame) -> DataFrame:
    def get_field(name: str) -> Column:
        return get_field_by_position(col("fields"), name)

    is_quarantined = col("reason") != LOOSE_AMOUNT
    return (
        validate_lines(lines)
        .withColumns({name: get_field(name) for name in (*_PARSERS, *_TEXT_COLUMNS)})
        .withColumns({name: trimmed(col(name)) for name in _PARSERS})
        .select(
            "file_name",
            "line_no",
            "lines",
            "digest",
            *[parse(col(name)).alias(name) for name, parse in _PARSERS.items()],
            cents_to_dollars(col("cents")).alias("amount"),
            *[nullif(name, lit("")).alias(name) for name in _TEXT_COLUMNS],
            "reason",
            when(is_quarantined, col("line_text")).alias("line_text"),
            when(is_quarantined, "quarantine")
            .otherwise("transactions")
            .alias("section"),
        )
    )
