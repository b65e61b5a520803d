"""Data quality issues in the transaction table and their impact on the reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, length, lit, upper, when

from tillroll.functions.labels import fallback_description
from tillroll.functions.money import (
    TOTAL_TYPE,
    cents_to_dollars,
    lenient_cents,
    strict_cents,
)
from tillroll.functions.payment import transaction_type
from tillroll.functions.text import PLACEHOLDERS, normalise_mcc, place_key, trimmed
from tillroll.operators.cleaning import filter_not_null
from tillroll.operators.dimensions import filter_unknown_mcc
from tillroll.operators.ranking import most_frequent

REPORTED_COLUMNS = ("amount", "use_chip", "merchant_city", "merchant_state", "mcc")


def repeated_transactions(transactions: DataFrame) -> DataFrame:
    """Find duplicate transactions and the excess amount that the duplicates add."""
    copies = col("copies")
    excess = cents_to_dollars(lenient_cents(col("amount"))) * (copies - 1)
    return (
        transactions.groupBy("txn_id", "client_id", "merchant_city", "amount")
        .agg(F.count("*").alias("copies"))
        .filter(copies > 1)
        .select(
            "txn_id",
            "copies",
            "client_id",
            place_key(col("merchant_city")).alias("city"),
            excess.cast(TOTAL_TYPE).alias("excess_amount"),
        )
    )


def column_quality_profile(
    df: DataFrame, columns: Sequence[str] = REPORTED_COLUMNS
) -> DataFrame:
    """Profile string `columns` for nulls, blanks, placeholders, padding and cardinality.

    The input is scanned once. Rows are first counted by value, so each distinct value is checked
    only once.
    """
    value = col("value")
    count = col("row_count")
    key = col("key")
    value_counts = _count_rows_by(
        df.unpivot([], columns, "column_name", "value"), "column_name", "value"
    )
    # Ensure that an empty table still produces a row of zero counts for each column.
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("row_count")
    )
    key_stats = (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name", upper(trimmed(value)).alias("key"))
        .agg(
            F.sum(count).alias("row_count"),
            _count_rows_where((trimmed(value) != "") & (trimmed(value) != value)).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
    return key_stats.groupBy("column_name").agg(
        F.sum(count).alias("row_count"),
        _count_rows_where(key.isNull()).alias("null_count"),
        _count_rows_where(key == "").alias("blank_count"),
        _count_rows_where(key.isin(*PLACEHOLDERS)).alias("placeholder_count"),
        F.sum("padded_count").alias("padded_count"),
        F.sum("distinct_count").alias("distinct_count"),
        F.count(key).alias("normalised_count"),
        F.max("max_length").alias("max_length"),
    )


def amount_to_cents(transactions: DataFrame) -> DataFrame:
    """Leniently parse each distinct amount to `cents` and flag whether strict parsing succeeds."""
    amount = col("amount")
    return _count_rows_by(transactions, "amount").withColumns(
        {"cents": lenient_cents(amount), "strict_ok": strict_cents(amount).isNotNull()}
    )


def use_chip_classes(transactions: DataFrame) -> DataFrame:
    """Map each distinct `use_chip` value to the transaction type that it is reported under."""
    return _count_rows_by(transactions, "use_chip").select(
        "use_chip",
        transaction_type(col("use_chip")).alias("transaction_type"),
        "row_count",
    )


def city_spellings(transactions: DataFrame) -> DataFrame:
    """Find cities with multiple case or padding variants, and the most frequent spelling."""
    spelling = col("merchant_city")
    count = col("row_count")
    return (
        _count_rows_by(filter_not_null(transactions, "merchant_city"), "merchant_city")
        .groupBy(place_key(spelling).alias("city"))
        .agg(
            F.count("*").alias("spelling_count"),
            F.sum(count).alias("transaction_count"),
            most_frequent(spelling, count).alias("main_spelling"),
            (F.sum(count) - F.max(count)).alias("other_count"),
        )
        .filter(col("spelling_count") > 1)
    )


def unknown_categories(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Find MCCs missing from the category table, with counts and first and last seen times."""
    normalised = transactions.withColumn("mcc", normalise_mcc(col("mcc")))
    return (
        filter_unknown_mcc(normalised, categories)
        .groupBy("mcc")
        .agg(
            fallback_description(col("mcc")).alias("description"),
            F.count("*").alias("transaction_count"),
            count_distinct("merchant_id").alias("merchant_count"),
            F.min("txn_time").alias("first_seen"),
            F.max("txn_time").alias("last_seen"),
        )
    )


def _count_rows_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("row_count")).otherwise(0))
