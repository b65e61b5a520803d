"""Cleaning and normalisation steps shared by all transaction jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillroll.functions.csv_fields import split_fields
from tillroll.functions.money import lenient_cents
from tillroll.functions.text import (
    normalise_mcc,
    is_present,
    null_if_missing,
    place_key,
)
from tillroll.plans.evaluation import with_column_once


def normalise_transactions(transactions: DataFrame) -> DataFrame:
    """Add the normalised grouping keys used by reports. Unused keys are pruned and cost nothing.

    - `city`: trimmed and upper-cased; never null.
    - `location`: the state or country, trimmed and upper-cased; null if empty or a placeholder.
    - `mcc`: trimmed; null if empty or a placeholder.
    - `any_mcc`: trimmed, with empty strings and placeholders kept as codes; never null.
    """
    return transactions.withColumns(
        {
            "city": place_key(col("merchant_city")),
            "location": place_key(col("merchant_state")),
            "any_mcc": normalise_mcc(col("mcc")),
        }
    ).withColumns(
        {
            "location": null_if_missing(col("location")),
            "mcc": null_if_missing(col("any_mcc")),
        }
    )


def filter_with_location(transactions: DataFrame) -> DataFrame:
    """Keep rows that have a state or country and add it as `location`; other columns are unchanged."""
    df = transactions.withColumn("location", place_key(col("merchant_state")))
    return df.filter(is_present(col("location")))


def with_cents(df: DataFrame) -> DataFrame:
    """Parse `amount` leniently into a `cents` column, which is null if parsing fails."""
    return with_column_once(df, "cents", lenient_cents(col("amount")))


def filter_valid_amounts(transactions: DataFrame) -> DataFrame:
    """Return normalised transactions that have a parseable amount, with `cents` added."""
    return normalise_transactions(
        with_cents(transactions).filter(col("cents").isNotNull())
    )


def filter_purchases(transactions: DataFrame) -> DataFrame:
    """Return the `filter_valid_amounts` rows with a positive amount, which excludes refunds."""
    return filter_valid_amounts(transactions).filter(col("cents") > 0)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows predicate pushdown."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def deduplicate_transactions(
    transactions: DataFrame, *columns: str | Column
) -> DataFrame:
    """Return one row per transaction, containing `txn_id` and `columns`.

    Redelivered records are identical in all columns, so this is a plain hash aggregation:
    duplicates are removed map-side, and only the selected columns are shuffled.
    """
    return transactions.select("txn_id", *columns).distinct()


def with_fields(lines: DataFrame) -> DataFrame:
    """Split `line_text` into the array column `fields`."""
    return with_column_once(lines, "fields", split_fields(col("line_text")))


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and split the remaining lines into `fields`."""
    return with_fields(lines.filter(~col("is_header")))
