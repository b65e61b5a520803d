"""Joins to the category (`mcc`, `description`) and state (`state_code`) dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillroll.functions.labels import fallback_description
from tillroll.plans.joins import lookup_join


def with_category_description(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the `description` of each `mcc`, with a fallback so that it is never null."""
    description = coalesce("description", fallback_description(col("mcc")))
    return lookup_join(rows, _filter_valid_categories(categories), ["mcc"]).withColumn(
        "description", description
    )


def filter_known_mcc(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the rows whose `mcc` is in `categories`. An empty code never matches."""
    return lookup_join(rows, _filter_valid_categories(categories), ["mcc"], "left_semi")


def filter_unknown_mcc(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the rows that `filter_known_mcc` excludes."""
    return lookup_join(rows, _filter_valid_categories(categories), ["mcc"], "left_anti")


def domestic(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Return the rows whose `location` is a US state, renaming that column to `state`."""
    domestic_df = lookup_join(
        rows, _select_state_locations(states), ["location"], "left_semi"
    )
    return domestic_df.withColumnRenamed("location", "state")


def international(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Return rows with a non-state `location` (including territories), renaming it to `country`."""
    non_null_df = rows.filter(col("location").isNotNull())
    international_df = lookup_join(
        non_null_df, _select_state_locations(states), ["location"], "left_anti"
    )
    return international_df.withColumnRenamed("location", "country")


def with_is_domestic(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Add `is_domestic`: whether `location` is a US state, or null if `location` is null."""
    flagged_df = lookup_join(
        rows,
        _select_state_locations(states).withColumn("is_domestic", lit(True)),
        ["location"],
    )
    is_us_state = col("is_domestic").isNotNull()
    return flagged_df.withColumn(
        "is_domestic", when(col("location").isNotNull(), is_us_state)
    )


def _filter_valid_categories(categories: DataFrame) -> DataFrame:
    return categories.filter(col("mcc") != "")


def _select_state_locations(states: DataFrame) -> DataFrame:
    return states.select(col("state_code").alias("location"))
