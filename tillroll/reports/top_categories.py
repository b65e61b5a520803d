"""Reports on the most frequent merchant categories per city, state or country."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_distinct,
    sort_array,
    struct,
)

from tillroll.functions.labels import rank_label
from tillroll.functions.text import normalise_mcc, is_present, location_key, place_key
from tillroll.operators.cleaning import filter_not_null
from tillroll.operators.dimensions import with_category_description
from tillroll.operators.ranking import with_category_ranks
from tillroll.reports.tallies import AggregationSpec, line_count, field_present_check


def city_codes() -> AggregationSpec:
    """Build a spec that counts lines per raw city and merchant category code (MCC)."""
    return AggregationSpec(
        ("merchant_city", "mcc"), line_count(), checks=field_present_check("mcc")
    )


def location_codes() -> AggregationSpec:
    """Build a spec that counts lines per raw state or country and MCC.

    Lines with too few fields are skipped even in strict mode.
    """
    return AggregationSpec(("merchant_state", "mcc"), line_count())


def counts_by_city(tally: DataFrame) -> DataFrame:
    """Count lines per `city` and `mcc`, treating empty strings and placeholders as valid values."""
    return _count_categories_by(tally, place_key(col("merchant_city")).alias("city"))


def counts_by_location(tally: DataFrame) -> DataFrame:
    """Count lines per `location` and `mcc`, excluding those with a missing MCC."""
    counts = _count_categories_by(
        tally, location_key(col("merchant_state")).alias("location")
    )
    return counts.filter(is_present(col("mcc")))


def top_category_lines(
    counts: DataFrame, categories: DataFrame, place: str, k: int = 3
) -> DataFrame:
    """Return the top `k` `categories` as one string and the total `transaction_count` per `place`."""
    top_k_df = with_category_ranks(counts, place).filter(col("category_rank") <= k)
    label = rank_label(
        *map(col, ("category_rank", "mcc", "description", "transaction_count"))
    )
    labels = sort_array(collect_list(struct("category_rank", label.alias("label"))))
    return (
        with_category_description(top_k_df, categories)
        .groupBy(place)
        .agg(
            array_join(labels["label"], " | ").alias("categories"),
            F.max("group_total").alias("transaction_count"),
        )
    )


def overall_categories(counts: DataFrame, place: str) -> DataFrame:
    """Return one row with the number of distinct `place` values and MCCs in `counts`."""
    return counts.agg(
        count_distinct(place).alias(f"{place}_count"),
        count_distinct("mcc").alias("category_count"),
    )


def _count_categories_by(tally: DataFrame, place: Column) -> DataFrame:
    return (
        filter_not_null(tally, "mcc")
        .groupBy(place, normalise_mcc(col("mcc")).alias("mcc"))
        .agg(F.sum("line_count").alias("transaction_count"))
    )
