"""Aggregation specs and transformations for the reports that sum or count export lines."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    lit,
    nullif,
    when,
)

from tillroll.functions.csv_fields import get_field_by_name
from tillroll.functions.money import (
    excess_precision_digits,
    lenient_cents,
    rounding_residual,
    strict_cents,
    strict_fractional_part,
    total_dollars,
    overflow_safe_sum,
)
from tillroll.functions.payment import transaction_type
from tillroll.functions.text import is_blank, place_key
from tillroll.operators.cleaning import filter_not_null
from tillroll.operators.exact_sums import PARTIAL_SUM_COLUMNS
from tillroll.operators.spend import merged_measures, with_average_amount
from tillroll.reports.tallies import AggregationSpec, line_count, field_present_check


def strict_amounts(key: str, last_field: str) -> AggregationSpec:
    """Build a spec for lossless partial sums of strictly parsed amounts per `key`."""
    is_valid_or_null = col("amount_cents").isNotNull() | col("amount").isNull()
    checks = field_present_check(last_field) | {"malformed amount": is_valid_or_null}
    return replace(_build_exact_sum_spec(key, "amount"), checks=checks)


def amount_parts(tally: DataFrame, key: str) -> DataFrame:
    """Select the `strict_amounts` partial sums for `exact_totals`, without normalizing the key."""
    return filter_not_null(_parts(tally, key, "amount"), key, "cents_sum")


def named_amounts() -> AggregationSpec:
    """Build a per-city spec like `strict_amounts`, resolving columns by header name.

    Blank lines are skipped, as are files whose header lacks `amount` or `merchant_city`.
    """
    column_names = col("column_names")
    is_included = (
        array_contains(column_names, "amount")
        & array_contains(column_names, "merchant_city")
        & ~is_blank(col("line_text"))
    )

    def get_field_value(name: str) -> Column:
        raw_value = get_field_by_name(col("fields"), column_names, name)
        return nullif(when(col("is_named"), raw_value), lit(""))

    sum_spec = _build_exact_sum_spec("named_city", "named_amount")
    derived_columns = {
        "is_named": is_included,
        "named_city": get_field_value("merchant_city"),
    }
    is_valid_or_null = (
        col("named_amount_cents").isNotNull() | col("named_amount").isNull()
    )
    return AggregationSpec(
        keys=sum_spec.keys,
        readings={
            **derived_columns,
            "named_amount": get_field_value("amount"),
            **sum_spec.readings,
        },
        measures={
            "named_lines": count_if(col("is_named") & is_valid_or_null),
            **sum_spec.measures,
        },
        checks={"malformed value in the column amount": is_valid_or_null},
    )


def named_parts(tally: DataFrame) -> DataFrame:
    """Select the `named_amounts` partial sums for `exact_totals`, keyed by `merchant_city`.

    Lines without a city form their own group, and a city with no amounts has a null total.
    """
    partial_sums_df = _parts(
        tally.filter(col("named_lines") > 0), "named_city", "named_amount"
    )
    return partial_sums_df.withColumnRenamed("named_city", "merchant_city")


def card_uses() -> AggregationSpec:
    """Build a spec that counts lines per raw `use_chip` value, regardless of their amounts."""
    return AggregationSpec(
        ("use_chip",), line_count(), checks=field_present_check("use_chip")
    )


def chip_usage_count(tally: DataFrame) -> DataFrame:
    """Count lines per card entry mode from the `card_uses` aggregation."""
    return (
        filter_not_null(tally, "use_chip")
        .groupBy(transaction_type(col("use_chip")).alias("transaction_type"))
        .agg(F.sum("line_count").alias("transaction_count"))
    )


def lenient_amounts() -> AggregationSpec:
    """Build a spec that counts and sums leniently parsed amounts per raw city.

    Unparseable amounts are skipped even in strict mode.
    """
    cents = col("cents")
    return AggregationSpec(
        keys=("merchant_city",),
        readings={"cents": lenient_cents(col("amount"))},
        measures={
            "transaction_count": count(cents),
            "total_amount": total_dollars(cents),
        },
        checks=field_present_check("merchant_city"),
    )


def city_statistics(tally: DataFrame) -> DataFrame:
    """Compute the count, total and average amount per city from the `lenient_amounts` aggregation."""
    city_totals_df = (
        filter_not_null(tally, "merchant_city", "total_amount")
        .groupBy(place_key(col("merchant_city")).alias("city"))
        .agg(*merged_measures())
    )
    return with_average_amount(city_totals_df)


def _build_exact_sum_spec(key: str, amount_col: str) -> AggregationSpec:
    """Build a spec for the `PARTIAL_SUM_COLUMNS` of `amount_col`, prefixed with its name."""
    cents = col(f"{amount_col}_cents")
    fractional_part = col(f"{amount_col}_decimals")
    return AggregationSpec(
        keys=(key, f"{amount_col}_fine_digits"),
        readings={
            f"{amount_col}_cents": strict_cents(col(amount_col)),
            f"{amount_col}_decimals": strict_fractional_part(col(amount_col), cents),
            f"{amount_col}_slivers": rounding_residual(fractional_part),
            f"{amount_col}_fine_digits": excess_precision_digits(fractional_part),
        },
        measures={
            f"{amount_col}_amount_count": count(cents),
            f"{amount_col}_cents_sum": overflow_safe_sum(cents),
            f"{amount_col}_sliver_sum": overflow_safe_sum(col(f"{amount_col}_slivers")),
        },
    )


def _parts(tally: DataFrame, key: str, amount_col: str) -> DataFrame:
    return tally.select(
        key, *[col(f"{amount_col}_{name}").alias(name) for name in PARTIAL_SUM_COLUMNS]
    )
