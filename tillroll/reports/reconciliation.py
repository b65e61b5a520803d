"""Reconciliation of the `amount_by_city` and `city_statistics` reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillroll.functions.money import TOTAL_TYPE, zero_if_null, total_dollars
from tillroll.functions.text import place_key
from tillroll.operators.cleaning import filter_not_null
from tillroll.operators.exact_sums import exact_totals
from tillroll.plans.scratch import materialize
from tillroll.reports.tallies import AggregationSpec, line_count, compute_aggregations
from tillroll.reports.totals import amount_parts, lenient_amounts, strict_amounts


def reconcile_city_totals(lines_df: DataFrame) -> DataFrame:
    """Break down the difference between `amount_by_city` and `city_statistics` per city.

    `strict_total` sums the first report's rows across all spellings of the city. The second also
    includes the `loose_lines`, whose amounts contain commas or spaces, and rounds each amount
    instead of the sum. So `lenient_total` equals `strict_total + loose_amount + rounding`. Both
    reports exclude the `unreadable_lines`.
    """
    strict_spec = strict_amounts("merchant_city", "merchant_city")
    lenient_spec = lenient_amounts()
    lenient_only_cents = when(col("amount_cents").isNull(), col("cents"))
    lenient_only_measures = {
        "loose_lines": count(lenient_only_cents),
        "loose_amount": total_dollars(lenient_only_cents),
    }
    combined_spec = AggregationSpec(
        keys=strict_spec.keys,
        readings={**strict_spec.readings, **lenient_spec.readings},
        measures={
            **line_count(),
            **strict_spec.measures,
            **lenient_spec.measures,
            **lenient_only_measures,
        },
    )
    aggregated_df = materialize(
        *compute_aggregations(lines_df, [combined_spec], strict=False)
    )
    strict_totals_df = exact_totals(
        amount_parts(aggregated_df, "merchant_city"), "merchant_city"
    )
    raw_city_totals_df = aggregated_df.unionByName(
        strict_totals_df.withColumnRenamed("total_amount", "strict_total"),
        allowMissingColumns=True,
    )

    strict_total, lenient_only_amount, lenient_total = (
        zero_if_null(F.sum(name))
        for name in ("strict_total", "loose_amount", "total_amount")
    )
    return (
        filter_not_null(raw_city_totals_df, "merchant_city")
        .groupBy(place_key(col("merchant_city")).alias("city"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum(col("line_count") - col("transaction_count")).alias(
                "unreadable_lines"
            ),
            F.sum("loose_lines").alias("loose_lines"),
            strict_total.alias("strict_total"),
            lenient_only_amount.alias("loose_amount"),
            (lenient_total - strict_total - lenient_only_amount)
            .cast(TOTAL_TYPE)
            .alias("rounding"),
            lenient_total.alias("lenient_total"),
        )
    )
