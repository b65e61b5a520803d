"""Sigma clipping: iteratively remove outliers that are far from their group's mean."""

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, pandas_udf, shiftright

from tillroll.plans.evaluation import with_column_once
from tillroll.plans.joins import prepare_lookup_join
from tillroll.plans.scratch import materialize

_HALF_BITS = 32
_PASSES_PER_CHECKPOINT = 5


def sigma_clip(
    df: DataFrame, key: str, value_col: str, sigmas: int, max_passes: int
) -> DataFrame:
    """Return each distinct integer `value_col` per `key`, with its count (`copies`) and `is_kept`.

    Each pass drops values more than `sigmas` population standard deviations from the mean of the
    remaining values. These always form a range, so a pass only tightens a lower and an upper bound
    per key, and it scans a histogram of distinct values instead of the input rows.
    """
    histogram = materialize(df.groupBy(key, value_col).agg(count("*").alias("copies")))
    value = col(value_col)
    moments = _moment_aggregates(value, col("copies"))
    next_bounds = _next_clip_bounds(sigmas)
    is_within_bounds = value.between(col("limits.low"), col("limits.high"))

    def compute_bounds(inliers: DataFrame) -> DataFrame:
        return with_column_once(
            inliers.groupBy(key).agg(*moments), "limits", next_bounds
        )[key, "limits"]

    bounds = materialize(compute_bounds(histogram))
    join_histogram = prepare_lookup_join(histogram, bounds, [key], "inner")
    for passes_done in range(1, max_passes):
        if passes_done % _PASSES_PER_CHECKPOINT == 0:
            bounds = materialize(bounds)
            if bounds.where("limits.narrowed").isEmpty():
                break
        bounds = compute_bounds(join_histogram(bounds).where(is_within_bounds))
    return join_histogram(bounds).withColumn("is_kept", is_within_bounds).drop("limits")


def _moment_aggregates(value: Column, frequency: Column) -> list[Column]:
    """Build aggregates for the min, max and exact count, sum and sum of squares.

    Squares of 64-bit values would overflow a decimal, so they are summed in three parts.
    """
    high_bits = shiftright(value, _HALF_BITS).cast("decimal(10,0)")
    low_bits = value.bitwiseAND(2**_HALF_BITS - 1).cast("decimal(10,0)")
    terms = [
        lit(1),
        value.cast("decimal(19,0)"),
        high_bits * high_bits,
        high_bits * low_bits,
        low_bits * low_bits,
    ]
    sums = [F.sum(term * frequency).cast("string") for term in terms]
    return [
        F.min(value).alias("least"),
        F.max(value).alias("most"),
        array(*sums).alias("sums"),
    ]


def _next_clip_bounds(sigmas: int) -> Column:
    """Compute each key's clipping bounds for the next pass.

    Values can fall exactly on a bound (at 3 sigma, whenever one in ten differs from the rest), so
    this uses Python's arbitrary-precision integers. The UDF processes only one row per key.
    """

    def compute_group_bounds(
        min_value: int, max_value: int, sums: list[str]
    ) -> tuple[int, int, bool]:
        n, total, high_high, high_low, low_low = map(int, sums)
        sum_of_squares = (
            (high_high << 2 * _HALF_BITS) + (2 * high_low << _HALF_BITS) + low_low
        )
        scaled_margin = math.isqrt(sigmas**2 * (n * sum_of_squares - total**2))
        lower = max(min_value, -((scaled_margin - total) // n))
        upper = min(max_value, (total + scaled_margin) // n)
        return lower, upper, (lower, upper) != (min_value, max_value)

    @pandas_udf("low long, high long, narrowed boolean")
    def compute_bounds_udf(
        min_values: pd.Series, max_values: pd.Series, sums: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(compute_group_bounds, min_values, max_values, sums),
            columns=["low", "high", "narrowed"],
        )

    return compute_bounds_udf("least", "most", "sums")
