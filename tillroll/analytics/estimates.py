"""Approximate analytics with known error bounds: sketches and stratified sampling."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    percentile_approx,
    xxhash64,
)

from tillroll.functions.money import cents_to_dollars
from tillroll.operators.cleaning import (
    filter_not_null,
    filter_with_location,
    normalise_transactions,
    deduplicate_transactions,
    filter_purchases,
)
from tillroll.operators.heavy_hitters import find_heavy_hitters
from tillroll.operators.ranking import count_by, top_k_per_group

# 2**14 registers give a standard error below 0.9%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def approx_distinct_by_location(transactions: DataFrame) -> DataFrame:
    """Estimate distinct clients, merchants and categories per location.

    Only HyperLogLog sketches are shuffled.
    """

    def approx_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _HLL_PRECISION))

    return (
        filter_not_null(normalise_transactions(transactions), "location")
        .groupBy("location")
        .agg(
            count("*").alias("transaction_count"),
            approx_distinct("client_id").alias("client_estimate"),
            approx_distinct("merchant_id").alias("merchant_estimate"),
            approx_distinct("mcc").alias("category_estimate"),
        )
    )


def approx_ticket_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 purchase amount per category in a single pass."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "cents", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        filter_not_null(filter_purchases(transactions), "mcc")
        .groupBy("mcc")
        .agg(
            count("*").alias("transaction_count"),
            *[
                cents_to_dollars(estimates[i]).alias(name)
                for i, name in enumerate(quantiles)
            ],
        )
    )


def approx_heavy_city_categories(
    transactions: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find the (city, MCC) pairs that account for at least `min_share` of all transactions."""
    heavy_hitters = find_heavy_hitters(
        normalise_transactions(transactions), ["city", "any_mcc"], min_share
    )
    return heavy_hitters.toDF("city", "mcc", "count_estimate", "input_rows")


def sample_by_location(
    transactions: DataFrame, size: int = 100, seed: int = 42
) -> DataFrame:
    """Sample up to `size` transactions per location, each with its sampling `weight`.

    Transactions are deduplicated first. The sample takes the lowest seeded hashes of `txn_id`, so
    it does not depend on storage layout or partitioning.
    """
    deduplicated = deduplicate_transactions(
        filter_with_location(transactions), "location", "txn_time", "amount", "mcc"
    )
    sampled = top_k_per_group(
        deduplicated, ["location"], [xxhash64(lit(seed), "txn_id"), "txn_id"], size
    )
    population = col("transaction_count")
    return sampled.join(count_by(deduplicated, "location"), "location").select(
        *deduplicated.columns,
        (population / least(population, lit(size))).alias("weight"),
    )
