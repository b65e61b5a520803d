"""File exports for downstream teams and external consumers. Reruns overwrite previous output."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    length,
    lit,
    nullif,
    regexp_replace,
    sha2,
    substring,
    when,
)

from tillroll.functions.money import (
    cents_to_dollars,
    lenient_cents,
    zero_if_null,
    total_dollars,
)
from tillroll.functions.text import location_key, place_key
from tillroll.operators.cleaning import (
    filter_not_null,
    normalise_transactions,
    deduplicate_transactions,
    filter_valid_amounts,
    with_cents,
)
from tillroll.operators.dimensions import with_category_description, with_is_domestic
from tillroll.operators.spend import merged_measures, aggregate_spend
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize
from tillroll.storage.csv_report import VERBATIM_CSV_OPTIONS
from tillroll.storage.published import publish

# Values may contain line breaks and multiline CSV is not splittable, so cap the file size.
_EXPORT_OPTIONS = VERBATIM_CSV_OPTIONS | {
    "header": "true",
    "quoteAll": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": "2000000",
}


def clean_transactions(
    transactions: DataFrame, categories: DataFrame, states: DataFrame
) -> DataFrame:
    """Deduplicate transactions, parse amounts, normalise locations and add MCC descriptions."""
    amount = cents_to_dollars(lenient_cents(col("amount"))).alias("amount")
    deduplicated = deduplicate_transactions(
        normalise_transactions(transactions),
        "txn_time",
        "client_id",
        amount,
        "city",
        "location",
        "mcc",
    )
    return with_category_description(
        with_is_domestic(deduplicated, states), categories
    ).select(
        "txn_id",
        "txn_time",
        "client_id",
        "amount",
        "city",
        "location",
        "is_domestic",
        "mcc",
        "description",
    )


def route_by_location(
    transactions: DataFrame, states: DataFrame, path: str
) -> DataFrame:
    """Write all rows partitioned by `destination`: `domestic`, `international` or `rejected`.

    Uses the same rules as the state and country reports. The result includes a `route` column,
    which for rejected rows holds the rejection reason: `no_mcc` or `no_location`.
    """
    route = (
        when(col("mcc").isNull(), "no_mcc")
        .when(col("location").isNull(), "no_location")
        .when(col("is_domestic"), "domestic")
        .otherwise("international")
    )
    is_rejected = col("route").isin("no_mcc", "no_location")
    routed = (
        with_is_domestic(normalise_transactions(transactions), states)
        .select(*transactions.columns, "location", route.alias("route"))
        .withColumn(
            "destination", when(is_rejected, "rejected").otherwise(col("route"))
        )
    )
    return publish(routed, path, ["destination"])


def export_by_location(transactions: DataFrame, path: str) -> DataFrame:
    """Write all rows as CSV partitioned by state or country, and return the data read back.

    Rows without a location go to `UNKNOWN`. Skewed locations are split across multiple tasks.
    """
    location = coalesce(location_key(col("merchant_state")), lit("UNKNOWN"))
    with_location = transactions.withColumn("location", location)
    export_df = with_location.withColumn("place", _safe_partition_name(col("location")))
    exported = publish(
        export_df.hint("rebalance", "place"), path, ["place"], "csv", _EXPORT_OPTIONS
    )
    return exported.drop("place")


def export_control_totals(exported: DataFrame) -> DataFrame:
    """Compute control totals per location to detect lost rows, amounts or city name characters."""
    city = col("merchant_city")
    return (
        with_cents(exported)
        .groupBy("location")
        .agg(
            count("*").alias("row_count"),
            zero_if_null(total_dollars(col("cents"))).alias("total_amount"),
            count_distinct(nullif(city, lit(""))).alias("spelling_count"),
            F.sum(coalesce(length(city), lit(0))).alias("city_chars"),
        )
    )


def protected_spend(transactions: DataFrame, min_clients: int = 10) -> DataFrame:
    """Aggregate spend by MCC, location and city, with at least `min_clients` distinct clients each.

    Smaller groups are rolled up by MCC and location, then by MCC, then into a single group; `depth`
    is the number of grouping keys left. A final group that is still too small is suppressed. Each
    transaction is counted once, in one group only, so differencing cannot reveal a small group.
    """
    keys = ["mcc", "location", "city"]
    valid_df = filter_valid_amounts(
        filter_not_null(transactions, "client_id")
    ).withColumns({"mcc": col("any_mcc"), "location": place_key(col("merchant_state"))})
    per_client = aggregate_spend(
        deduplicate_transactions(valid_df, *keys, "client_id", "cents"),
        *keys,
        "client_id"
    )

    def aggregate_publishable_groups(client_spend: DataFrame, depth: int) -> DataFrame:
        agg_exprs = lit(depth).alias("depth"), count("*").alias("client_count")
        groups = client_spend.groupBy(*keys[:depth]).agg(*agg_exprs, *merged_measures())
        return groups.filter(col("client_count") >= min_clients)

    levels = []
    for depth in range(len(keys), 0, -1):
        per_client = materialize(per_client)
        levels.append(materialize(aggregate_publishable_groups(per_client, depth)))
        unpublished = lookup_join(
            per_client, levels[-1].select(keys[:depth]), keys[:depth], "left_anti"
        )
        per_client = unpublished.groupBy(*keys[: depth - 1], "client_id").agg(
            *merged_measures()
        )
    levels.append(aggregate_publishable_groups(per_client, 0))
    groups = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), levels)
    return groups.select(
        "depth", *keys, "client_count", "transaction_count", "total_amount"
    )


def _safe_partition_name(location: Column) -> Column:
    """Return a filesystem-safe name, adding a hash suffix if sanitised to avoid collisions."""
    prefix = substring(regexp_replace(location, "[^A-Z0-9]+", "_"), 1, 60)
    safe_name = concat(prefix, lit("-"), substring(sha2(location, 256), 1, 16))
    return when(location.rlike(r"^[A-Z0-9]{1,60}\z"), location).otherwise(safe_name)
