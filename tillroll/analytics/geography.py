"""State and country analytics: rollups, payment mix, travel spend and location imputation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_distinct,
    desc,
    first,
    grouping_id,
    when,
)

from tillroll.functions.payment import transaction_type
from tillroll.functions.text import ONLINE
from tillroll.functions.times import month_of
from tillroll.operators.cleaning import (
    filter_not_null,
    normalise_transactions,
    deduplicate_transactions,
    filter_valid_amounts,
)
from tillroll.operators.dimensions import domestic, with_is_domestic
from tillroll.operators.ranking import count_by, most_frequent
from tillroll.operators.spend import merged_measures, aggregate_spend
from tillroll.plans.joins import lookup_join
from tillroll.plans.sizing import materialize_if_large


def geo_rollup(transactions: DataFrame, states: DataFrame) -> DataFrame:
    """Roll up spend and distinct clients: overall (`depth` 0), by scope, location and city (3).

    The scope is domestic, international or unknown. Unknown rows have an empty location.
    """
    scope = when(col("is_domestic"), "domestic").when(
        ~col("is_domestic"), "international"
    )
    client_spend = aggregate_spend(
        filter_valid_amounts(transactions), "location", "city", "client_id"
    )
    levels = ["scope", "location", "city"]
    return (
        with_is_domestic(client_spend, states)
        .withColumn("scope", scope.otherwise("unknown"))
        .fillna({"location": ""})
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            *merged_measures(),
            count_distinct("client_id").alias("client_count"),
        )
        .select("depth", *levels, "transaction_count", "total_amount", "client_count")
    )


def payment_mix_by_state(transactions: DataFrame, states: DataFrame) -> DataFrame:
    """Compute each transaction type's `share` per US state and month, to track chip adoption."""
    counts = count_by(
        normalise_transactions(filter_not_null(transactions, "txn_time")),
        "location",
        month_of(col("txn_time")).alias("month_start"),
        transaction_type(col("use_chip")).alias("transaction_type"),
    )
    count = col("transaction_count")
    share = count / F.sum(count).over(Window.partitionBy("state", "month_start"))
    return domestic(counts, states).withColumn("share", share)


def home_to_destination_spend(transactions: DataFrame, states: DataFrame) -> DataFrame:
    """Aggregate client spend by `home` and `destination` location.

    A client's home is their most frequent transaction location. It is derived from one row per
    client and location, so the transactions are scanned once and never joined.
    """
    valid_txns = filter_not_null(
        filter_valid_amounts(transactions), "client_id", "location"
    )
    frequency_window = Window.partitionBy("client_id").orderBy(
        desc("transaction_count"), "location"
    )
    flows = (
        aggregate_spend(valid_txns, "client_id", "location")
        .withColumn("home", first("location").over(frequency_window))
        .groupBy("home", "location")
        .agg(F.count("*").alias("client_count"), *merged_measures())
    )
    return with_is_domestic(flows, states).select(
        "home",
        col("location").alias("destination"),
        (~col("is_domestic")).alias("is_international"),
        "client_count",
        "transaction_count",
        "total_amount",
    )


def fill_missing_location(transactions: DataFrame) -> DataFrame:
    """Impute each missing location with the most frequent location for the same city, if any.

    `witness_count` (the city's transactions with a location) and `agreeing_count` (those with the
    imputed location) indicate confidence. Transactions are deduplicated. Online transactions and
    those without a city are not imputed, as their city value does not imply a shared location.
    """
    normalised = normalise_transactions(transactions)
    known_location = filter_not_null(normalised, "location").filter(
        ~col("city").isin("", ONLINE)
    )
    count = col("transaction_count")
    location_lookup = (
        count_by(
            deduplicate_transactions(known_location, "city", "location"),
            "city",
            "location",
        )
        .groupBy("city")
        .agg(
            most_frequent(col("location"), count).alias("filled_location"),
            F.sum(count).alias("witness_count"),
            F.max(count).alias("agreeing_count"),
        )
    )
    missing_location = deduplicate_transactions(
        normalised.filter(col("location").isNull()), "city"
    )
    return (
        lookup_join(missing_location, materialize_if_large(location_lookup), ["city"])
        .fillna({"witness_count": 0, "agreeing_count": 0})
        .select("txn_id", "city", "filled_location", "witness_count", "agreeing_count")
    )
