"""City analytics: spend statistics, similarity, name clustering and card transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from tillroll.functions.labels import statistics_label
from tillroll.functions.money import TOTAL_TYPE
from tillroll.functions.text import ONLINE
from tillroll.functions.times import month_of
from tillroll.operators.cleaning import (
    filter_not_null,
    normalise_transactions,
    filter_valid_amounts,
)
from tillroll.operators.components import connected_components
from tillroll.operators.neighbours import find_nearest_neighbours
from tillroll.operators.ordered import with_previous
from tillroll.operators.pagerank import pagerank
from tillroll.operators.periods import previous_month_value
from tillroll.operators.ranking import count_by, global_top_k, most_frequent
from tillroll.operators.spelling import build_one_edit_edges
from tillroll.operators.spend import overall_spend, aggregate_spend, with_average_amount
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize


def city_summary(transactions: DataFrame) -> DataFrame:
    """Return one row with the city count, transaction count, and total and average amount."""
    return overall_spend(aggregate_spend(filter_valid_amounts(transactions), "city"))


def top_cities(transactions: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` cities by transaction count, with statistics and a formatted summary."""
    by_count = [desc("transaction_count"), "city"]
    top_k = global_top_k(
        aggregate_spend(filter_valid_amounts(transactions), "city"),
        by_count,
        k,
        "city_rank",
    )
    stat_cols = map(col, ("transaction_count", "total_amount", "average_amount"))
    return with_average_amount(top_k).withColumn(
        "stats_text", statistics_label(*stat_cols)
    )


def monthly_city_statistics(transactions: DataFrame) -> DataFrame:
    """Compute monthly city statistics and the change in spend from the previous calendar month."""
    month = month_of(col("txn_time")).alias("month_start")
    monthly = with_average_amount(
        aggregate_spend(
            filter_valid_amounts(filter_not_null(transactions, "txn_time")),
            "city",
            month,
        )
    )
    change = col("total_amount") - previous_month_value("total_amount", "city")
    return monthly.withColumn("amount_change", change.cast(TOTAL_TYPE))


def similar_cities(
    transactions: DataFrame, k: int = 3, min_transactions: int = 30
) -> DataFrame:
    """Find each city's `k` nearest neighbours by cosine similarity of its category counts.

    Cities with fewer than `min_transactions` are excluded, as their category distribution is not
    meaningful.
    """
    valid_txns = filter_not_null(normalise_transactions(transactions), "mcc").filter(
        col("city") != ""
    )
    category_counts = sort_array(collect_list(struct("mcc", "transaction_count")))
    vectors = (
        count_by(valid_txns, "city", "mcc")
        .groupBy(col("city").alias("item"))
        .agg(
            category_counts["mcc"].alias("features"),
            category_counts["transaction_count"].cast("array<double>").alias("weights"),
            F.sum("transaction_count").alias("size"),
        )
        .filter(col("size") >= min_transactions)
        .drop("size")
    )
    return find_nearest_neighbours(vectors, k).toDF(
        "city", "peer_rank", "peer_city", "similarity"
    )


def city_name_clusters(transactions: DataFrame) -> DataFrame:
    """Cluster each location's city names into connected components of names one edit apart.

    `canonical_city` is the name with the most transactions in its cluster.
    """
    valid_txns = filter_not_null(
        normalise_transactions(transactions), "location"
    ).filter(col("city") != "")
    counts = count_by(valid_txns, "location", "city")
    names = materialize(counts.withColumn("id", monotonically_increasing_id()))
    components = connected_components(build_one_edit_edges(names, "location", "city"))
    clustered = names.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).select(*counts.columns, coalesce("component", "id").alias("cluster"))
    clusters = clustered.groupBy("cluster").agg(
        most_frequent(col("city"), col("transaction_count")).alias("canonical_city"),
        count("*").alias("cluster_size"),
    )
    return lookup_join(clustered, materialize(clusters), ["cluster"]).drop("cluster")


def city_transitions(transactions: DataFrame) -> DataFrame:
    """Build an edge list of consecutive uses of a card in different cities.

    `weight` counts the transitions from `source` to `target`. Online transactions and those
    without a city are excluded. Duplicates are adjacent and share a city, so they add no
    transition; the partition ID is a sufficient tiebreaker.
    """
    visits = (
        normalise_transactions(filter_not_null(transactions, "card_id", "txn_time"))
        .filter(~col("city").isin("", ONLINE))
        .select(
            "card_id", "txn_time", "txn_id", spark_partition_id().alias("copy"), "city"
        )
    )
    return (
        with_previous(visits, ["card_id"], ["txn_time", "txn_id", "copy"], "city")
        .filter(col("previous_city") != col("city"))
        .groupBy(col("previous_city").alias("source"), col("city").alias("target"))
        .agg(count("*").alias("weight"))
    )


def city_flow_rank(transactions: DataFrame) -> DataFrame:
    """Compute each city's `arrivals` and PageRank `score` over the `city_transitions` graph."""
    return pagerank(city_transitions(transactions)).toDF("city", "arrivals", "score")
