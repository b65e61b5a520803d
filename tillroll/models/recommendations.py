"""Recommend the merchant categories that a client is likely to try next."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
)

from tillroll.functions.times import midnight
from tillroll.models.segments import compute_category_shares, cluster_clients
from tillroll.operators.cleaning import filter_not_null, normalise_transactions
from tillroll.operators.dimensions import filter_known_mcc
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize

# Segment scores are smoothed with a prior of this many average clients to stabilize small segments.
_PRIOR_CLIENTS = 5


def recommend_categories(
    transactions: DataFrame,
    categories: DataFrame,
    cutoff: date,
    k: int = 3,
    num_segments: int = 10,
) -> DataFrame:
    """Recommend `k` previously unused `categories` to each client active before `cutoff`.

    Clients are clustered by category distribution, and each gets its segment's top categories that
    it had not used by `cutoff`. Clustering uses the square roots of the shares to give rarer
    categories more weight.
    """
    history = filter_not_null(transactions, "client_id").filter(
        col("txn_time") < midnight(cutoff)
    )
    normalised_txns = normalise_transactions(history).withColumn("mcc", col("any_mcc"))
    shares = materialize(
        compute_category_shares(filter_known_mcc(normalised_txns, categories))
    )
    segment_assignments = cluster_clients(
        shares.withColumn("share", sqrt("share")), num_segments, restarts=1
    )
    clients = materialize(
        shares.groupBy("client_id")
        .agg(collect_list(struct("mcc", "share")).alias("mix"))
        .join(segment_assignments, "client_id")
    )
    top_unused_mccs = F.slice(array_except("favourites", col("mix.mcc")), 1, k)
    return (
        lookup_join(
            clients,
            materialize(_rank_segment_categories(clients, num_segments)),
            ["segment"],
        )
        .select("client_id", posexplode(top_unused_mccs).alias("position", "mcc"))
        .select("client_id", (col("position") + 1).alias("pick_rank"), "mcc")
    )


def _rank_segment_categories(clients: DataFrame, num_segments: int) -> DataFrame:
    """Rank all observed MCCs for each segment by smoothed total share, highest first."""
    segment_scores = (
        clients.select("segment", inline("mix"))
        .groupBy("segment", "mcc")
        .agg(F.sum("share").alias("liking"))
    )
    priors = segment_scores.withColumns(
        {
            "segment": explode(sequence(lit(0), lit(num_segments - 1))),
            "liking": col("liking") * _PRIOR_CLIENTS / max(clients.count(), 1),
        }
    )
    return (
        segment_scores.unionByName(priors)
        .groupBy("segment", "mcc")
        .agg(F.round(-F.sum("liking"), 9).alias("dislike"))
        .groupBy("segment")
        .agg(
            sort_array(collect_list(struct("dislike", "mcc")))["mcc"].alias(
                "favourites"
            )
        )
    )
