"""Client segmentation using k-means on each client's merchant category distribution."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from tillroll.models.training import order_deterministically, sparse_vector
from tillroll.operators.cleaning import filter_not_null, normalise_transactions
from tillroll.operators.ordered import with_running_totals
from tillroll.operators.ranking import count_by
from tillroll.plans.concurrency import run_concurrently
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize


def segment_clients(
    transactions: DataFrame, k: int = 6, min_transactions: int = 10, restarts: int = 4
) -> DataFrame:
    """Cluster clients that have at least `min_transactions` rows with an MCC into `k` segments."""
    shares = compute_category_shares(
        filter_not_null(normalise_transactions(transactions), "client_id", "mcc")
    )
    active_client_shares = materialize(
        shares.filter(col("transaction_count") >= min_transactions)
    )
    return cluster_clients(active_client_shares, k, restarts)


def compute_category_shares(transactions: DataFrame) -> DataFrame:
    """Compute the `share` of each `mcc` in the total `transaction_count` of each `client_id`."""
    count = col("transaction_count")
    client_total = F.sum(count).over(Window.partitionBy("client_id"))
    return count_by(transactions, "client_id", "mcc").select(
        "client_id",
        "mcc",
        (count / client_total).alias("share"),
        client_total.alias("transaction_count"),
    )


def cluster_clients(shares: DataFrame, k: int, restarts: int) -> DataFrame:
    """Cluster the materialized `shares`, returning `client_id`, `transaction_count` and `segment`.

    k-means can converge to a poor local optimum, so the best of `restarts` runs is used.
    """
    vectors = materialize(_build_client_vectors(shares))
    client_count = vectors.count()
    if not client_count:
        return vectors.select("client_id", "transaction_count", lit(0).alias("segment"))

    training_data = order_deterministically(
        vectors, client_count, "client_id"
    ).persist()

    def fit(seed: int) -> KMeansModel:
        # Spark's block solver fails when there are fewer than `k` distinct vectors.
        estimator = KMeans(k=k, seed=seed, initSteps=3, maxIter=30, solver="row")
        return estimator.setPredictionCol("segment").fit(training_data)

    def get_selection_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), float(
            f"{model.summary.trainingCost:.9g}"
        )

    training_jobs = [partial(fit, seed) for seed in range(restarts)]
    try:
        training_data.count()
        best_model = min(
            run_concurrently(shares.sparkSession, training_jobs), key=get_selection_key
        )
    finally:
        training_data.unpersist()
    return best_model.transform(vectors).drop("features")


def _build_client_vectors(shares: DataFrame) -> DataFrame:
    """Build a sparse feature vector for each client, with one dimension per MCC."""
    distinct_mccs = shares.select(
        "mcc", lit(True).alias("all"), lit(1).alias("codes")
    ).distinct()
    index = (col("running_codes") - 1).cast("int").alias("index")
    mcc_indices = materialize(
        with_running_totals(distinct_mccs, ["all"], ["mcc"], ["codes"]).select(
            "mcc", index
        )
    )
    entries = sort_array(collect_list(struct("index", "share")))
    vector = sparse_vector(mcc_indices.count(), entries["index"], entries["share"])
    grouped_by_client = lookup_join(shares, mcc_indices, ["mcc"]).groupBy(
        "client_id", "transaction_count"
    )
    return grouped_by_client.agg(vector.alias("features"))
