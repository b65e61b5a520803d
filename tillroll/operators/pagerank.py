"""Weighted PageRank as a sequence of joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id, when

from tillroll.plans.joins import lookup_join, prepare_lookup_join
from tillroll.plans.scratch import materialize
from tillroll.plans.sizing import can_broadcast

# The id of a virtual node that holds the score to be redistributed uniformly over all real nodes.
_POOL_NODE_ID = -1
_ITERATIONS_PER_CHECKPOINT = 7


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute `in_weight` and `score` for every `node` of the edges (`source`, `target`, `weight`).

    Each (`source`, `target`) pair must be unique. Scores start uniform and sum to 1; a dangling
    node distributes its score evenly over all nodes. That redistribution and teleportation are
    modelled as edges to and from a virtual pool node, so each iteration is one join and one sum,
    with no global aggregate.
    """
    edges = materialize(edges)
    nodes = materialize(_index_nodes(edges))
    transitions = materialize(_build_transitions(edges, nodes, damping))
    if can_broadcast(nodes):
        # In-degree is bounded by the node count, and pre-partitioning avoids a shuffle per sum.
        transitions = transitions.repartition("receiver")
    join_transitions = prepare_lookup_join(transitions, nodes, ["id"], "inner")

    # Start with all score in the pool node; one extra step gives the uniform initial scores.
    scores = transitions.sparkSession.range(
        _POOL_NODE_ID, _POOL_NODE_ID + 1, 1, 1
    ).withColumn("score", lit(1.0))
    incoming_score = F.sum(col("score") * col("share")).alias("score")
    for step in range(1, iterations + 2):
        scores = (
            join_transitions(scores)
            .groupBy(col("receiver").alias("id"))
            .agg(incoming_score)
        )
        if step % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return nodes.join(scores, "id").select("node", "in_weight", "score")


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Return each node with its weights and an integer `id`, a cheaper join key than its name."""
    outgoing = edges.select(
        col("source").alias("node"), col("weight").alias("out_weight")
    )
    incoming = edges.select(
        col("target").alias("node"), col("weight").alias("in_weight")
    )
    return (
        outgoing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *[coalesce(F.sum(w), lit(0)).alias(w) for w in ("out_weight", "in_weight")]
        )
        .withColumn("id", monotonically_increasing_id())
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute the `share` of its score that each node `id` sends to each `receiver` per step."""
    pool_id = lit(_POOL_NODE_ID).cast("long")
    edge_transitions = lookup_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    ).select(
        "id", "target", (damping * col("weight") / col("out_weight")).alias("share")
    )
    uniform_share = lit(1 / max(nodes.count(), 1))
    from_pool = nodes.select(pool_id, "node", uniform_share).toDF(
        *edge_transitions.columns
    )

    # The fraction of a node's incoming score that it will not send along edges is added to the
    # pool in the same iteration.
    teleport_share = when(col("out_weight") > 0, 1 - damping).otherwise(1.0)
    receivers = nodes.select("node", "id", teleport_share).toDF(
        "target", "receiver", "spilled"
    )
    to_nodes = lookup_join(
        edge_transitions.unionByName(from_pool), receivers, ["target"]
    )
    to_pool = to_nodes.groupBy("id", pool_id.alias("receiver")).agg(
        F.sum(col("share") * col("spilled")).alias("share")
    )
    return to_nodes.select(*to_pool.columns).unionByName(to_pool)
