"""Connected components by randomised contraction.

The method is that of Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Each iteration shrinks the graph by a constant factor in expectation, so even one long
chain takes a logarithmic number of iterations.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` of the undirected edges (`a`, `b`) with one member of its `component`."""
    edges = materialize(_simplify_edges(edges))
    contractions = []
    for seed in count():
        representatives = materialize(_choose_representatives(edges, seed))
        contractions.append(representatives)
        edges = materialize(
            _simplify_edges(
                _relabel(_relabel(edges, "a", representatives), "b", representatives)
            )
        )
        if edges.isEmpty():
            break

    labels = contractions.pop()
    while contractions:
        labels = materialize(_relabel(contractions.pop(), "component", labels))
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""

    def hash_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("place"), col(endpoint).alias("node")
        )

    return (
        edges.withColumn("leader", least(hash_sort_key("a"), hash_sort_key("b")))
        .select(explode(array("a", "b")).alias("node"), "leader")
        .groupBy("node")
        .agg(F.min("leader")["node"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    lookup_df = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined_df = lookup_join(df, lookup_df, [column])
    return joined_df.withColumn(column, coalesce("_label", column)).select(*df.columns)
