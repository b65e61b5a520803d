"""Level-wise frequent itemset mining with a maximum itemset size.

Spark's FP-growth has no size limit, so a few large baskets make it list exponentially many sets.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    posexplode,
    sort_array,
)

from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize
from tillroll.plans.sizing import get_shuffle_partitions


def find_frequent_itemsets(
    baskets: DataFrame, min_support: Fraction, max_size: int
) -> DataFrame:
    """Return the sorted itemsets of 2 to `max_size` `items` with support of at least `min_support`.

    `baskets` has one array of distinct `items` per row. Each itemset has a `basket_count` and
    `support`. Identical baskets are merged first. Only frequent itemsets are extended, and only
    with frequent items. The resulting candidates are partially aggregated before the shuffle.
    """
    distinct_baskets = baskets.groupBy(sort_array("items").alias("rest")).agg(
        count("*").alias("weight")
    )
    # Baskets are small but expensive to process, so data size must not determine parallelism.
    weighted_baskets = materialize(
        distinct_baskets.repartition(get_shuffle_partitions(baskets))
    )
    total_baskets = weighted_baskets.agg(F.sum("weight")).first()[0] or 1
    min_count = math.ceil(total_baskets * min_support)

    def filter_frequent(candidates: DataFrame) -> DataFrame:
        counts = candidates.groupBy("items").agg(F.sum("weight").alias("basket_count"))
        return counts.filter(col("basket_count") >= min_count)

    # Safe to collect: at most (mean basket size / min_support) items can be frequent.
    singletons = filter_frequent(weighted_baskets.withColumn("items", explode("rest")))
    frequent_items = [row["items"] for row in singletons.collect()]
    prefixes = _extend_itemsets(
        weighted_baskets.withColumns(
            {
                "items": F.slice("rest", 1, 0),
                "rest": F.filter("rest", lambda x: x.isin(frequent_items)),
            }
        )
    )

    levels = []
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(prefixes)
        levels.append(materialize(filter_frequent(candidates)))
        if size < max_size:
            prefixes = lookup_join(
                candidates, levels[-1].select("items"), ["items"], "left_semi"
            )
    frequent_itemsets = reduce(DataFrame.unionByName, levels)
    return frequent_itemsets.withColumn("support", col("basket_count") / total_baskets)


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Emit a row per item in `rest`, appending it to `items` and keeping later items as `rest`."""
    return itemsets.select("*", posexplode("rest").alias("at", "item")).select(
        array_append("items", col("item")).alias("items"),
        F.slice("rest", col("at") + 2, F.size("rest")).alias("rest"),
        "weight",
    )
