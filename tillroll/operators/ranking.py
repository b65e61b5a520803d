"""Top-k selection and merchant category rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, spark_partition_id, struct, when

from tillroll.plans.sizing import get_shuffle_partitions


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `rank_col`.

    Groups may be of any size. For a small `k`, Spark keeps only each task's top `k` per group
    before the shuffle. For a larger `k`, groups are salted and each subgroup is limited to `k`
    rows first.
    """

    def take_top_k(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(spark_partition_id(), lit(get_shuffle_partitions(df)))
        df = take_top_k(df.withColumn("_part", salt), *keys, "_part").drop("_part")
    return take_top_k(df, *keys)


def global_top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows without a full sort, numbered from 1 in a leading `rank_col`."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate to the non-null `value` with the highest `count`; ties go to the smaller value."""
    candidate = struct((-count).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), candidate))["value"]


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the `transaction_count` of each group."""
    return df.groupBy(*keys).agg(F.count("*").alias("transaction_count"))


def with_category_ranks(counts: DataFrame, *keys: str) -> DataFrame:
    """Add `group_total` and `category_rank` to counts per `keys` and `mcc`.

    Codes are ranked by descending count, then ascending code. The windows run over aggregated
    counts, so no window partition has more rows than there are category codes.
    """
    group_window = Window.partitionBy(*keys)
    rank_window = group_window.orderBy(desc("transaction_count"), "mcc")
    totals_df = counts.withColumn(
        "group_total", F.sum("transaction_count").over(group_window)
    )
    return totals_df.withColumn("category_rank", F.row_number().over(rank_window))
