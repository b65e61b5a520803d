"""Lookup joins that tolerate arbitrarily skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillroll.plans.evaluation import unique_column_name
from tillroll.plans.scratch import materialize
from tillroll.plans.sizing import can_broadcast, get_shuffle_partitions

_NUM_HASH_BUCKETS = 2**16


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `lookup_df`, a lookup table with one or a few rows per join key.

    The table is broadcast if its uncompressed size is within `spark.tillroll.broadcastLimitBytes`.
    Otherwise both sides are shuffled, with the hot keys of `rows` salted. `how` is `left`, `inner`,
    `left_semi` or `left_anti`, and the join keys must have the same types on both sides.
    """
    return prepare_lookup_join(rows, lookup_df, on, how)(lookup_df)


def prepare_lookup_join(
    rows: DataFrame, reference_df: DataFrame, on: Sequence[str], how: str = "left"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable `lookup_join` function that takes only the lookup table.

    Intended for iterations that change the table's values but not its keys. The size is checked
    once, on `reference_df`, so later tables must be no larger.
    """
    if can_broadcast(reference_df):
        return lambda lookup_df: rows.join(broadcast(lookup_df), list(on), how)
    salting = _SaltingPlan(rows, on)
    salted_df = salting.scatter(rows)
    salt_col = salting.column
    return lambda lookup_df: salted_df.join(
        salting.replicate(lookup_df), [*on, salt_col], how
    ).drop(salt_col)


class _SaltingPlan:
    """The number of salt values each join key needs to balance the load across tasks.

    Keys are counted in a fixed number of hash buckets, so the counts are cheap to shuffle and
    safe to broadcast. Only skewed buckets are salted, each with no more salt values than it needs.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self.column, self._bucket, self._parts = (
            unique_column_name(rows, name) for name in ("salt", "bucket", "parts")
        )
        self._key_hash = pmod(xxhash64(*on), lit(_NUM_HASH_BUCKETS))
        bucket_counts = materialize(
            rows.groupBy(self._key_hash.alias(self._bucket)).count()
        )
        total_rows = bucket_counts.agg(F.sum("count")).first()[0] or 1
        num_salts = ceil(col("count") / total_rows * get_shuffle_partitions(rows))
        self._overfull = bucket_counts.filter(num_salts > 1).select(
            self._bucket, num_salts.alias(self._parts)
        )

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row a salt by input partition, so that duplicate rows are spread out too."""
        return self._with_salt(rows, pmod(spark_partition_id(), col(self._parts)))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row for every salt value of its key."""
        return self._with_salt(
            lookup_df, explode(sequence(lit(0), col(self._parts) - 1))
        )

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.withColumn(self._bucket, self._key_hash)
            .join(broadcast(self._overfull), self._bucket, "left")
            .withColumn(self._parts, coalesce(self._parts, lit(1)))
            .withColumn(self.column, salt)
            .drop(self._bucket, self._parts)
        )
