"""Heavy hitters: keys with a large share of all rows, found without counting every key."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, pmod, posexplode, xxhash64

from tillroll.plans.scratch import materialize

_NUM_HASHES = 2
_BUCKETS_PER_HEAVY_KEY = 16


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_share: Fraction
) -> DataFrame:
    """Return the `keys` with at least `min_share` of the rows, with `row_count` and `input_rows`.

    The first pass builds a fixed-size count-min sketch. All buckets of a heavy hitter reach the
    threshold, so the second pass counts only keys whose buckets all do. There are no false
    negatives, and the long tail of rare keys is never shuffled.
    """
    width = math.ceil(_BUCKETS_PER_HEAVY_KEY / min_share)
    buckets = [
        pmod(xxhash64(lit(seed), *keys), lit(width)) for seed in range(_NUM_HASHES)
    ]
    hashed_df = df.select(posexplode(array(*buckets)).alias("seed", "bucket"))
    sketch = materialize(hashed_df.groupBy("seed", "bucket").count())
    total_rows = (sketch.agg(F.sum("count")).first()[0] or 0) // _NUM_HASHES
    is_heavy = col("count") >= math.ceil(total_rows * min_share)

    candidates = df.select(*keys)
    for seed, bucket in enumerate(buckets):
        # Safe to broadcast: at most 1 / min_share buckets per hash function can be heavy.
        heavy_buckets = broadcast(
            sketch.filter(is_heavy & (col("seed") == seed)).select("bucket")
        )
        candidates = candidates.join(
            heavy_buckets, bucket == col("bucket"), "left_semi"
        )
    return (
        candidates.groupBy(*keys)
        .count()
        .filter(is_heavy)
        .select(
            *keys,
            col("count").alias("row_count"),
            lit(total_rows).cast("long").alias("input_rows")
        )
    )
