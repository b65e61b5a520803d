"""Candidate generation for the set similarity join by recursive bucketing.

Implements the chosen-path join of Christiani, Pagh and Sivertsen ("Scalable and robust set
similarity join", ICDE 2018). Each set is represented by a signature of 128 minhashes. A bucket
samples 1 / threshold signature positions on average and is split by the minhash at each one. A
similar pair therefore shares at least one child bucket in expectation, while dissimilar pairs are
quickly separated. Small buckets are compared by brute force instead of being split, and the whole
search is repeated several times.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillroll.llm.duplicates.shingles import NUM_MINHASHES
from tillroll.plans.evaluation import with_column_once
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize

_HASH_RANGE = 2**20


@dataclass(frozen=True)
class PathSearchConfig:
    """Search parameters for finding pairs with a similarity of at least `threshold`.

    Buckets with more than `small_bucket` sets are split up to `max_depth` times; any that are still
    large are returned unfiltered. `recall` is the minimum probability of finding a pair. The worst
    case is a pair exactly at the threshold whose buckets are all split to the maximum depth. A
    greater depth separates more documents that only share a passage, but requires more runs.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    small_bucket: int = 64
    max_depth: int = 4
    seed: int = 0

    def __post_init__(self):
        if not (
            0.25 <= self.threshold <= 1 and 0 < self.recall < 1 and self.max_depth >= 1
        ):
            raise ValueError(
                "need 0.25 <= threshold <= 1, 0 < recall < 1 and max_depth >= 1"
            )

    @property
    def runs(self) -> int:
        """The minimum number of independent runs needed to reach the target recall."""
        matches = np.arange(NUM_MINHASHES + 1)
        binom_coeffs = np.array([math.comb(NUM_MINHASHES, n) for n in matches], float)
        pmf = (
            binom_coeffs
            * self.threshold**matches
            * (1 - self.threshold) ** (NUM_MINHASHES - matches)
        )
        extra_branch_prob, branches = math.modf(1 / self.threshold)
        miss_prob = np.zeros(len(matches))
        for _ in range(self.max_depth):
            branch_miss_prob = 1 - matches / NUM_MINHASHES * (1 - miss_prob)
            miss_prob = branch_miss_prob**branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return next(
            runs for runs in count(1) if pmf @ miss_prob**runs <= 1 - self.recall
        )

    def buckets(self, sets: DataFrame) -> DataFrame:
        """Return one row per candidate set and bucket, with the bucket's lowest set ID as `leader`.

        `sets` must have `set_id` and the sketch columns. Large buckets are only counted and
        joined with salting, never collected.
        """
        roots = array(*(xxhash64(lit(self.seed), lit(run)) for run in range(self.runs)))
        is_small = col("count") <= self.small_bucket
        sketch_cols = ["set_id", "minhashes", "low_bits", "high_bits"]
        frontier = sets.select(*sketch_cols, roots.alias("paths"))
        small_buckets = []
        for depth in count(1):
            members = materialize(_drop_singleton_buckets(self._split(frontier)))
            small_buckets.append(members.filter(is_small))
            large_buckets = members.filter(~is_small)
            if depth == self.max_depth or large_buckets.isEmpty():
                break
            active_paths = large_buckets.groupBy("set_id").agg(
                collect_set("path").alias("paths")
            )
            frontier = materialize(
                frontier.select(sketch_cols).join(active_paths, "set_id")
            )
        candidates = self._brute_force(reduce(DataFrame.union, small_buckets))
        return candidates.union(large_buckets.select("leader", "set_id")).distinct()

    def _split(self, frontier: DataFrame) -> DataFrame:
        """Extend each of a set's `paths` with its minhash at each position sampled for the path."""
        rounding_offset = pmod(xxhash64("path"), lit(_HASH_RANGE)) / _HASH_RANGE
        branches = sequence(lit(1), floor(rounding_offset + 1 / self.threshold))
        branch_hash = xxhash64("path", "branch")
        minhash = col("minhashes")[pmod(branch_hash, lit(NUM_MINHASHES)).cast("int")]
        return (
            frontier.withColumn("path", explode("paths"))
            .withColumn("branch", explode(branches))
            .select(
                xxhash64(branch_hash, minhash).alias("path"),
                "set_id",
                "low_bits",
                "high_bits",
            )
        )

    def _brute_force(self, small_buckets: DataFrame) -> DataFrame:
        """Compare the one-bit sketches within each bucket, and keep the sets that have a match.

        The Hamming distance cutoff is six standard deviations above the expected distance of a
        pair at the threshold.
        """
        mismatch_prob = (1 - self.threshold) / 2
        cutoff = (
            NUM_MINHASHES * mismatch_prob
            + 6 * math.sqrt(NUM_MINHASHES * mismatch_prob * (1 - mismatch_prob))
            + 1
        )

        def is_match(left: Column, right: Column) -> Column:
            low, high = (
                left[field].bitwiseXOR(right[field])
                for field in ("low_bits", "high_bits")
            )
            distance = bit_count(low) + bit_count(high)
            return (distance <= cutoff) & (left["set_id"] != right["set_id"])

        matched = F.filter(
            "sets", lambda left: exists("sets", lambda right: is_match(left, right))
        )
        return (
            small_buckets.groupBy("path")
            .agg(collect_list(struct("set_id", "low_bits", "high_bits")).alias("sets"))
            .transform(with_column_once, "ids", matched["set_id"])
            .select(array_min("ids").alias("leader"), explode("ids").alias("set_id"))
        )


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop single-set buckets and add the bucket's `count` and `leader` to the remaining rows."""
    agg_exprs = F.count("*").alias("count"), F.min("set_id").alias("leader")
    buckets = members.groupBy("path").agg(*agg_exprs)
    return lookup_join(
        members, materialize(buckets.filter(col("count") > 1)), ["path"], "inner"
    )
