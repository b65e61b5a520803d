"""Determine how many copies of each document to include in a training mix.

Documents are aggregated by pattern, the set of sources they belong to. A min-cost flow determines
how many tokens to sample from each pattern, and a seeded ordering selects the documents for its
final, partial epoch. Only sizes and hashes are shuffled. The results are joined back as lookup
tables with one row per pattern and a few documents per pattern, which avoids shuffling the text.
"""

import json
import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillroll.llm.mixing.flow import Pattern, Source, capped_targets, min_cost_flow
from tillroll.llm.tasks import prepare_workers, create_small_df
from tillroll.plans.evaluation import unique_column_name
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize

MAX_PATTERNS = 100_000

_MIN_DOCS_PER_BUCKET = 1024


@dataclass(frozen=True)
class MixResult:
    """The input rows with their sampling results, plus per-source token totals.

    `documents` has the added columns `copies`, `taken` (copies times size) and `credits`, which
    splits `taken` among the document's sources. `routed` falls short of `targets` only where
    overlapping sources compete for the same documents.
    """

    documents: DataFrame
    sizes: dict[Source, int]
    targets: dict[Source, float]
    routed: dict[Source, int]

    def rows(self) -> DataFrame:
        """Return the training set, with each input row repeated `copies` times."""
        copy_col = unique_column_name(self.documents, "copy")
        exploded = self.documents.withColumn(
            copy_col, explode(array_repeat(lit(0), "copies"))
        )
        return exploded.drop(copy_col, "copies", "taken", "credits")


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Mapping[Source, float],
    *,
    total: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    sources_col: str = "source",
) -> MixResult:
    """Sample whole documents so that `total` tokens are split among sources by `weights`.

    `size` is a document's token count, and `total` defaults to the sum of all sizes. `sources_col`
    holds one source or an array of them; null is treated as a regular source. No document is
    sampled more than `max_epochs` times, and copy counts within a pattern differ by at most one.
    The selection depends only on the seed, ids and sizes. Raises `ValueError` if there are more
    than `MAX_PATTERNS` distinct patterns.

    Documents without a weighted source, or with a null, zero or negative size, are not sampled.
    Duplicate rows all count, and rows in a pattern with the same id (including null) get the same
    number of copies. Empty input produces an empty mix.
    """
    spark = docs.sparkSession
    item = struct(
        _source_pattern_key(docs, sources_col).alias("pattern"),
        xxhash64(lit(seed), id_col).alias("draw"),
    )
    size = greatest(size.cast("long"), lit(0))
    items = materialize(docs.select(item.alias("item"), size.alias("size")))
    pattern_stats = _collect_pattern_stats(items)

    capacities = {pattern: stats.capacity for pattern, stats in pattern_stats.items()}
    sizes = _sum_by_source(
        {pattern: dict.fromkeys(pattern, n) for pattern, n in capacities.items()}
    )
    total = sum(capacities.values()) if total is None else total
    targets = capped_targets(sizes, weights, total, max_epochs)
    flow = min_cost_flow(
        capacities, {s: round(t) for s, t in targets.items()}, max_epochs
    )

    plans = _with_last_bucket(items, _build_sampling_plans(spark, pattern_stats, flow))
    annotated_docs = _apply_sampling_plans(
        docs, item, size, plans, _sample_last_bucket(items, plans)
    )
    return MixResult(annotated_docs, sizes, targets, _sum_by_source(flow))


@dataclass(frozen=True)
class _PatternStats:
    """A pattern's JSON key in Spark, document count and total size."""

    key: str
    documents: int
    capacity: int


def _source_pattern_key(docs: DataFrame, sources_col: str) -> Column:
    sources = col(sources_col)
    if not isinstance(docs.select(sources).schema[0].dataType, ArrayType):
        sources = array(sources)
    names = coalesce(sources.cast("array<string>"), array(lit(None).cast("string")))
    return to_json(sort_array(array_distinct(names)))


def _collect_pattern_stats(items: DataFrame) -> dict[Pattern, _PatternStats]:
    totals = items.groupBy("item.pattern").agg(count("*"), F.sum("size"))
    rows = totals.orderBy("pattern").take(MAX_PATTERNS + 1)
    if len(rows) > MAX_PATTERNS:
        raise ValueError(
            f"the documents have over {MAX_PATTERNS} combinations of sources"
        )
    return {tuple(json.loads(row.pattern)): _PatternStats(*row) for row in rows}


def _sum_by_source(
    amounts: Mapping[Pattern, Mapping[Source, int]],
) -> dict[Source, int]:
    totals: Counter[Source] = Counter()
    for by_source in amounts.values():
        totals.update(by_source)
    return dict(totals)


def _build_sampling_plans(
    spark: SparkSession,
    stock: Mapping[Pattern, _PatternStats],
    flow: Mapping[Pattern, dict[Source, int]],
) -> DataFrame:
    """Build one row per pattern with its full epochs, partial-epoch tokens and source shares.

    A pattern's n documents are hashed into about sqrt(n) buckets, so that downstream steps hold
    only O(sqrt(n)) of its rows in a single task.
    """
    rows = []
    for pattern, stats in stock.items():
        allocated_tokens = sum(flow[pattern].values())
        docs_per_bucket = max(math.isqrt(stats.documents), _MIN_DOCS_PER_BUCKET)
        num_buckets = max(stats.documents // docs_per_bucket, 1)
        shares = [
            (source, n / allocated_tokens) for source, n in flow[pattern].items() if n
        ]
        rows.append(
            (
                stats.key,
                num_buckets,
                *divmod(allocated_tokens, stats.capacity or 1),
                shares,
            )
        )
    return create_small_df(
        spark,
        rows,
        "pattern string, buckets long, epochs int, partial long, "
        "shares array<struct<source string, share double>>",
    )


def _assign_buckets(items: DataFrame, plans: DataFrame) -> DataFrame:
    items_with_plans = items.select("item.*", "size").join(broadcast(plans), "pattern")
    return items_with_plans.withColumn("bucket", pmod("draw", "buckets"))


def _with_last_bucket(items: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the partial epoch's `last_bucket`, and `room`, the quota left after earlier buckets."""
    cumulative_size = F.sum("size").over(
        Window.partitionBy("pattern").orderBy("bucket")
    )
    last_buckets = (
        _assign_buckets(items, plans)
        .groupBy("pattern", "partial", "bucket")
        .agg(F.sum("size").alias("size"))
        .withColumn("room", col("partial") - cumulative_size + col("size"))
        .filter(col("room").between(0, col("size") - 1))
        .select("pattern", col("bucket").alias("last_bucket"), "room")
    )
    return materialize(plans.join(broadcast(last_buckets), "pattern", "left"))


def _sample_last_bucket(items: DataFrame, plans: DataFrame) -> DataFrame:
    prepare_workers(items.sparkSession)
    return materialize(
        _assign_buckets(items, plans)
        .filter((col("bucket") == col("last_bucket")) & (col("size") > 0))
        .groupBy("pattern", "room", "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy("pattern")
        .applyInArrow(_fill_remaining_quota, "pattern string, draw long")
    )


def _fill_remaining_quota(bucket: pa.Table) -> pa.Table:
    """Greedily select the documents that fit the remaining quota, in seeded order.

    The smallest skipped document is also selected if it brings the total closer to the quota.
    """
    bucket = bucket.sort_by("draw")
    remaining_quota = bucket["room"][0].as_py()
    sizes = bucket["size"].to_pylist()
    is_selected = []
    for size in sizes:
        is_selected.append(size <= remaining_quota)
        remaining_quota -= size * is_selected[-1]
    min_size, index = min(
        (size, index) for index, size in enumerate(sizes) if not is_selected[index]
    )
    is_selected[index] = min_size < 2 * remaining_quota
    return bucket.filter(is_selected).select(["pattern", "draw"])


def _apply_sampling_plans(
    docs: DataFrame,
    item: Column,
    size: Column,
    plans: DataFrame,
    last_bucket_sample: DataFrame,
) -> DataFrame:
    item_col, size_col, plan_col, extra_col = (
        unique_column_name(docs, n) for n in ("item", "size", "plan", "extra")
    )
    docs_with_plans = docs.withColumns({item_col: item, size_col: size}).join(
        broadcast(plans.select(struct("*").alias(plan_col))),
        col(f"{item_col}.pattern") == col(f"{plan_col}.pattern"),
        "left",
    )
    extra_flags = last_bucket_sample.select(
        struct("pattern", "draw").alias(item_col), lit(True).alias(extra_col)
    )
    bucket = pmod(f"{item_col}.draw", f"{plan_col}.buckets")
    in_partial_epoch = (bucket < col(f"{plan_col}.last_bucket")) | col(extra_col)
    epochs = col(f"{plan_col}.epochs")
    copies = (
        when(col(size_col) == 0, 0).when(in_partial_epoch, epochs + 1).otherwise(epochs)
    )
    sampled_tokens = copies * col(size_col)
    credits = transform(
        f"{plan_col}.shares",
        lambda s: struct(
            s["source"].alias("source"), (s["share"] * sampled_tokens).alias("taken")
        ),
    )
    return (
        lookup_join(docs_with_plans, extra_flags, [item_col])
        .withColumns({"copies": copies, "taken": sampled_tokens, "credits": credits})
        .drop(item_col, size_col, plan_col, extra_col)
    )
