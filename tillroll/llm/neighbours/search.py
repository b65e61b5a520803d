"""Batch nearest neighbour search using windows around each query's position on several curves.

Vectors and queries are range-partitioned and numbered by their Hilbert keys. Each query is scored
against the vectors within a window of its position on each curve, and its top hits are merged.
The window is calibrated as the smallest that reaches the target recall on a sample of queries, with
brute-force results as ground truth. It is therefore narrow for structured embeddings, and
approaches a full scan for unstructured vectors, which do not benefit from any ordering.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    mode,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from tillroll.llm.neighbours.curves import Curves
from tillroll.llm.neighbours.scoring import HITS_SCHEMA, top_k_hits, to_matrix
from tillroll.llm.tasks import (
    prepare_workers,
    iter_batch_slices,
    create_small_df,
    with_computed_columns,
)
from tillroll.plans.evaluation import let
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize

_QUERY_BATCH_SIZE = 256
_LISTS_PER_MERGE = 64


@dataclass(frozen=True)
class SearchResult:
    """The `neighbours` found, the `window` used, and the `recall` on the sampled queries."""

    neighbours: DataFrame
    window: int
    recall: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = 0.95,
    curves: int = 8,
    fit_sample: int = 4096,
    recall_sample: int = 256,
    tile_rows: int = 4096,
    seed: int = 0,
) -> SearchResult:
    """Find the top `k` `vectors` by inner product for each row of `queries`.

    The neighbours have the columns `query_id`, `rank` (1-based, ties broken by ascending id),
    `id_col` and `score`, the exact inner product in double precision. A query matches all vectors
    if there are at most `k`, but never the one with its own id. The curves are fitted on
    `fit_sample` vectors and the window is calibrated on `recall_sample` queries. Every vector is
    indexed, and a task holds about `tile_rows` vectors and as many queries at a time.

    Rows are dropped if their id is null, or their vector is null, zero, contains a null or
    non-finite component, or does not have the most common dimension. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. The result is empty if there are no vectors or
    no queries.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    entries = _prepare_entries(vectors, queries, id_col, vector_col)
    indexed_vectors = entries.filter(~col("is_query"))
    query_vectors = entries.filter("is_query")
    vector_sample = _sample_vectors(indexed_vectors, fit_sample)
    query_sample = _sample_vectors(query_vectors, recall_sample)
    if not len(vector_sample) or not len(query_sample):
        return SearchResult(
            _rank_hits(create_small_df(spark, [], HITS_SCHEMA), id_col), 0, 1.0
        )

    radius = indexed_vectors.agg(F.max("length")).first()[0]
    positions = _compute_curve_positions(
        entries, Curves.fit(to_matrix(vector_sample["vector"]), radius, curves, seed)
    )
    min_windows = _min_window_sizes(
        positions, _brute_force(indexed_vectors, query_sample, k)
    )
    required_window = (
        min_windows[math.ceil(recall * len(min_windows)) - 1] if min_windows else 0
    )
    window = max(required_window, k + 1)
    measured_recall = (
        sum(size <= window for size in min_windows) / len(min_windows)
        if min_windows
        else 1.0
    )

    entries_with_positions = materialize(
        entries.drop("length").join(positions, ["is_query", "id"])
    )
    hits = _search_windows(
        entries_with_positions, indexed_vectors.count(), window, k, tile_rows
    )
    return SearchResult(
        _rank_hits(_merge_hits(hits, 2 * window // tile_rows + 2, k), id_col),
        window,
        measured_recall,
    )


def _prepare_entries(
    vectors: DataFrame, queries: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    """Union the valid, deduplicated rows of both inputs as (is_query, id, vector, length).

    Single precision is preserved to save space.
    """

    def to_entries(rows: DataFrame, is_query: bool) -> DataFrame:
        is_float32 = rows.select(vector_col).dtypes[0][1] == "array<float>"
        vector = (
            col(vector_col) if is_float32 else col(vector_col).cast("array<double>")
        )
        projected = rows.select(lit(is_query), col(id_col).cast("long"), vector)
        return projected.toDF("is_query", "id", "vector")

    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    valid_entries = materialize(
        to_entries(vectors, False)
        .union(to_entries(queries, True))
        .filter(col("id").isNotNull() & (norm > 0) & (norm < math.inf))
        .groupBy("is_query", "id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("length", norm)
    )
    dimensions = (
        valid_entries.filter(~col("is_query"))
        .agg(mode(F.size("vector"), True))
        .first()[0]
    )
    return valid_entries.filter(F.size("vector") == lit(dimensions))


def _sample_vectors(entries: DataFrame, rows: int) -> pa.Table:
    return (
        entries.select("id", "vector")
        .orderBy(xxhash64("id"), "id")
        .limit(rows)
        .toArrow()
    )


def _compute_curve_positions(entries: DataFrame, curves: Curves) -> DataFrame:
    """Compute each entry's `places`: the number of indexed vectors preceding it on each curve.

    The id is part of the range partitioning key, so duplicate vectors are spread across partitions.
    Queries sort before indexed vectors with the same key, next to the low ids that win ties.
    """

    def compute_keys(rows: pa.StructArray) -> list:
        return [
            list(
                curves.keys(
                    to_matrix(rows.field("vector")), np.asarray(rows.field("is_query"))
                )
            )
        ]

    sort_cols = ["curve", "key", desc("is_query"), "id"]
    keyed = with_computed_columns(
        entries, struct("vector", "is_query"), "keys array<long>", compute_keys
    )
    local_positions = materialize(
        materialize(keyed.select("is_query", "id", "keys"))
        .select("is_query", "id", posexplode("keys").alias("curve", "key"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("is_query", "id", "curve", spark_partition_id().alias("part"))
        .mapInArrow(
            _count_preceding_vectors,
            "is_query boolean, id long, curve int, part int, before long",
        )
    )
    position = struct("curve", (col("offset") + col("before")).alias("place"))
    return materialize(
        local_positions.join(
            broadcast(_compute_partition_offsets(local_positions)), ["part", "curve"]
        )
        .groupBy("is_query", "id")
        .agg(sort_array(collect_list(position))["place"].alias("places"))
    )


def _count_preceding_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    running_count = 0
    for batch in batches:
        is_indexed = ~np.asarray(batch["is_query"])
        yield batch.append_column(
            "before", pa.array(running_count + np.cumsum(is_indexed) - is_indexed)
        )
        running_count += is_indexed.sum()


def _compute_partition_offsets(local_positions: DataFrame) -> DataFrame:
    """Compute offsets from partition-local to curve positions (about one row per partition)."""
    counts = (
        local_positions.groupBy("part", "curve")
        .agg(count_if(~col("is_query")))
        .collect()
    )
    curve_totals = Counter()
    partition_totals = Counter()
    offsets = []
    for partition_id, curve, num_vectors in sorted(counts):
        offsets.append(
            (partition_id, curve, curve_totals[curve] - partition_totals[partition_id])
        )
        curve_totals[curve] += num_vectors
        partition_totals[partition_id] += num_vectors
    return create_small_df(
        local_positions.sparkSession, offsets, "part int, curve int, offset long"
    )


def _brute_force(
    indexed_vectors: DataFrame, query_sample: pa.Table, k: int
) -> DataFrame:
    """Find the exact neighbours (`query_id`, `id`) of a small query sample in one full scan."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_batch_slices(batch):
                yield from top_k_hits(
                    query_sample, pa.table(block), k, True
                ).to_batches()

    rank_window = Window.partitionBy("query_id").orderBy("loss", "id")
    return (
        indexed_vectors.select("id", "vector")
        .mapInArrow(score_batches, HITS_SCHEMA)
        .select("query_id", inline("hits"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select("query_id", "id")
    )


def _min_window_sizes(positions: DataFrame, ground_truth: DataFrame) -> list[int]:
    """Return the smallest window that finds each ground-truth pair on any curve, sorted ascending."""

    def compute_window_size(query_position: Column, vector_position: Column) -> Column:
        return greatest(
            query_position - vector_position, vector_position - query_position + 1
        )

    query_positions = (
        positions.filter("is_query")
        .select("id", "places")
        .toDF("query_id", "query_places")
    )
    pairs = query_positions.join(broadcast(ground_truth), "query_id")
    pair_positions = positions.filter(~col("is_query")).join(broadcast(pairs), "id")
    min_window = array_min(zip_with("query_places", "places", compute_window_size))
    return sorted(row[0] for row in pair_positions.select(min_window).collect())


def _search_windows(
    entries: DataFrame, num_vectors: int, window: int, k: int, tile_rows: int
) -> DataFrame:
    """Find each query's top hits in every tile (a contiguous curve range) its window overlaps.

    Tiles with too many queries are salted to limit skew: queries are hashed to a `lane`, and the
    tile's vectors are replicated to every lane.
    """
    exploded = entries.select("*", posexplode("places").alias("curve", "place")).drop(
        "places"
    )
    position = col("place")
    first = greatest(position - window, lit(0))
    last = least(position + window, lit(num_vectors)) - 1
    overlapping_tiles = sequence(floor(first / tile_rows), floor(last / tile_rows))
    queries = exploded.filter("is_query").withColumn("tile", explode(overlapping_tiles))
    vectors = exploded.filter(~col("is_query")).withColumn(
        "tile", floor(position / tile_rows)
    )

    tile_keys = ["curve", "tile"]
    salt_counts = materialize(
        queries.groupBy(tile_keys).agg(ceil(count("*") / tile_rows).alias("lanes"))
    )
    query_salt = pmod(xxhash64("id"), "lanes")
    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    return (
        lookup_join(queries, salt_counts, tile_keys, "inner")
        .withColumn("lane", query_salt)
        .union(
            lookup_join(vectors, salt_counts, tile_keys, "inner").withColumn(
                "lane", all_salts
            )
        )
        .groupBy(*tile_keys, "lane")
        .applyInArrow(
            lambda rows: _search_tile(rows, window, k),
            f"{HITS_SCHEMA}, curve int, tile long",
        )
    )


def _search_tile(rows: pa.Table, window: int, k: int) -> pa.Table:
    rows = rows.sort_by("place")
    is_query = rows["is_query"].to_numpy()
    queries = rows.filter(is_query)
    vectors = rows.filter(~is_query)
    positions = vectors["place"].to_numpy()
    batch_hits = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_batch = queries.slice(start, _QUERY_BATCH_SIZE)
        centres = query_batch["place"].to_numpy()[:, None]
        candidate_slice = slice(
            *np.searchsorted(
                positions, [centres.min() - window, centres.max() + window]
            )
        )
        in_window = (centres - window <= positions[candidate_slice]) & (
            positions[candidate_slice] < centres + window
        )
        batch_hits.append(
            top_k_hits(query_batch, vectors[candidate_slice], k, in_window)
        )
    hits = pa.concat_tables(batch_hits)
    return hits.append_column("curve", queries["curve"]).append_column(
        "tile", queries["tile"]
    )


def _merge_hits(hits: DataFrame, tiles_per_window: int, k: int) -> DataFrame:
    """Merge hits into one top-k list per query, using multi-stage aggregation for wide windows."""

    def deduplicate(sorted_hits: Column) -> Column:
        return F.filter(
            sorted_hits, lambda hit, index: ~hit.eqNullSafe(get(sorted_hits, index - 1))
        )

    merged_hits = sort_array(flatten(collect_list("hits"))).alias("hits")
    top_k = F.slice(let(col("hits"), deduplicate), 1, k)
    while tiles_per_window > _LISTS_PER_MERGE:
        parent_tile = floor(col("tile") / _LISTS_PER_MERGE).alias("tile")
        hits = (
            hits.groupBy("query_id", "curve", parent_tile)
            .agg(merged_hits)
            .withColumn("hits", top_k)
        )
        tiles_per_window = tiles_per_window // _LISTS_PER_MERGE + 2
    return hits.groupBy("query_id").agg(merged_hits).withColumn("hits", top_k)


def _rank_hits(hits: DataFrame, id_col: str) -> DataFrame:
    return hits.select("query_id", posexplode("hits").alias("index", "hit")).select(
        "query_id",
        (col("index") + 1).alias("rank"),
        col("hit.id").alias(id_col),
        (0 - col("hit.loss")).alias("score"),
    )
