"""Exact k-nearest neighbours by cosine similarity, computed in tiles.

This is a pivot-partitioned kNN join (Lu, Shen, Chen and Ooi, VLDB 2012). Vectors are grouped into
cells around pivots, and cells are packed into tiles of bounded size. A vector's own tile gives an
upper bound on the distance to its neighbours. Tile pairs are pruned using the triangle inequality
on angles, and each remaining pair is compared once for both directions. If all vectors are
similar, few pairs are pruned and the cost is quadratic in the number of vectors.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pandas_udf,
    pmod,
    xxhash64,
)

from tillroll.operators import cosine_blocks
from tillroll.operators.ranking import top_k_per_group
from tillroll.plans.scratch import materialize

# Serialize the module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(cosine_blocks)

_MAX_PIVOTS = 2048
_VECTOR_SCHEMA = "item string, features array<string>, weights array<double>"
_BOUNDS_SCHEMA = "cell int, tile long, floors array<long>, radius double, reach double"


def find_nearest_neighbours(
    vectors: DataFrame, k: int, block_size: int = 2048
) -> DataFrame:
    """Return the `k` nearest neighbours of each `item` as `rank`, `neighbour` and `similarity`.

    `vectors` are sparse: an `item` name, an array of `features` and one of positive `weights`.
    Ties are broken by neighbour name, ascending.
    """
    candidates = (
        build_tile_pairs(vectors, k, block_size)
        .groupBy(least("tile", "partner"), greatest("tile", "partner"))
        .applyInPandas(
            lambda tiles: cosine_blocks.find_candidate_neighbours(tiles, k),
            "item string, neighbour string, similarity double, score long",
        )
    )
    nearest = top_k_per_group(candidates, ["item"], [desc("score"), "neighbour"], k)
    return nearest.select("item", "rank", "neighbour", "similarity")


def build_tile_pairs(vectors: DataFrame, k: int, block_size: int) -> DataFrame:
    """Pack tiles of about `block_size` vectors, with one row per `tile` and candidate `partner`."""
    vectors = materialize(vectors)
    num_vectors = vectors.count()
    # A tile is shuffled once per partner, so cells are no smaller than about half a tile.
    num_cells = min(2 * num_vectors // block_size + 1, _MAX_PIVOTS)
    pivot_sample = (
        vectors.orderBy(xxhash64("item")).limit(num_cells).toArrow().to_pandas()
    )
    pivots = cosine_blocks.pack_tile(pivot_sample) if num_vectors else None

    assigned_df = materialize(_with_cell(vectors, pivots, block_size))
    tile_counts = np.zeros(len(pivot_sample), np.int64)
    for cell, size in assigned_df.groupBy("cell").count().collect():
        tile_counts[cell] = math.ceil(size / block_size)
    tiles = materialize(
        _with_tile(assigned_df, tile_counts)
        .groupBy("tile")
        .applyInPandas(
            lambda tile_vectors: cosine_blocks.pack_tile_with_bounds(tile_vectors, k),
            f"{cosine_blocks.TILE_SCHEMA}, {_BOUNDS_SCHEMA}",
        )
    )
    cell_pairs_bc = vectors.sparkSession.sparkContext.broadcast(
        pivots and _find_candidate_cell_pairs(tiles, pivots)
    )

    @pandas_udf("array<long>")
    def find_partner_tiles(cell_ids: pd.Series) -> pd.Series:
        return cell_ids.map(
            lambda cell_id: np.flatnonzero(
                cell_pairs_bc.value[cell_id].repeat(tile_counts)
            )
        )

    return tiles.withColumn("partner", explode(find_partner_tiles("cell")))


def _with_cell(vectors: DataFrame, pivots: dict | None, chunk_size: int) -> DataFrame:
    """Add the nearest pivot as `cell`, and the `angle` to it."""
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivots)

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.iloc[start : start + chunk_size]
                cosines = cosine_blocks.compute_cosine_similarities(
                    cosine_blocks.pack_tile(chunk), pivots_bc.value
                )
                angle = cosine_blocks.cosines_to_angles(cosines.max(axis=1))
                yield chunk.assign(cell=cosines.argmax(axis=1), angle=angle)

    return vectors.mapInPandas(
        assign_cells, f"{_VECTOR_SCHEMA}, cell int, angle double"
    )


def _with_tile(vectors: DataFrame, tile_counts: np.ndarray) -> DataFrame:
    """Hash each vector to a `tile` within its cell. Tile ids are consecutive across cells."""
    first_tile = lit(tile_counts.cumsum() - tile_counts)[col("cell")]
    offset = pmod(xxhash64("item"), lit(tile_counts)[col("cell")])
    return vectors.withColumn("tile", first_tile + offset)


def _find_candidate_cell_pairs(tiles: DataFrame, pivots: dict) -> np.ndarray:
    """Return a mask of the cell pairs where one may hold a neighbour of a vector in the other."""
    pivot_distances = cosine_blocks.cosines_to_angles(
        cosine_blocks.compute_cosine_similarities(pivots, pivots)
    )
    cell_radii, search_radii = np.zeros((2, len(pivot_distances)))
    for cell, *bounds in (
        tiles.groupBy("cell").agg(F.max("radius"), F.max("reach")).collect()
    ):
        cell_radii[cell], search_radii[cell] = bounds
    is_candidate = pivot_distances <= search_radii[:, None] + cell_radii
    return is_candidate | is_candidate.T
