"""Exact Jaccard similarity within cells, computed in tiles of bounded size.

Each cell is partitioned into blocks, and a tile is a pair of blocks. A tile emits one row per
linked set, so a group of n near-duplicates never expands to O(n^2) rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillroll.llm.duplicates.shingles import intersection_sizes, shingle_sets
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize

_SHINGLES_PER_BLOCK = 2**19


def tile_links(
    members: DataFrame,
    texts: DataFrame,
    sets_per_block: int,
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    """Return each set's link count (`links`) and lowest connected set ID (`root`) per tile.

    A pair that shares several cells is counted only in the first. Pairs in the same core are not
    counted.
    """
    return (
        _tiles(members, texts, sets_per_block)
        .groupBy("cell", "left_block", "right_block")
        .applyInArrow(
            lambda tile: _find_links_in_tile(tile, shingle_words, threshold),
            "set_id long, links long, root long",
        )
    )


def _tiles(members: DataFrame, texts: DataFrame, sets_per_block: int) -> DataFrame:
    """Replicate each member's text once for every block that its own block is compared with.

    Core (`inner`) blocks are numbered after non-core (`outer`) blocks and only compared with those.
    """
    in_core = col("core").eqNullSafe(col("cell"))

    def count_blocks(condition: Column) -> Column:
        num_shingles = F.sum(when(condition, col("size")))
        return ceil(
            greatest(
                count_if(condition) / sets_per_block, num_shingles / _SHINGLES_PER_BLOCK
            )
        )

    block_counts = materialize(
        members.groupBy("cell")
        .agg(
            count_blocks(~in_core).alias("outer"), count_blocks(in_core).alias("inner")
        )
        .filter((col("outer") > 1) | (col("inner") > 0))
    )
    id_hash = xxhash64("set_id")
    block = when(in_core, col("outer") + pmod(id_hash, "inner")).otherwise(
        pmod(id_hash, "outer")
    )
    num_tiles = col("outer") + when(in_core, 0).otherwise(col("inner"))
    return (
        lookup_join(members, block_counts, ["cell"])
        .fillna({"outer": 1, "inner": 0})
        .withColumn("cells", collect_list("cell").over(Window.partitionBy("set_id")))
        .filter(num_tiles > 0)
        .join(texts, "set_id")
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .select(
            "cell",
            least(block, "other").alias("left_block"),
            greatest(block, "other").alias("right_block"),
            (block <= col("other")).alias("on_left"),
            (block >= col("other")).alias("on_right"),
            F.filter("cells", lambda cell: cell < col("cell")).alias("earlier_cells"),
            "set_id",
            "copies",
            "core",
            "text",
        )
    )


def _find_links_in_tile(
    tile: pa.Table, shingle_words: int, threshold: float
) -> pa.Table:
    tile = tile.sort_by("set_id")
    ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
    )
    sets = shingle_sets(tile["text"].combine_chunks(), shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])

    intersections = intersection_sizes(sets, left, right)
    is_similar = (
        intersections / (sizes[left, None] + sizes[right] - intersections) >= threshold
    )
    if len(left) == len(right) == len(ids):
        is_similar = np.triu(is_similar, 1)
    rows, columns = np.nonzero(is_similar)
    left_matches = left[rows]
    right_matches = right[columns]

    cores = (
        tile["core"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    should_count = (
        intersection_sizes(list(tile["earlier_cells"].to_numpy()), left, right)[
            is_similar
        ]
        == 0
    )
    should_count &= (cores[left_matches] != cores[right_matches]) | (
        cores[left_matches] < 0
    )

    src = np.concatenate([left_matches, right_matches])
    dst = np.concatenate([right_matches, left_matches])
    links = np.bincount(src, copies[dst] * np.tile(should_count, 2), len(ids))
    roots = ids[_connected_components(len(ids), src, dst)]
    result = pa.table({"set_id": ids, "links": links.astype(np.int64), "root": roots})
    return result.take(np.unique(src))


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with its component's lowest node. Edges must be given in both directions."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels
