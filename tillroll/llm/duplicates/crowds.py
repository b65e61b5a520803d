"""Linear-time pruning of most comparisons in very large cells, with no false or missed links.

A cell (a group of candidate sets) becomes large when its documents share a common text, such as a
template or quoted passage. The cell's *centre* estimates that text and gives two exact rules:

- Jaccard distance satisfies the triangle inequality, so the sets within half the maximum distance
  of the centre (the *core*) are all linked to each other and need no pairwise comparison.
- A set has no link in the cell if too many of its shingles occur in no other member.

A poor centre estimate leaves more sets to compare, which affects runtime but not the result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.duplicates.shingles import shingle_sets
from tillroll.llm.tasks import with_computed_columns
from tillroll.operators.ranking import top_k_per_group
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize
from tillroll.plans.sizing import materialize_if_large

_CENTRE_SAMPLE_SIZE = 9
_FLOAT_TOLERANCE = 1e-9


def prune_large_cells(
    members: DataFrame,
    texts: DataFrame,
    cell_size_threshold: int,
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    """Filter materialized `members` (`cell`, `set_id`, ...) to those that may have a link.

    Adds `core`: the lowest ID among cells with more than `cell_size_threshold` sets whose core
    contains the set, or null if there is none.
    """
    cell_sizes = members.groupBy("cell").count()
    large_cells = materialize(
        cell_sizes.filter(col("count") > cell_size_threshold).select("cell")
    )
    if large_cells.isEmpty():
        return members.withColumn("core", lit(None).cast("long"))

    member_texts = lookup_join(members, large_cells, ["cell"], "left_semi").join(
        texts, "set_id"
    )
    distances = _compute_centre_distances(
        member_texts, _compute_cell_centres(member_texts, shingle_words), shingle_words
    )
    member_keys = ["cell", "set_id"]
    member_stats = (
        distances.select(*member_keys, "distance")
        .unionByName(_find_unique_shingles(distances), allowMissingColumns=True)
        .unionByName(members, allowMissingColumns=True)
        .groupBy(member_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("copies", "size", "distance", "unshared")
            )
        )
    )
    in_core = col("distance") < (1 - threshold) / 2 - _FLOAT_TOLERANCE
    core = F.min(when(in_core, col("cell"))).over(Window.partitionBy("set_id"))
    similarity_upper_bound = (col("size") - zeroifnull("unshared")) / col("size")
    return materialize(
        member_stats.filter(similarity_upper_bound >= threshold).select(
            *members.columns, core.alias("core")
        )
    )


def core_links(members: DataFrame) -> DataFrame:
    """Return each core set's in-core link count (`links`) and its core's lowest set ID (`root`)."""
    core_members = members.filter(col("core") == col("cell"))
    core_stats = core_members.groupBy("core").agg(
        F.sum("copies").alias("rows"), F.min("set_id").alias("root")
    )
    return lookup_join(core_members, materialize_if_large(core_stats), ["core"]).select(
        "set_id", (col("rows") - col("copies")).alias("links"), "root"
    )


def _compute_cell_centres(member_texts: DataFrame, shingle_words: int) -> DataFrame:
    """Estimate each cell's centre as the shingles found in a majority of its sampled members."""

    def compute_centre(cell_sample: pa.Table) -> pa.Table:
        sets = shingle_sets(cell_sample["text"].combine_chunks(), shingle_words)
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        centre = shingles[2 * counts > len(sets)].tobytes()
        return pa.table({"cell": cell_sample["cell"][:1], "centre": [centre]})

    sample = top_k_per_group(
        member_texts, ["cell"], [xxhash64("set_id")], _CENTRE_SAMPLE_SIZE
    )
    return materialize(
        sample.groupBy("cell").applyInArrow(compute_centre, "cell long, centre binary")
    )


def _compute_centre_distances(
    member_texts: DataFrame, centres: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute each member's Jaccard `distance` to the centre and its extra shingles (`beyond`)."""

    def compare_to_centre(rows: pa.StructArray) -> list:
        distances, extra_shingles = [], []
        sets = shingle_sets(rows.field("text"), shingle_words)
        for shingles, centre_bytes in zip(
            sets, rows.field("centre").to_pylist(), strict=True
        ):
            centre = np.frombuffer(centre_bytes, np.uint64)
            extra = np.setdiff1d(shingles, centre, assume_unique=True)
            distances.append(
                1 - (len(shingles) - len(extra)) / (len(centre) + len(extra))
            )
            extra_shingles.append(extra.view(np.int64))
        return [distances, extra_shingles]

    schema = "distance double, beyond array<long>"
    joined = lookup_join(member_texts, centres, ["cell"])
    compared = with_computed_columns(
        joined, struct("text", "centre"), schema, compare_to_centre
    )
    return materialize(compared.select("cell", "set_id", "distance", "beyond"))


def _find_unique_shingles(distances: DataFrame) -> DataFrame:
    """Return one row per shingle that is not in the centre and is unique to one set in its cell."""
    return (
        distances.select("cell", "set_id", explode("beyond").alias("shingle"))
        .groupBy("cell", "shingle")
        .agg(F.min("set_id").alias("set_id"), count("*").alias("unshared"))
        .filter(col("unshared") == 1)
        .drop("shingle")
    )
