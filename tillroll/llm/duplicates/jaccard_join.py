"""Similarity self-join of a corpus, returning duplicate classes and link counts instead of pairs.

1. Texts are sketched, and identical shingle sets are deduplicated into one weighted set.
2. `PathSearchConfig` groups candidate sets into buckets using only the sketches.
3. Overlapping buckets are merged into cells, so a set is fetched about once, not once per run.
4. Most members of a very large cell are resolved by comparison with its centre (see `crowds`).
5. All remaining pairs in a cell are compared exactly (see `tiles`).

Full texts are only compared for sets assigned to a cell; most documents need only a sketch.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    nvl,
    when,
)

from tillroll.llm.duplicates.chosen_paths import PathSearchConfig
from tillroll.llm.duplicates.crowds import core_links, prune_large_cells
from tillroll.llm.duplicates.shingles import SKETCH_SCHEMA, sketches
from tillroll.llm.duplicates.tiles import tile_links
from tillroll.llm.tasks import with_computed_columns
from tillroll.llm.texts import WORD_PATTERN, sanitize_text
from tillroll.operators.components import connected_components
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize


def jaccard_join(
    docs: DataFrame,
    search: PathSearchConfig = PathSearchConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    sets_per_block: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates and return each input row's integer ID, `class_id` and `n_links`.

    Two rows are linked if the Jaccard similarity of their `shingle_words`-word shingle sets is at
    least `search.threshold`. Case and punctuation are preserved, and a shorter text is a single
    shingle. Every link is verified on the full sets. A class is a connected component, identified
    by its smallest ID. `n_links` counts the other rows linked to a row, including exact duplicates.

    A row with a null ID, null text or no words has no links and forms its own class. Repeated rows
    count as exact duplicates. Each ID should map to one text: if different texts share an ID, only
    one of them is compared with other documents, and they all get its class.
    """
    texts = docs.select(col(id_col).cast("long"), sanitize_text(text_col)).toDF(
        "id", "text"
    )
    text_to_sketch = when(col("id").isNull(), "").otherwise(col("text"))
    sketched = materialize(
        with_computed_columns(
            texts, text_to_sketch, SKETCH_SCHEMA, partial(sketches, shingle_words)
        ).drop("text")
    )
    sets = materialize(_deduplicate_sets(sketched))
    members = _assign_cells(sets, search.buckets(sets))
    member_texts = _get_member_texts(members, texts)
    settings = sets_per_block, shingle_words, search.threshold
    members = prune_large_cells(members, member_texts, *settings)
    links = tile_links(members, member_texts, *settings).unionByName(
        core_links(members)
    )

    set_classes = lookup_join(sets, _assign_classes(links), ["set_id"]).select(
        "digest",
        coalesce("class_id", "set_id").alias("class_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    return lookup_join(
        sketched, materialize(set_classes.filter("n_links > 0")), ["digest"]
    ).select(
        col("id").alias(id_col),
        coalesce("class_id", "id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def deduplicate_by_class(
    docs: DataFrame, classes: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the smallest ID per `jaccard_join` class."""
    is_canonical = col(id_col) == col("class_id")
    is_duplicate_id = col("count") > 1
    linked = classes.filter("n_links > 0").groupBy(id_col, "class_id").count()
    duplicates = materialize(linked.filter(~is_canonical | is_duplicate_id))
    deduplicated = lookup_join(docs, duplicates.select(id_col), [id_col], "left_anti")
    if not (canonical_ids := duplicates.filter(is_canonical).select(id_col)).isEmpty():
        deduplicated = deduplicated.union(
            lookup_join(docs, canonical_ids, [id_col], "left_semi").dropDuplicates(
                [id_col]
            )
        )
    return deduplicated.select(
        *(f"`{name.replace('`', '``')}`" for name in docs.columns)
    )


def _deduplicate_sets(sketched: DataFrame) -> DataFrame:
    sketch_aggs = (
        first(name).alias(name)
        for name in ("size", "minhashes", "low_bits", "high_bits")
    )
    return (
        sketched.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("id").alias("set_id"), count("*").alias("copies"), *sketch_aggs)
    )


def _assign_cells(sets: DataFrame, buckets: DataFrame) -> DataFrame:
    """Merge buckets into cells, returning one row per set and `cell` with its `copies` and `size`.

    A bucket's cell is the lowest ID among the buckets that contain its leader. This is one hop, not
    a transitive closure, so a long chain of overlapping buckets does not become one cell.
    """
    buckets = materialize(buckets)
    leader_cells = buckets.groupBy("set_id").agg(F.min("leader")).toDF("leader", "cell")
    return materialize(
        lookup_join(buckets, materialize(leader_cells), ["leader"])
        .join(sets.select("set_id", "copies", "size"), "set_id")
        .groupBy("set_id", "cell")
        .agg(F.max("copies").alias("copies"), F.max("size").alias("size"))
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    non_blank = texts.withColumnRenamed("id", "set_id").filter(
        col("text").rlike(WORD_PATTERN)
    )
    member_texts = lookup_join(
        non_blank, members.select("set_id"), ["set_id"], "left_semi"
    )
    return materialize(member_texts.groupBy("set_id").agg(F.max("text").alias("text")))


def _assign_classes(links: DataFrame) -> DataFrame:
    """Sum each set's link counts across tiles and assign its `class_id`.

    Only sets with multiple distinct roots require a connected components pass.
    """
    totals = materialize(
        links.groupBy("set_id").agg(
            F.sum("links").alias("links"),
            F.min("root").alias("node"),
            collect_set("root").alias("roots"),
        )
    )
    root_edges = totals.select(
        col("node").alias("a"), explode("roots").alias("b")
    ).filter("a != b")
    if root_edges.isEmpty():
        return totals.select("set_id", "links", col("node").alias("class_id"))
    components = connected_components(root_edges)
    min_nodes = materialize(
        components.groupBy("component").agg(F.min("node").alias("first"))
    )
    labelled = lookup_join(
        lookup_join(totals, components, ["node"]), min_nodes, ["component"]
    )
    return materialize(
        labelled.select("set_id", "links", nvl("first", "node").alias("class_id"))
    )
