"""Test source mixing: targets, min-cost flow against exhaustive search, and document sampling."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_doc,
    documents,
    keeps_awkward_columns,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, create_df
from tillroll.llm import queries
from tillroll.llm.mixing import mix as mixing
from tillroll.llm.mixing.flow import capped_targets, min_cost_flow
from tillroll.llm.mixing.mix import mix_sources


def test_redistributes_excess_from_capped_sources():
    sizes = {"tiny": 1, "small": 14, "large": 85, None: 0}
    targets = capped_targets(sizes, dict.fromkeys(sizes, 1), total=100, max_epochs=3)
    assert targets == {"tiny": 3, "small": 42, "large": 55, None: 0}


@pytest.mark.parametrize("seed", range(25))
def test_finds_maximum_flow_with_minimum_repetition(seed):
    def objective(outflows: tuple[int, ...]) -> tuple[int, int]:
        return sum(outflows), -sum(amount * (amount + 1) for amount in outflows)

    def is_feasible(outflows: tuple[int, ...]) -> bool:
        """Check that no subset of patterns supplies more than the total quota of its sources."""
        return all(
            sum(
                amount
                for amount, chosen in zip(outflows, subset, strict=True)
                if chosen
            )
            <= limit
            for subset, limit in demand.items()
        )

    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "b", "c")], 3
    )
    quotas = {source: rng.randrange(22) for source in "abc"}
    demand = {
        subset: sum(
            quotas[s]
            for s in "abc"
            if any(s in p * n for p, n in zip(patterns, subset))
        )
        for subset in product((0, 1), repeat=3)
    }
    flow = min_cost_flow(dict.fromkeys(patterns, 16), quotas, max_epochs=1)
    assert all(sum(flow[p].get(s, 0) for p in patterns) <= quotas[s] for s in quotas)
    best = max(map(objective, filter(is_feasible, product(range(17), repeat=3))))
    assert objective(tuple(sum(flow[pattern].values()) for pattern in patterns)) == best


def test_assigns_shared_documents_to_avoid_upsampling(spark):
    memberships = (
        [["web"]] * 60 + [["web", "books", "web"]] * 30 + [["books"]] * 10 + [[]]
    )
    docs = create_df(
        spark, "doc_id bigint, source array<string>", enumerate(memberships)
    )
    mix = mix_sources(docs, lit(10), {"web": 3, "books": 2}, total=1000)
    assert mix.sizes == {"web": 900, "books": 400}
    assert mix.routed == mix.targets == {"web": 600, "books": 400}
    rows = mix.documents.collect()
    assert Counter(row.copies for row in rows) == {1: 100, 0: 1}
    assert {tuple(row.credits) for row in rows if len(row.source) > 1} == {
        (("books", 10.0),)
    }


def test_skewed_sources_are_sampled_evenly_to_target_regardless_of_partitioning(
    spark, as_if_large
):
    def run_mix(partitions: int, seed: int = 0) -> list:
        docs = spark.range(20_000, numPartitions=partitions).selectExpr(
            "id AS doc_id",
            "if(id % 10 = 0, 'rare', 'hot') AS source",
            "1 + id % 97 AS size",
        )
        mix = mix_sources(docs, col("size"), {"hot": 3, "rare": 1}, seed=seed)
        return sorted(mix.documents.drop("credits").collect())

    rows = run_mix(partitions=1)
    total = sum(row.size for row in rows)
    for source, share, epochs in [("hot", 0.75, {0, 1}), ("rare", 0.25, {2, 3})]:
        source_rows = [row for row in rows if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            share * total, abs=5
        )
        assert {row.copies for row in source_rows} == epochs
    assert rows == run_mix(partitions=5) != run_mix(partitions=1, seed=1)


def test_each_source_is_close_to_target_on_sample_data(spark, data_root):
    rows = queries.source_mix(spark, str(data_root / "sf0.01")).collect()
    sources = sorted({row.source for row in rows})
    total = sum(row.size for row in rows)
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    for source, weight in weights.items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert source_rows[0].target == pytest.approx(
            total * weight / sum(weights.values())
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.02
        )


def test_null_source_sorts_last_and_small_sources_are_capped_at_three_epochs(
    spark, tmp_path
):
    rows = [make_doc(n, "one two", source="B") for n in range(19)]
    rows += [
        make_doc(19, "x", source="a"),
        make_doc(20, "y", source=None),
        make_doc(21, None, source=None),
    ]
    mix = queries.source_mix(spark, write_corpus(tmp_path, documents=rows))
    assert_rows(
        mix.groupBy("source", "source_size", "target").agg(F.sum("taken"), count("*")),
        [("B", 38, 34.0, 34, 19), ("a", 1, 3.0, 3, 1), (None, 1, 3.0, 3, 2)],
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [make_doc(n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    rows += [
        make_doc(None, "no id"),
        make_doc(98, "x", n_chars=-1),
        make_doc(99, "x", source="unweighted"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    size = 2 * sum(len(text or "") for text in EDGE_CASE_TEXTS) + len("no id")
    sampled = mix_sources(docs, col("n_chars"), {"web": 1}, total=2 * size).rows()
    assert sampled.columns == docs.columns and all(
        map(keeps_awkward_columns, sampled.collect())
    )
    expected = {n: 4 for n, text in enumerate(EDGE_CASE_TEXTS) if text} | {None: 2}
    assert Counter(row.doc_id for row in sampled.collect()) == expected


def test_rejects_too_many_source_combinations(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 2)
    with pytest.raises(ValueError, match="combinations of sources"):
        mix_sources(
            documents(spark, [make_doc(n, "x", source=str(n)) for n in range(3)]),
            lit(1),
            {},
        )
