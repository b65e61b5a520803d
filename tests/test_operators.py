"""Tests for the distributed operators, checked against brute force on small, skewed inputs."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, groupby, pairwise
from operator import itemgetter
from statistics import mean, pvariance

import pytest

from tests.support import assert_rows, create_df
from tillroll.operators import spelling
from tillroll.operators.clipping import sigma_clip
from tillroll.operators.components import connected_components
from tillroll.operators.heavy_hitters import find_heavy_hitters
from tillroll.operators.itemsets import find_frequent_itemsets
from tillroll.operators.neighbours import find_nearest_neighbours, build_tile_pairs
from tillroll.operators.ordered import (
    exact_percentiles,
    with_running_totals,
    with_previous,
)
from tillroll.operators.pagerank import pagerank
from tillroll.operators.ranking import top_k_per_group

KEY_VALUE_SCHEMA = "key string, at int, value bigint"
SCOPED_NAME_SCHEMA = "id int, scope string, name string"


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.fixture
def groups(configure, chance):
    """Return ordered rows by key, and set enough shuffle partitions that one key spans most of them."""
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = sorted(chance.choices("abcdefg", [1, 5, 1, 60, 1, 20, 1], k=600))
    rows = [
        (key, position, chance.randrange(-50, 200)) for position, key in enumerate(keys)
    ]
    return {key: list(members) for key, members in groupby(rows, itemgetter(0))}


def test_running_totals_carry_across_partitions(spark, groups):
    expected = [
        (*row, running_total, sum(value for *_, value in rows))
        for rows in groups.values()
        for row, running_total in zip(
            rows, accumulate(value for *_, value in rows), strict=True
        )
    ]
    df = create_df(spark, KEY_VALUE_SCHEMA, sum(groups.values(), []))
    assert_rows(with_running_totals(df, ["key"], ["at"], ["value"]), expected)


def test_previous_value_carries_across_all_null_partitions(spark, groups):
    expected = []
    for rows in groups.values():
        previous = None
        for key, position, value in rows:
            sparse_value = value if value % 60 == 0 else None
            expected.append((key, position, sparse_value, previous))
            previous = previous if sparse_value is None else sparse_value
    sparse_df = create_df(spark, KEY_VALUE_SCHEMA, [row[:3] for row in expected])
    assert_rows(with_previous(sparse_df, ["key"], ["at"], "value"), expected)


def test_percentiles_are_exact(spark, groups):
    percentiles = {"least": 0, "p25": 25, "p50": 50, "p99": 99, "most": 100}
    expected = []
    for key, rows in groups.items():
        values = sorted(value for *_, value in rows)
        ranks = [max(math.ceil(p * len(values) / 100), 1) for p in percentiles.values()]
        expected.append((key, len(values), *[values[rank - 1] for rank in ranks]))
    rows = create_df(spark, KEY_VALUE_SCHEMA, sum(groups.values(), []))
    assert_rows(exact_percentiles(rows, ["key"], "value", percentiles), expected)


def test_top_k_per_group_is_exact_for_large_k(spark):
    df = spark.range(9000, numPartitions=6).selectExpr("id % 9 = 0 AS key", "id")
    top_k_df = top_k_per_group(df, ["key"], ["id"], 1500)
    expected = [
        (key, row_id, rank)
        for key in (True, False)
        for rank, row_id in enumerate(
            [n for n in range(9000) if (n % 9 == 0) == key][:1500], 1
        )
    ]
    assert_rows(top_k_df, expected)


def test_sigma_clip_is_exact_at_threshold_and_stops_at_max_iterations(spark, chance):
    samples = {
        "on the limit": [100] * 9 + [2**63 - 1],
        "just beyond": [100] * 10 + [101],
        "one a pass": [1] * 40 + [10**power for power in range(2, 18)],
        "both sides": [10**6 + chance.randrange(9) for _ in range(99)]
        + [1, 2 * 10**6, 999_000],
        "single": [5],
    }
    expected = []
    for key, values in samples.items():
        inliers = list(map(Fraction, values))
        for _ in range(10):
            average, variance = mean(inliers), pvariance(inliers)
            inliers = [
                value for value in inliers if (value - average) ** 2 <= 9 * variance
            ]
        expected += [
            (key, value, n, value in inliers) for value, n in Counter(values).items()
        ]
    rows = [(key, 0, value) for key, values in samples.items() for value in values]
    assert_rows(
        sigma_clip(create_df(spark, KEY_VALUE_SCHEMA, rows), "key", "value", 3, 10),
        expected,
    )


def group_by_component(labels) -> set[frozenset]:
    members = {}
    for node, component in labels:
        members.setdefault(component, set()).add(node)
    return set(map(frozenset, members.values()))


def test_connected_components_of_long_chain_and_large_star(spark):
    chain, star = range(400), range(1000, 1400)
    edges = [*pairwise(chain), *[(n, star[7]) for n in star], (-1, -2), (-2, -1)]
    labels = connected_components(create_df(spark, "a int, b int", edges)).collect()
    assert group_by_component(labels) == {
        frozenset(chain),
        frozenset(star),
        frozenset([-1, -2]),
    }


@pytest.mark.parametrize("stretch", [2, 3, 256])
def test_one_edit_edges_give_same_components_as_brute_force(
    spark, chance, monkeypatch, stretch
):
    def is_one_edit_apart(a: str, b: str) -> bool:
        a, b = sorted([a, b], key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    def find_components(pairs) -> set[frozenset]:
        labels = {name: name for name in names}
        for a, b in pairs:
            labels = {
                name: labels[a] if label == labels[b] else label
                for name, label in labels.items()
            }
        return group_by_component(labels.items())

    names = {
        "".join(chance.choices("ABÉ𝒜 ", k=chance.randint(1, 6))) for _ in range(150)
    }
    names |= {"XYZW", "YXZW"}
    rows = [(n, "here", name) for n, name in enumerate(names)] + [
        (len(names), "there", "XYZ")
    ]
    monkeypatch.setattr(spelling, "_STRETCH", stretch)
    edges_df = spelling.build_one_edit_edges(
        create_df(spark, SCOPED_NAME_SCHEMA, rows), "scope", "name"
    )
    pairs = [(rows[a][-1], rows[b][-1]) for a, b in edges_df.collect()]
    assert all(is_one_edit_apart(*pair) for pair in pairs)
    assert find_components(pairs) == find_components(
        p for p in combinations(names, 2) if is_one_edit_apart(*p)
    )


def test_one_edit_edges_compare_very_long_names_in_full(spark, chance):
    long_name = "".join(chance.choices("ABÉ", k=30_000))
    names = [
        long_name,
        long_name[:-1] + "X",
        long_name[1:],
        "Y" + long_name[1:-1] + "Y",
    ]
    df = create_df(
        spark, SCOPED_NAME_SCHEMA, [(n, "here", name) for n, name in enumerate(names)]
    )
    assert_rows(
        spelling.build_one_edit_edges(df, "scope", "name").distinct(), [(0, 1), (0, 2)]
    )


@pytest.mark.parametrize(("count", "block_size"), [(1, 4096), (3, 4096), (300, 8)])
def test_nearest_neighbours_match_brute_force(spark, chance, count, block_size):
    def make_vector(index: int) -> dict[str, float]:
        if index % 3 == 1:
            return {"a": 2.0, "b": 1.0}
        if index % 50 == 0:
            return {f"only {index}": 1.0}
        return {
            feature: float(chance.randint(1, 6))
            for feature in sorted(chance.sample("abcdefg", 3))
        }

    def cosine_similarity(a: dict, b: dict) -> float:
        dot_product = sum(weight * b.get(feature, 0) for feature, weight in a.items())
        return dot_product / math.hypot(*a.values()) / math.hypot(*b.values())

    vectors = {
        f"{chance.choice('aZ𝒜Ｚ')}{index}": make_vector(index) for index in range(count)
    }
    expected = []
    for item, query_vector in vectors.items():
        candidates = [
            (name, cosine_similarity(query_vector, vector))
            for name, vector in vectors.items()
            if name != item
        ]
        candidates.sort(key=lambda candidate: (-round(candidate[1], 9), candidate[0]))
        expected += [
            (item, rank, *candidate) for rank, candidate in enumerate(candidates[:3], 1)
        ]
    rows = [
        (item, list(vector), list(vector.values())) for item, vector in vectors.items()
    ]
    schema = "item string, features array<string>, weights array<double>"
    assert_rows(
        find_nearest_neighbours(create_df(spark, schema, rows), 3, block_size), expected
    )


def test_dissimilar_tile_pairs_are_pruned(spark, chance):
    rows = [
        (str(n), [f"main {n % 4}", "other"], [99.0, chance.uniform(1, 9)])
        for n in range(3600)
    ]
    vectors_df = create_df(
        spark, "item string, features array<string>, weights array<double>", rows
    )
    tile_pairs = build_tile_pairs(vectors_df, 3, 64).select("tile", "partner").collect()
    assert len(tile_pairs) < len(dict(tile_pairs)) ** 2 / 2


def test_pagerank_with_hub_and_dangling_nodes(spark, chance):
    weights = Counter(
        (chance.choice("hhhhabcde"), chance.choice("hhhbcdxyz")) for _ in range(80)
    )
    nodes = {node for pair in weights for node in pair}
    out_weights, in_weights = (
        Counter(pair[end] for pair in weights.elements()) for end in (0, 1)
    )
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(8):
        dangling_mass = sum(scores[node] for node in nodes - set(out_weights))
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in weights.elements():
            contributions[target] += scores[source] / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    rows = [(*pair, weight) for pair, weight in weights.items()]
    edges_df = create_df(spark, "source string, target string, weight bigint", rows)
    assert_rows(
        pagerank(edges_df, 8),
        [(node, in_weights[node], scores[node]) for node in nodes],
    )


def test_frequent_itemsets_match_brute_force(spark, chance):
    baskets = [sorted(set(chance.choices("aaabbbccdefghij", k=6))) for _ in range(199)]
    baskets.append([*"abcdefghij", *map(str, range(20))])
    counts = Counter(
        s for items in baskets for n in (2, 3, 4) for s in combinations(items, n)
    )
    df = create_df(spark, "items array<string>", [(items[::-1],) for items in baskets])
    assert_rows(
        find_frequent_itemsets(df, Fraction(7, 100), 4),
        [(list(items), n, n / 200) for items, n in counts.items() if n >= 14],
    )


def test_heavy_hitter_threshold_is_inclusive(spark):
    keys = (
        ["hot"] * 400 + ["at"] * 10 + ["below"] * 9 + [f"rare {n}" for n in range(581)]
    )
    result = find_heavy_hitters(
        create_df(spark, "key string", zip(keys)), ["key"], Fraction(1, 100)
    )
    assert_rows(result, [("hot", 400, 1000), ("at", 10, 1000)])
