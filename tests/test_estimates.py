"""Test sketches and sampling against exact results from DuckDB."""

import math
from collections import Counter

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import connect_duckdb, transactions, txn
from tillroll.analytics import estimates, queries
from tillroll.crosscheck import crosscheck_sql


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_root, tmp_path):
    return (
        data_root / "sf0.1"
        if request.param == "sample"
        else write_edge_case_tables(tmp_path)
    )


def collect_approx_and_exact(
    spark, data_dir, query, sql_name: str
) -> tuple[list, list]:
    exact_rows = (
        connect_duckdb(data_dir).execute(crosscheck_sql(query, sql_name)).fetchall()
    )
    return sorted(query(spark, str(data_dir)).collect()), sorted(exact_rows)


def test_distinct_counts_are_within_five_percent(spark, folder):
    approx_rows, exact_rows = collect_approx_and_exact(
        spark, folder, queries.approx_distinct_by_location, "exact_distinct_by_location"
    )
    for approx, exact in zip(approx_rows, exact_rows, strict=True):
        assert approx[:2] == exact[:2]
        assert approx[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    approx_rows, exact_rows = collect_approx_and_exact(
        spark, folder, queries.approx_ticket_quantiles, "sorted_tickets_by_category"
    )
    for row, (mcc, amounts) in zip(approx_rows, exact_rows, strict=True):
        assert row[:2] == (mcc, len(amounts))
        for estimate, per_mille in zip(row[2:], (500, 900, 990), strict=True):
            min_rank = max((per_mille - 5) * len(amounts) // 1000, 1)
            max_rank = math.ceil((per_mille + 5) * len(amounts) / 1000)
            assert amounts[min_rank - 1] <= estimate <= amounts[max_rank - 1]


def test_stratified_sample_covers_all_locations_with_correct_weights(spark, folder):
    sample, population = collect_approx_and_exact(
        spark, folder, queries.sample_by_location, "sample_population"
    )
    stratum_sizes = Counter(row[1] for row in population)
    sample_sizes = Counter(row.location for row in sample)
    assert len({row[:-1] for row in sample} & set(population)) == len(sample)
    assert sample_sizes == {
        location: min(size, 100) for location, size in stratum_sizes.items()
    }
    assert all(
        row.weight == stratum_sizes[row.location] / sample_sizes[row.location]
        for row in sample
    )


def test_sample_is_uniform_and_depends_only_on_rows_and_seed(spark):
    def sample_txn_ids(df, seed: int) -> set[int]:
        return {
            row.txn_id for row in estimates.sample_by_location(df, 400, seed).collect()
        }

    df = transactions(spark, map(txn, [*range(2000), *list(range(500)) * 9]))
    sample = sample_txn_ids(df, 42)
    assert sum(txn_id < 500 for txn_id in sample) == pytest.approx(100, abs=30)
    assert sample == sample_txn_ids(df.repartition(5), 42) != sample_txn_ids(df, 43)
