"""Cross-check every query that has equivalent SQL against the result of that SQL in DuckDB.

Each query runs on the sample tables, on empty tables, and on edge-case rows with the large-data
code paths forced.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_DATA_CONF, assert_rows, connect_duckdb, write_tables
from tillroll.catalog import QUERIES
from tillroll.crosscheck import crosscheck_sql
from tillroll.plans.scratch import scratch_scope

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def assert_agrees(spark: SparkSession, name: str, folder: Path) -> None:
    expected = connect_duckdb(folder).execute(crosscheck_sql(QUERIES[name]))
    types = [(column, str(dtype).lower()) for column, dtype, *_ in expected.description]
    with scratch_scope(spark):
        actual = QUERIES[name](spark, str(folder))
        assert actual.dtypes == [
            (column, SPARK_TYPES.get(dtype, dtype)) for column, dtype in types
        ]
        assert_rows(actual, expected.fetchall())


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, session, data_root, tmp_path_factory):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark jobs."""
    spark, folder = session.newSession(), data_root / "sf0.01"
    if request.param == "empty":
        folder = write_tables(tmp_path_factory.mktemp("empty"))
    if request.param == "odd":
        folder = write_edge_case_tables(tmp_path_factory.mktemp("odd"))
        for key, value in LARGE_DATA_CONF.items():
            spark.conf.set(key, value)

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [
        case["name"] for case in selected if case["comparisons"] == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(assert_agrees, spark, name, folder) for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if crosscheck_sql(QUERIES[name])]
)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
