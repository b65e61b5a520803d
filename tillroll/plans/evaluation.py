"""Helpers that avoid re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Like `withColumn`, but later filters use the computed column instead of computing it again.

    Predicate pushdown inlines a projected expression into the filter, which would parse each
    amount or split each line several times. Spark does not push a filter below the generator that
    produces its column. Filters on other columns are still pushed down to the scan.
    """
    return rows.withColumn(name, explode(array(value)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name based on `name` that does not collide with any in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name.lower() in existing_names:
        name += "_"
    return name
