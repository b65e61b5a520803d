"""Shared helpers for training with Spark ML."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, lit, struct, to_json
from pyspark.sql.types import StructType

# Estimators run dozens of iterations, so tasks need enough rows to amortize their startup overhead.
_ROWS_PER_TASK = 25_000
_MAX_TASKS = 8192


def order_deterministically(df: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Repartition and sort `row_count` rows by their unique `key` so training is reproducible."""
    num_partitions = min(row_count // _ROWS_PER_TASK + 1, _MAX_TASKS)
    return df.repartition(num_partitions, *key).sortWithinPartitions(*key)


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse feature vector from ascending `indices` and their `values`.

    Spark cannot cast to its vector type but can parse it from JSON, which avoids a Python UDF.
    """
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return from_json(
        to_json(struct(vector)), StructType().add("vector", VectorUDT())
    ).vector
