"""Size estimates for choosing between small-data optimizations and plans that scale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    lit,
    map_entries,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillroll.plans.scratch import materialize

BROADCAST_LIMIT_KEY = "spark.tillroll.broadcastLimitBytes"
SORT_TASK_LIMIT_KEY = "spark.tillroll.sortTaskBytes"
REPLAY_BATCH_LIMIT_KEY = "spark.tillroll.replayBatchBytes"

_DEFAULT_LIMITS = {
    BROADCAST_LIMIT_KEY: 32 * 2**20,
    SORT_TASK_LIMIT_KEY: 32 * 2**20,
    REPLAY_BATCH_LIMIT_KEY: 256 * 2**30,
}
_SLOT_BYTES = 8
_FILES_FOR_ONE_TASK = 8


def get_byte_limit(df: DataFrame, conf_key: str) -> int:
    """Return the byte limit set for `conf_key` in the session of `df`, or its default."""
    return int(df.sparkSession.conf.get(conf_key, str(_DEFAULT_LIMITS[conf_key])))


def estimate_stored_bytes(df: DataFrame) -> int:
    """Estimate the compressed size of `df` from its input file sizes, without running a job.

    Filters and aggregations are assumed to keep every row, and joins to multiply them.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the in-memory size of `df` is within `spark.tillroll.broadcastLimitBytes`.

    The compression ratio is unbounded, so rows are measured even if the files fit the limit.
    """
    limit = get_byte_limit(df, BROADCAST_LIMIT_KEY)
    if estimate_stored_bytes(df) > limit:
        return False
    if len(df.inputFiles()) <= _FILES_FOR_ONE_TASK:
        df = df.coalesce(1)
    [(memory_bytes,)] = df.agg(
        F.sum(_estimate_value_bytes(struct("*"), df.schema))
    ).collect()
    return (memory_bytes or 0) <= limit


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` if that is needed for `can_broadcast` to determine its size.

    A result of small input is cheap to measure and stays lazy. A result of large input is
    estimated as large until it is materialized. It is rebalanced into few files first, because
    thousands of nearly empty files would inflate the estimate again.
    """
    is_small = estimate_stored_bytes(df) <= get_byte_limit(df, BROADCAST_LIMIT_KEY)
    return df if is_small else materialize(df.hint("rebalance"))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured in the session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate how many bytes a value occupies in a Spark row."""
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = octet_length(value).cast("long")
        case StructType():
            payload_bytes = lit(
                sum(
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in data_type
                )
            )
        case ArrayType(elementType=element_type):
            zero = lit(0).cast("long")
            payload_bytes = aggregate(
                value, zero, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
            )
        case MapType(keyType=key_type, valueType=value_type):
            entry_type = StructType().add("key", key_type).add("value", value_type)
            payload_bytes = _estimate_value_bytes(
                map_entries(value), ArrayType(entry_type)
            )
        case _:
            return _SLOT_BYTES
    return zeroifnull(payload_bytes) + 2 * _SLOT_BYTES
