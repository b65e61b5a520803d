"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.plans.evaluation import unique_column_name, with_column_once
from tillroll.plans.scratch import new_process_folder
from tillroll.storage.files import write_bytes

SLICE_BYTES = 2**21

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * 2**20

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    compute: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Add the columns declared in `output_ddl` by running `compute` on `input_col` in an Arrow UDF.

    `compute` receives at most `SLICE_BYTES` of values per call, or a single oversized value, and
    returns one array or list per output column. Only `input_col` leaves the JVM.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            _release_freed_memory()
            for values in iter_batch_slices(batch):
                results = zip(compute(values), fields, strict=True)
                arrays = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    result_col = unique_column_name(df, "computed")
    return (
        with_column_once(df, result_col, compute_udf(input_col))
        .withColumns({name: col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def iter_batch_slices[T: (pa.Array, pa.RecordBatch)](batch: T) -> Iterator[T]:
    """Yield consecutive slices of `batch`, each at most `SLICE_BYTES` or a single row."""
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        mid = len(batch) // 2
        yield from iter_batch_slices(batch.slice(0, mid))
        yield from iter_batch_slices(batch.slice(mid))
    elif len(batch):
        yield batch


def flatten_string_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to boundary offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position in that segment, given segment lengths."""
    segment_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_idx,
        np.arange(len(segment_idx)) - lengths_to_offsets(lengths)[segment_idx],
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame that Spark can read without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on all executors, including those added later.

    Also caps Arrow batches at a few MB unless the session sets its own limit. Otherwise several
    copies of a 10,000-document batch would be held in off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts:
            zip_path = f"{new_process_folder(spark)}/tillroll-tasks.zip"
            write_bytes(spark, zip_path, _zip_library())
            spark.sparkContext.addPyFile(zip_path)
            _prepared_contexts.add(spark.sparkContext)


def _release_freed_memory() -> None:
    """Release unused Arrow memory so reused workers do not retain earlier jobs' peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, module in _iter_modules(files("tillroll"), "tillroll"):
            archive.writestr(name, module.read_bytes())
    return buffer.getvalue()


def _iter_modules(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
