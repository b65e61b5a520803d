"""Shared scratch storage for intermediate results, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import is_local
from tillroll.storage.files import resolve_hadoop_path

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session can do without it."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if not is_local(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path, registered for cleanup if a `scratch_scope` is active."""
    folder = _generate_unique_path(spark)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def new_process_folder(spark: SparkSession) -> str:
    """Create a scratch folder that outlives any `scratch_scope` and is deleted on process exit."""
    fs, path = resolve_hadoop_path(spark, _generate_unique_path(spark))
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return path.toString()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to scratch storage as Parquet and read it back.

    This truncates the lineage, and unlike a checkpoint the copy has a known size and supports
    column pruning. It is deleted when the active `scratch_scope` ends, or else on process exit.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark)
    df.write.parquet(folder)
    if _scoped_folders.get() is None:
        fs, path = resolve_hadoop_path(spark, folder)
        fs.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that `new_scratch_folder` allocated inside the block."""
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            fs, path = resolve_hadoop_path(spark, folder)
            fs.delete(path, True)


def _generate_unique_path(spark: SparkSession) -> str:
    return f"{get_scratch_root(spark).rstrip('/')}/tillroll-{uuid.uuid4().hex}"
