"""Small-file I/O and rename helpers for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and fully qualified path for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the normalized, fully qualified form of `location`."""
    return resolve_hadoop_path(spark, location)[1].toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def sibling_path(spark: SparkSession, location: str, name: str) -> str:
    """Return the path of `name` in the parent folder of `location`."""
    _, path = resolve_hadoop_path(spark, location)
    return f"{path.getParent().toString().rstrip('/')}/{name}"


@contextmanager
def draft_beside(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a hidden staging folder for output to be renamed to `location`; delete it on exit."""
    staging_dir = sibling_path(spark, location, f".draft-{uuid.uuid4().hex}")
    fs, path = resolve_hadoop_path(spark, staging_dir)
    fs.mkdirs(path)
    try:
        yield staging_dir
    finally:
        fs.delete(path, True)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    fs, path = resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if it exists."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file. Fails if it exists."""
    fs, path = resolve_hadoop_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(bytearray(content))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fails if `target` exists."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def concatenate(spark: SparkSession, pieces: Sequence[str], target: str) -> None:
    """Concatenate `pieces` into a new file. The inputs must share a folder and may be removed.

    Uses native concat where supported, which only relinks blocks. Otherwise streams the bytes.
    """
    fs, target_path = resolve_hadoop_path(spark, target)
    first, *rest = (resolve_hadoop_path(spark, part)[1] for part in pieces)
    rest = [path for path in rest if fs.getFileStatus(path).getLen()]
    if not rest or fs.hasPathCapability(first, "fs.capability.paths.concat"):
        for path in rest:
            fs.concat(
                first, _java_array(spark, spark._jvm.org.apache.hadoop.fs.Path, path)
            )
        rename(spark, pieces[0], target)
        return
    with closing(fs.create(target_path, False)) as output_stream:
        for path in (first, *rest):
            with closing(fs.open(path)) as input_stream:
                input_stream.transferTo(output_stream)


def replace_atomically(spark: SparkSession, source: str, target: str) -> None:
    """Atomically replace the file `target` with the file `source`."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = _java_array(spark, hadoop.Options.Rename, hadoop.Options.Rename.OVERWRITE)
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(source_path, target_path, options)


def _java_array(
    spark: SparkSession, kind: JavaClass, element: JavaObject
) -> JavaObject:
    array = spark.sparkContext._gateway.new_array(kind, 1)
    array[0] = element
    return array
