"""Read CSV exports as one row per line.

Jobs that read exports take a *lines* DataFrame with the columns `file_name`, `line_text`,
`is_header` (the line equals line 1 of its file) and `column_names` (the fields of line 1, or
null if it is missing). *Numbered* lines also have a 1-based `line_no`. `file_name` is the path
relative to the input directory, so it stays the same when that directory is moved.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)

from tillroll.functions.csv_fields import split_fields, unquoted
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize, new_scratch_folder
from tillroll.plans.sizing import materialize_if_large
from tillroll.storage import files

# Reading this much of a file costs about as much as starting a Python task for it.
_SMALL_FILE_BYTES = 4 * 2**20
_WHOLE_FILE_SPLIT_SIZE = "1024g"
_BYTE_ORDER_MARK = "\ufeff"
_GLOB_CHARACTERS = frozenset("*?[{")


def read_table_lines(table_df: DataFrame) -> DataFrame:
    """Return numbered lines from a table of `file_name`, `line_no` and `line_text`."""
    return _with_headers(
        table_df, materialize_if_large(table_df.filter(col("line_no") == 1))
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from the text files at `path`, which may be a file, directory or glob pattern.

    Apart from the first few MB of each file, read for its header, the input is scanned once, in
    parallel splits.
    """
    lines_df = _with_headers(
        _read_text(spark, path).drop("block_start"), _read_first_lines(spark, path)
    )
    return lines_df.withColumn("file_name", _relative_file_path(spark, path))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `read_lines` and add line numbers.

    Numbering takes an extra pass to count the lines in each split. The lines are not shuffled.
    """
    text_df = _read_text(spark, path).withColumn(
        "position", monotonically_increasing_id()
    )
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_stats_df = materialize(
        text_df.groupBy("file_name", "block_start")
        .agg(count("*").alias("block_lines"), F.min("position").alias("first_position"))
        .withColumn(
            "lines_before",
            coalesce(F.sum("block_lines").over(preceding_window), lit(0)),
        )
    )

    offset = col("position") - col("first_position")
    error_message = "the input was split differently in two passes; set spark.sql.files.minPartitionNum"
    line_no = when(
        offset.between(0, col("block_lines") - 1), col("lines_before") + offset + 1
    ).otherwise(raise_error(error_message))
    numbered_df = lookup_join(
        text_df, block_stats_df, ["file_name", "block_start"]
    ).select("file_name", line_no.alias("line_no"), "line_text")
    lines_df = _with_headers(numbered_df, _read_first_lines(spark, path))
    return lines_df.withColumn("file_name", _relative_file_path(spark, path))


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line_text"),
    )


def _relative_file_path(spark: SparkSession, path: str) -> Column:
    """Return each file's path relative to the deepest directory in `path` before any glob."""
    fs, root = files.resolve_hadoop_path(spark, path)
    while _GLOB_CHARACTERS & set(root.toUri().getPath()) or fs.isFile(root):
        root = root.getParent()
    root_uri_pattern = rf"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{root.depth()}}}/"
    encoded_path = regexp_replace("file_name", root_uri_pattern, "")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _read_first_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read line 1 of each file. Small files share tasks, and large files are not fully scanned."""
    is_uncompressed = lower("_metadata.file_name").endswith(".csv")
    is_small = is_uncompressed & (col("_metadata.file_size") <= _SMALL_FILE_BYTES)
    header_dfs = _read_small_file_headers(
        spark, path, is_small
    ), _read_large_file_headers(spark, path, ~is_small)
    scratch_dir = new_scratch_folder(spark)
    for headers_df in header_dfs:
        headers_df.hint("rebalance").write.parquet(scratch_dir, mode="append")
    return spark.read.schema("file_name string, line_text string").parquet(scratch_dir)


def _read_small_file_headers(
    spark: SparkSession, path: str, file_filter: Column
) -> DataFrame:
    """Read each matching file whole and extract line 1 as Spark's line reader would."""
    first_line = substring_index(substring_index("value", "\n", 1), "\r", 1)
    line_without_bom = when(
        first_line.startswith(_BYTE_ORDER_MARK), substr(first_line, lit(2))
    ).otherwise(first_line)
    contents_df = spark.read.text(path, wholetext=True).filter(file_filter)
    return contents_df.select("_metadata.file_path", line_without_bom).toDF(
        "file_name", "line_text"
    )


def _read_large_file_headers(
    spark: SparkSession, path: str, file_filter: Column
) -> DataFrame:
    """Read line 1 of each matching file in its own task, stopping after the first Arrow batch."""
    header_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("fs."):
            header_session.conf.set(key, value)
    header_session.conf.set("spark.sql.files.maxPartitionBytes", _WHOLE_FILE_SPLIT_SIZE)
    header_session.conf.set("spark.sql.files.openCostInBytes", _WHOLE_FILE_SPLIT_SIZE)
    header_session.conf.unset("spark.sql.files.maxPartitionNum")

    def take_first_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.slice(0, 1) for batch in islice(batches, 1))

    text_df = _read_text(header_session, path).filter(file_filter)
    first_rows_df = text_df.mapInArrow(take_first_row, text_df.schema)
    return first_rows_df.filter(col("block_start") == 0).drop("block_start")


def _with_headers(lines_df: DataFrame, first_lines_df: DataFrame) -> DataFrame:
    line_text = col("line_text")
    headers_df = first_lines_df.select(
        "file_name",
        line_text.alias("header"),
        transform(split_fields(line_text), unquoted).alias("column_names"),
    )
    return lookup_join(lines_df, headers_df, ["file_name"]).select(
        *lines_df.columns,
        line_text.eqNullSafe(col("header")).alias("is_header"),
        "column_names",
    )
