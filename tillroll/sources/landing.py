"""Streaming file sources for landing directories and replays of stored tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.plans.scratch import new_scratch_folder
from tillroll.plans.sizing import (
    REPLAY_BATCH_LIMIT_KEY,
    get_byte_limit,
    estimate_stored_bytes,
)
from tillroll.sources.tables import SCHEMAS, Tables

FILES_PER_BATCH = 1000
_COPIED_FILES_PER_BATCH = 4


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files in `input_dir` using the schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the CSV exports in `input_dir` as a single `line_text` column."""
    text_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        input_dir
    )
    return text_df.select(col("value").alias("line_text"))


def replay_table(
    tables: Tables,
    table_name: str,
    columns: Sequence[str] = ("*",),
    min_batches: int = 3,
) -> DataFrame:
    """Replay `columns` of a stored table in at least `min_batches` micro-batches, for backfills.

    The table's files are streamed in place. If there are too few, each input split is first
    copied into smaller files, without a shuffle. Batches of a large table are capped at
    `spark.tillroll.replayBatchBytes`, or one file, which bounds the work lost to an interruption.
    """
    table_df = tables.read(table_name)
    path = tables.path(table_name)
    selected_df = table_df.select(*columns)
    byte_limit = get_byte_limit(table_df, REPLAY_BATCH_LIMIT_KEY)
    is_large = estimate_stored_bytes(table_df) > byte_limit
    min_batches = max(
        min_batches, math.ceil(estimate_stored_bytes(table_df) / byte_limit)
    )
    file_count = len(selected_df.inputFiles())
    if file_count < min_batches:
        path = new_scratch_folder(tables.spark)
        rows_per_file = (
            selected_df.count() // (min_batches * _COPIED_FILES_PER_BATCH) + 1
        )
        selected_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        table_df = tables.spark.read.schema(selected_df.schema).parquet(path)
        file_count = len(table_df.inputFiles())
    if is_large:
        reader = tables.spark.readStream.schema(SCHEMAS[table_name])
        batch_bytes = min(byte_limit, estimate_stored_bytes(table_df) // min_batches)
        return (
            reader.option("maxBytesPerTrigger", batch_bytes)
            .parquet(path)
            .select(*columns)
        )
    files_per_batch = math.ceil(file_count / min_batches)
    if files_per_batch * (min_batches - 1) >= file_count:
        files_per_batch = max(files_per_batch - 1, 1)
    return read_parquet_stream(tables.spark, path, table_name, files_per_batch).select(
        *columns
    )
