"""Sorted CSV reports. A report is one file, and is complete once its folder contains `_SUCCESS`."""

import fnmatch
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.plans.sizing import (
    SORT_TASK_LIMIT_KEY,
    get_byte_limit,
    estimate_stored_bytes,
)
from tillroll.storage import files

# Standard CSV that preserves whitespace, quotes and line breaks exactly.
VERBATIM_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "lineSep": "\n",
    "multiLine": "true",
}

_SUCCESS_MARKER = "_SUCCESS"
_REPORT_FILE = "part-00000.csv"


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a fully written report."""
    return files.exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def read_report(
    spark: SparkSession, folder: str, schema: str, header: bool = False
) -> DataFrame:
    """Read the CSV report in `folder`."""
    return (
        spark.read.schema(schema)
        .options(header=header, **VERBATIM_CSV_OPTIONS)
        .csv(folder)
    )


def write_report(
    df: DataFrame,
    folder: str,
    order_by: Sequence[Column],
    columns: Sequence[Column],
    header: bool = False,
    replace: bool = False,
) -> None:
    """Write `columns` of the materialized `df` to one file of any size, sorted by `order_by`.

    Range partitions are sorted and written in parallel, then concatenated in order.
    An existing `folder` is an error unless `replace` is set, in which case the new file atomically
    replaces the previous one and other files in the folder are left untouched.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        estimate_stored_bytes(df) / get_byte_limit(df, SORT_TASK_LIMIT_KEY)
    )
    partitioned = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions > 1
        else df.coalesce(1)
    )
    sorted_df = partitioned.sortWithinPartitions(*order_by).select(*columns)
    with files.draft_beside(spark, folder) as staging_dir:
        sorted_df.write.options(**VERBATIM_CSV_OPTIONS).csv(f"{staging_dir}/ranges")
        parts = [
            f"{staging_dir}/ranges/{name}"
            for name in _parts(spark, f"{staging_dir}/ranges")
        ]
        if header:
            parts.insert(0, f"{staging_dir}/ranges/header")
            files.write_text(spark, parts[0], ",".join(sorted_df.columns) + "\n")
        files.write_text(spark, f"{staging_dir}/report/{_SUCCESS_MARKER}", "")
        files.concatenate(spark, parts, f"{staging_dir}/report/{_REPORT_FILE}")
        if replace and files.exists(spark, folder):
            _replace_file(spark, f"{staging_dir}/report/{_REPORT_FILE}", folder)
        else:
            files.rename(spark, f"{staging_dir}/report", folder)


def _replace_file(spark: SparkSession, source: str, folder: str) -> None:
    name, *extra_parts = _parts(spark, folder) or [_REPORT_FILE]
    if extra_parts:
        raise FileExistsError(
            f"{folder} holds several CSV files, so it is not a report"
        )
    files.replace_atomically(spark, source, f"{folder}/{name}")
    if not is_complete(spark, folder):
        files.write_text(spark, f"{folder}/{_SUCCESS_MARKER}", "")


def _parts(spark: SparkSession, folder: str) -> list[str]:
    """List the CSV part files by task number, allowing for the extra digit from 100,000 on."""
    return sorted(fnmatch.filter(files.names(spark, folder), "part-*.csv"), key=len)
