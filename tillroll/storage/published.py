"""Publish plain Parquet or CSV at a fixed path, for consumers that do not use this library."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.storage import files

SUPERSEDED_FOLDER = "_superseded"

_PUBLISHED_MARKER = "_PUBLISHED"


def publish(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace the contents of `folder` with `rows` and return a DataFrame that reads them back.

    The output is staged and renamed into place, so readers never see a partial or mixed result.
    Previously published output is archived under `_superseded` next to `folder`, where a retention
    policy can expire it. Raises `FileExistsError` if a non-empty `folder` was not published.
    """
    spark = rows.sparkSession
    if (entries := files.names(spark, folder)) and _PUBLISHED_MARKER not in entries:
        raise FileExistsError(
            f"{folder} holds something other than an earlier publication"
        )
    with files.draft_beside(spark, folder) as staging_dir:
        rows.write.save(
            f"{staging_dir}/new",
            file_format,
            partitionBy=[*partition_by],
            **(options or {}),
        )
        files.write_text(spark, f"{staging_dir}/new/{_PUBLISHED_MARKER}", "")
        if files.exists(spark, folder):
            files.rename(spark, folder, _build_archive_path(spark, folder))
        files.rename(spark, f"{staging_dir}/new", folder)
    published = spark.read.load(folder, file_format, rows.schema, **(options or {}))
    return published.select(*rows.columns)


def _build_archive_path(spark: SparkSession, folder: str) -> str:
    name = files.qualify_path(spark, folder).rpartition("/")[2]
    suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    return files.sibling_path(spark, folder, f"{SUPERSEDED_FOLDER}/{name}-{suffix}")
