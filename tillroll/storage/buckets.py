"""A large table stored in Spark's bucketed layout, so joins on its key never shuffle it."""

import fnmatch
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.plans.evaluation import unique_column_name
from tillroll.plans.sizing import get_shuffle_partitions
from tillroll.storage import files

_LAYOUT_FILE = "_layout.json"


class VersionedBucketedTable:
    """A bucketed table stored as numbered Parquet folders under `path`; the latest is current.

    A version is renamed into place only once complete, so an interrupted write leaves the previous
    version current. The first write fixes the bucket count at the session's number of shuffle
    partitions.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self._key = key

    @property
    def folders(self) -> list[str]:
        """The paths of all versions, oldest first."""
        versions = fnmatch.filter(
            files.names(self._spark, self._path), "version-[0-9]*"
        )
        return [f"{self._path}/{name}" for name in versions]

    def read(self) -> DataFrame:
        """Read the latest version as a bucketed scan that Spark knows is partitioned by the key."""
        if not self.folders:
            raise FileNotFoundError(f"no table at {self._path}")
        with self._table_at(self.folders[-1]) as table_name:
            return self._spark.table(table_name)

    def write(self, df: DataFrame) -> None:
        """Write `df` as a new version.

        Unless `df` is partitioned by the key, every task writes a file for every bucket.
        """
        folder, layout = self._next_version(df)
        with files.draft_beside(self._spark, folder) as staging_dir:
            self._save(df.write, f"{staging_dir}/new", layout["buckets"])
            files.write_text(
                self._spark, f"{staging_dir}/new/{_LAYOUT_FILE}", json.dumps(layout)
            )
            files.rename(self._spark, f"{staging_dir}/new", folder)

    def revise(
        self, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Write a new version with `transform` applied to the rows that match `keys`.

        The table is scanned once, bucket by bucket. The scan stages the matching rows and writes
        the rest directly to the new version. Each task holds only the distinct keys of its bucket.
        """
        current = self.read()
        folder, layout = self._next_version(current)
        split_col = unique_column_name(current, "part")
        target_keys = (
            keys.select(self._key).distinct().withColumn(split_col, lit("aside"))
        )
        tagged = current.join(
            target_keys.hint("shuffle_hash"), self._key, "left"
        ).fillna({split_col: "new"})
        with files.draft_beside(self._spark, folder) as staging_dir:
            split_dir = f"{staging_dir}/split"
            new_dir = f"{staging_dir}/split/{split_col}=new"
            self._save(
                tagged.write.partitionBy(split_col), split_dir, layout["buckets"]
            )
            files.write_text(
                self._spark, f"{new_dir}/{_LAYOUT_FILE}", json.dumps(layout)
            )
            staged = self._spark.read.schema(tagged.schema).parquet(split_dir)
            updated = transform(
                staged.filter(col(split_col) == "aside").drop(split_col)
            )
            with self._table_at(new_dir) as table_name:
                updated.select(*current.columns).write.insertInto(table_name)
            files.rename(self._spark, new_dir, folder)

    def _next_version(self, df: DataFrame) -> tuple[str, dict]:
        """Return the next version's folder and the layout metadata for storing `df` in it."""
        version = 1
        num_buckets = get_shuffle_partitions(df)
        if existing_folders := self.folders:
            version = int(existing_folders[-1].rpartition("-")[2]) + 1
            num_buckets = self._layout(existing_folders[-1])["buckets"]
        layout = {"buckets": num_buckets, "columns": df.schema.toNullable().toDDL()}
        return f"{self._path}/version-{version:08d}", layout

    def _save(self, writer: DataFrameWriter, folder: str, num_buckets: int) -> None:
        with self._catalog_entry() as table_name:
            bucketed_writer = writer.bucketBy(num_buckets, self._key).sortBy(self._key)
            bucketed_writer.saveAsTable(table_name, "parquet", path=folder)

    def _layout(self, folder: str) -> dict:
        return json.loads(files.read_text(self._spark, f"{folder}/{_LAYOUT_FILE}"))

    @contextmanager
    def _table_at(self, folder: str) -> Iterator[str]:
        """Temporarily register `folder` as an external bucketed table and yield its name."""
        layout = self._layout(folder)
        location = (
            files.qualify_path(self._spark, folder)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with self._catalog_entry() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({layout['columns']}) USING parquet "
                f"CLUSTERED BY ({self._key}) SORTED BY ({self._key}) "
                f"INTO {layout['buckets']} BUCKETS LOCATION '{location}'"
            )
            yield table_name

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark supports bucketing only on catalog tables. Dropping an external table keeps its files.
        """
        table_name = f"tillroll_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
