"""A result table with atomic commits.

Every write goes to a new folder under `data/` and becomes visible only once a numbered commit file
in `_commits/` lists it. An interrupted job therefore leaves the previous version readable, and
existing data is never modified. The commit file also records which batches have been committed,
so a redelivered batch is ignored. A table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillroll.plans.sizing import estimate_stored_bytes
from tillroll.storage import files

MAX_PATCHES = 16

_VERSION_COL = "_version"
_DELETED_COL = "_deleted"


class BatchId(NamedTuple):
    """Identifies a batch for idempotent writes. Batch numbers must increase within a source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Commit:
    """Table metadata at one version: `patches` hold upserts that override rows in `folders`."""

    key: list[str]
    partition_by: list[str]
    version: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned table at `path`. `key` and `partition_by` are fixed by the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._commit = _Commit(list(key), list(partition_by))

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._latest().version

    @property
    def folders(self) -> list[str]:
        """The current data folders. After `compact`, any tool can read them as plain Parquet."""
        commit = self._latest()
        return self._paths(commit.folders + commit.patches)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version > 0

    def holds(self, batch_id: BatchId | None) -> bool:
        """Return whether `batch_id` has already been committed."""
        committed = self._latest().batches
        return batch_id is not None and batch_id.number <= committed.get(
            batch_id.source, -1
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows, unaffected by later writes."""
        self._require()
        base = self._scan(self._commit.folders, self._schema())
        if not self._commit.patches:
            return base
        patched_keys = self._patch_rows().select(*self._commit.key)
        join_condition = [
            base[name].eqNullSafe(patched_keys[name]) for name in self._commit.key
        ]
        upserts = (
            self._latest_patch_rows()
            .filter(~col(_DELETED_COL))
            .drop(_VERSION_COL, _DELETED_COL)
        )
        return base.join(patched_keys, join_condition, "left_anti").unionByName(upserts)

    def last_write(self) -> DataFrame:
        """Return the rows of the latest `append` or `replace`, without scanning earlier writes."""
        self._require()
        return self._scan(self._commit.folders[-1:], self._schema())

    def replace(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        """Overwrite the table with `rows`."""
        if not self.holds(batch_id):
            schema = rows.schema.toNullable().jsonValue()
            self._publish(
                batch_id, schema=schema, folders=[self._write(rows)], patches=[]
            )

    def append(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append `rows` to a table that has no key."""
        if not self.exists():
            self.replace(rows, batch_id)
        elif not self.holds(batch_id):
            new_folder = self._write(rows.to(self._schema()))
            self._publish(batch_id, folders=[*self._commit.folders, new_folder])

    def upsert(
        self,
        rows: DataFrame,
        batch_id: BatchId | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert `rows` by key, and delete the rows whose keys are in `deleted`.

        Keys must be unique across both inputs. Only the changes are written, so the cost scales
        with the size of the batch rather than that of the table.
        """
        if not self.exists():
            self.replace(rows, batch_id)
        elif not self.holds(batch_id):
            patch = rows.to(self._schema()).withColumn(_DELETED_COL, lit(False))
            if deleted is not None:
                tombstones = deleted.select(
                    *self._commit.key, lit(True).alias(_DELETED_COL)
                )
                patch = patch.unionByName(tombstones, allowMissingColumns=True)
            version = lit(self._commit.version + 1).cast("long")
            patch_folder = self._write(patch.withColumn(_VERSION_COL, version))
            self._publish(batch_id, patches=[*self._commit.patches, patch_folder])
            if len(self._commit.patches) > MAX_PATCHES:
                self._fold_patches()

    def compact(self) -> None:
        """Rewrite the table into a few large files, merging in all upserts."""
        self.replace(self.read().hint("rebalance", *self._commit.partition_by))

    def unused_folders(self) -> list[str]:
        """List folders orphaned by old versions or failed writes, excluding in-progress writes.

        The table never deletes these, since it cannot know when their last reader has finished.
        """
        all_folders = files.names(self.spark, f"{self.path}/data")
        self._require()
        in_use = (*self._commit.folders, *self._commit.patches, self._next_prefix())
        return self._paths(
            [folder for folder in all_folders if not folder.startswith(in_use)]
        )

    def _fold_patches(self) -> None:
        """Merge patches to keep reads cheap; fully compact only if much of the table changed."""
        base = self._scan(self._commit.folders, self._schema())
        if 4 * estimate_stored_bytes(self._patch_rows()) > estimate_stored_bytes(base):
            self.compact()
        else:
            self._publish(None, patches=[self._write(self._latest_patch_rows())])

    def _schema(self) -> StructType:
        return StructType.fromJson(self._commit.schema)

    def _patch_rows(self) -> DataFrame:
        schema = self._schema().add(_DELETED_COL, "boolean").add(_VERSION_COL, "long")
        return self._scan(self._commit.patches, schema)

    def _latest_patch_rows(self) -> DataFrame:
        rows = self._patch_rows()
        if len(self._commit.patches) == 1:
            return rows
        is_latest = col(_VERSION_COL) == F.max(_VERSION_COL).over(
            Window.partitionBy(*self._commit.key)
        )
        return rows.withColumn("_latest", is_latest).filter("_latest").drop("_latest")

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.path}/data/{folder}" for folder in folders]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*self._paths(folders)).select(*schema.names)

    def _next_prefix(self) -> str:
        # Use Hive-style partition naming so that one scan can cover several partitioned writes.
        return f"write=v{self._commit.version + 1}-"

    def _write(self, rows: DataFrame) -> str:
        folder = self._next_prefix() + uuid.uuid4().hex
        rows.write.partitionBy(*self._commit.partition_by).parquet(
            *self._paths([folder])
        )
        return folder

    def _publish(self, batch_id: BatchId | None, **changes) -> None:
        previous = self._commit
        batches = previous.batches | (dict([batch_id]) if batch_id else {})
        commit = replace(
            previous, version=previous.version + 1, batches=batches, **changes
        )
        staging_file = f"{self.path}/_commits/draft-{uuid.uuid4().hex}"
        files.write_text(self.spark, staging_file, json.dumps(asdict(commit)))
        files.rename(self.spark, staging_file, self._note(commit.version))
        self._commit = commit

    def _note(self, version: int) -> str:
        return f"{self.path}/_commits/{version:012d}.json"

    def _require(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.path}")

    def _latest(self) -> _Commit:
        """Refresh and return the latest commit, picking up commits from other writers.

        Versions are contiguous, so an exponential search finds the latest in a few probes.
        """
        version, step = self._commit.version, 1
        while step:
            if files.exists(self.spark, self._note(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._commit.version:
            self._commit = _Commit(
                **json.loads(files.read_text(self.spark, self._note(version)))
            )
        return self._commit
