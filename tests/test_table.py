from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.support import assert_rows, create_df
from tillroll.cli import main
from tillroll.storage import table as table_module
from tillroll.storage.table import BatchId, Table


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, "name string, n int", pairs)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def test_first_write_creates_table(spark, rows, path):
    with pytest.raises(FileNotFoundError):
        Table(spark, path).read()
    Table(spark, path).append(rows())
    assert_rows(Table(spark, path).read(), [])


def test_upsert_updates_inserts_and_deletes_by_null_safe_key(spark, rows, path):
    table = Table(spark, path, key=["name"])
    table.upsert(rows(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    table.upsert(rows(("a", 2), (None, 2), ("d", 2)), deleted=rows(("b", 0), ("c", 0)))
    table.upsert(rows(("b", 3)), deleted=rows(("d", 0)))
    assert_rows(Table(spark, path).read(), [("a", 2), ("b", 3), (None, 2)])


def test_replayed_batch_is_ignored(spark, rows, path):
    for batch_number in (0, 1, 1, 0):
        Table(spark, path).append(
            rows(("a", batch_number)), BatchId("feed", batch_number)
        )
    assert_rows(Table(spark, path).read(), [("a", 0), ("a", 1)])
    assert_rows(Table(spark, path).last_write(), [("a", 1)])


def test_failed_write_preserves_previous_version(spark, rows, path):
    Table(spark, path).replace(rows(("a", 1)))
    failing_df = spark.range(4, numPartitions=2).filter(
        assert_true(col("id") < 3).isNull()
    )
    with pytest.raises(PySparkException):
        Table(spark, path).replace(failing_df)
    assert_rows(Table(spark, path).read(), [("a", 1)])


def test_reads_have_snapshot_isolation(spark, rows, path):
    table = Table(spark, path)
    table.replace(rows(("a", 1)))
    snapshot = table.read()
    table.replace(rows(("a", 2)))
    assert_rows(snapshot, [("a", 1)])


@pytest.mark.parametrize("size", [1, 5000])
def test_auto_compaction_limits_patch_count(spark, rows, path, monkeypatch, size):
    monkeypatch.setattr(table_module, "MAX_PATCHES", 2)
    table = Table(spark, path, key=["name"])
    expected = {f"k{n}": n for n in range(size)}
    table.replace(rows(*expected.items()))
    for n in range(1, 5):
        table.upsert(rows((f"k{n}", -n)), deleted=rows((f"k{n - 1}", 0)))
        expected[f"k{n}"] = -n
        del expected[f"k{n - 1}"]
    assert len(table.folders) <= 3
    assert_rows(table.read(), expected.items())


def test_compaction_preserves_rows_and_batch_ids_and_leaves_old_folders_unused(
    spark, rows, path, capsys
):
    table = Table(spark, path, partition_by=["name"])
    for batch_number in range(3):
        table.append(
            rows(("a", batch_number), ("b", batch_number)),
            BatchId("feed", batch_number),
        )
    original_rows = table.read().collect()
    original_folders = table.folders
    assert main(["table", "compact", path]) == main(["table", "unused", path]) == 0

    assert_rows(table.read(), original_rows)
    assert len(table.read().inputFiles()) == 2
    assert table.holds(BatchId("feed", 2))
    assert capsys.readouterr().out.split() == original_folders
    assert all(Path(folder).is_dir() for folder in original_folders)


def test_unused_folders_exclude_concurrent_commits_and_in_progress_writes(
    spark, rows, path
):
    table = Table(spark, path)
    table.replace(rows(("a", 1)))
    original_folders = table.folders
    Table(spark, path).replace(rows(("a", 2)))
    Path(path, "data", "write=v3-running").mkdir()
    assert table.unused_folders() == original_folders
    assert_rows(table.read(), [("a", 2)])
