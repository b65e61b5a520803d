import gzip

import pytest

from tests.support import HEADER, assert_rows, csv_line, txn, write_export, write_rows
from tillroll.plans.sizing import REPLAY_BATCH_LIMIT_KEY
from tillroll.sources.landing import replay_table
from tillroll.sources.lines import read_lines, read_numbered_lines
from tillroll.sources.lookups import builtin_categories, builtin_states
from tillroll.sources.tables import Tables


@pytest.fixture
def exports(tmp_path, configure):
    """Write sample exports and return their lines by file name. `long.csv` spans many splits."""
    configure("spark.sql.files.maxPartitionBytes", 2000)
    configure("spark.sql.files.openCostInBytes", 0)
    files = {
        "long.csv": [
            HEADER,
            *map(csv_line, range(150)),
            HEADER,
            "",
            "amount,merchant_city",
        ],
        "other.csv": ["amount,merchant_city", HEADER, "amount,merchant_city"],
        "empty.csv": [],
    }
    for name, lines in files.items():
        write_export(tmp_path / name, *lines)
    files["packed.csv.gz"] = [HEADER, csv_line(1)]
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\r\n{csv_line(1)}".encode())
    )
    return files


def test_each_file_has_its_own_header(spark, tmp_path, exports):
    assert_rows(
        read_lines(spark, str(tmp_path)),
        [
            (name, line, line == lines[0], lines[0].split(","))
            for name, lines in exports.items()
            for line in lines
        ],
    )


@pytest.mark.parametrize("small_file_bytes", [0, 8, 2**22])
def test_header_detection_is_independent_of_file_size(
    spark, tmp_path, monkeypatch, small_file_bytes
):
    monkeypatch.setattr("tillroll.sources.lines._SMALL_FILE_BYTES", small_file_bytes)
    contents = {
        "marked.csv": "\ufeffa,b\r\n1,2\r\n",
        "returns.CSV": "c\r3\r",
        "blank_first.csv": "\nd\n",
        "unended.csv": "e,f",
        "other.txt": "g\n4\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    assert_rows(
        read_lines(spark, str(tmp_path)).drop("file_name"),
        [
            ("a,b", True, ["a", "b"]),
            ("1,2", False, ["a", "b"]),
            ("c", True, ["c"]),
            ("3", False, ["c"]),
            ("", True, [""]),
            ("d", False, [""]),
            ("e,f", True, ["e", "f"]),
            ("g", True, ["g"]),
            ("4", False, ["g"]),
        ],
    )


def test_small_files_do_not_create_one_task_per_file(spark, tmp_path):
    for i in range(400):
        write_export(tmp_path / f"{i}.csv", HEADER, csv_line(i))
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert read_lines(spark, str(tmp_path)).filter("is_header").count() == 400
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) < 400


@pytest.mark.parametrize(
    ("path", "name"),
    [
        ("in 100%/may", "a+b é.csv"),
        ("in 100%/may/a+b é.csv", "a+b é.csv"),
        ("in 100%/*/*.csv", "may/a+b é.csv"),
    ],
)
def test_file_name_is_relative_to_input_path(spark, tmp_path, path, name):
    write_export(tmp_path / "in 100%" / "may" / "a+b é.csv", HEADER)
    assert_rows(read_lines(spark, f"{tmp_path}/{path}").select("file_name"), [(name,)])


def assert_line_numbers(spark, input_dir, exports):
    assert_rows(
        read_numbered_lines(spark, str(input_dir)).select(
            "file_name", "line_no", "line_text"
        ),
        [
            (name, *line)
            for name, lines in exports.items()
            for line in enumerate(lines, 1)
        ],
    )


def test_lines_are_numbered_across_splits(spark, tmp_path, exports):
    assert_line_numbers(spark, tmp_path, exports)


def test_lines_are_numbered_with_too_many_splits_to_broadcast(
    spark, as_if_large, tmp_path, exports
):
    assert_line_numbers(spark, tmp_path, exports)


@pytest.mark.parametrize("file_count", [1, 4, 7])
def test_replay_emits_each_row_once_across_multiple_batches(
    spark, tmp_path, file_count
):
    for part in range(file_count):
        path = tmp_path / "card_transactions.parquet" / f"{part}.parquet"
        write_rows(path, "card_transactions", map(txn, range(part, 70, file_count)))
    batches = []
    (
        replay_table(Tables(spark, str(tmp_path)), "card_transactions")
        .writeStream.foreachBatch(
            lambda batch_df, _: batches.append(batch_df.collect())
        )
        .option("checkpointLocation", str(tmp_path / "checkpoint"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    assert len(batches) >= 3
    assert sorted(row.txn_id for batch in batches for row in batch) == list(range(70))


def test_builtin_lookups_are_consistent_with_stored_tables(spark, data_root):
    catalog = Tables(spark, str(data_root / "sf0.001"))
    assert_rows(builtin_states(spark), catalog.states.collect())
    assert builtin_categories(spark).dtypes == catalog.categories.dtypes
    assert dict(builtin_categories(spark).collect())["5812"] == "Restaurants"


def test_replay_batches_respect_byte_limit(spark, tmp_path, configure):
    for part in range(10):
        path = tmp_path / "card_transactions.parquet" / f"{part}.parquet"
        write_rows(path, "card_transactions", [txn(part)])
    configure(REPLAY_BATCH_LIMIT_KEY, int(2.5 * path.stat().st_size))
    batch_sizes = []
    writer = replay_table(Tables(spark, str(tmp_path)), "card_transactions").writeStream
    writer.foreachBatch(lambda df, _: batch_sizes.append(df.count())).trigger(
        availableNow=True
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert sum(batch_sizes) == 10 and max(batch_sizes) <= 2
