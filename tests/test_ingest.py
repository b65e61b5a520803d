"""Test the output and idempotency of loads, merges and exports."""

import csv
from datetime import date, datetime
from decimal import Decimal
from itertools import permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.support import (
    HEADER,
    assert_rows,
    make_correction,
    csv_line,
    connect_duckdb,
    create_df,
    transactions,
    txn,
    write_export,
    write_rows,
    write_tables,
)
from tillroll.cli import main
from tillroll.crosscheck import crosscheck_sql
from tillroll.ingest import publish, queries
from tillroll.ingest.corrections import Ledger
from tillroll.ingest.history import TransactionHistory
from tillroll.ingest.increments import StoredCityStatistics
from tillroll.ingest.load import LoadedExports
from tillroll.sources.tables import SCHEMAS
from tillroll.storage import files, published


def list_partition_dirs(root: Path) -> list[str]:
    return sorted(str(path.relative_to(root)) for path in root.rglob("*=*"))


def test_each_line_is_loaded_or_quarantined_exactly_once(spark, tmp_path):
    def load() -> None:
        assert main(["load", str(tmp_path / "in"), str(tmp_path / "out")]) == 0

    lines = [
        HEADER,
        csv_line(1),
        "cut,short",
        HEADER,
        csv_line(2, amount="N/A"),
        csv_line(1),
    ]
    write_export(tmp_path / "in" / "a.csv", *lines)
    load()
    write_export(tmp_path / "in" / "b.csv", HEADER, csv_line(3, amount='"$1,000"'))
    load()
    write_export(tmp_path / "in" / "a.csv", *lines, csv_line(4))
    load()

    exports = LoadedExports(spark, str(tmp_path / "out"))
    assert_rows(
        exports.transactions().select("line_no", "txn_id", "amount"),
        [(2, 1, 1), (6, 1, 1), (7, 4, 1), (2, 3, 1000)],
    )
    assert_rows(
        exports.quarantine().drop("file_name"),
        [(3, "short", lines[2]), (5, "bad_amount", lines[4])],
    )


def test_loads_all_out_of_order_lines(spark, tmp_path):
    texts = {1: HEADER, 2: csv_line(2), 3: "cut,short", 4: csv_line(4), 5: csv_line(5)}
    for batch_id, line_numbers in enumerate(
        [(1, 4), (1, 2, 3, 4), (1, 5), (1, 2), texts]
    ):
        lines = [("a.csv", line_no, texts[line_no]) for line_no in line_numbers]
        data_dir = write_tables(tmp_path / str(batch_id), transaction_lines=lines)
        loaded_df = queries.load_transactions(
            spark, str(data_dir), str(tmp_path / "out")
        )
    assert_rows(loaded_df.select("line_no", "txn_id"), [(2, 2), (4, 4), (5, 5)])
    assert LoadedExports(spark, str(tmp_path / "out")).quarantine().count() == 1


def test_load_deduplicates_by_file_name_and_rejects_conflicting_content(
    spark, tmp_path, capsys
):
    def load(subdir: str, *lines: str) -> int:
        write_export(tmp_path / subdir / "a.csv", HEADER, *lines)
        return main(["load", str(tmp_path / subdir), str(tmp_path / "out")])

    assert load("inbox", csv_line(1)) == load("archive", csv_line(1)) == 0
    assert load("other", csv_line(2), csv_line(3)) == 1
    assert "a.csv: line 2 differs" in capsys.readouterr().err
    loaded_df = LoadedExports(spark, str(tmp_path / "out")).transactions()
    assert_rows(loaded_df.select("file_name", "txn_id"), [("a.csv", 1)])


def test_audit_writes_report_tables(spark, tmp_path):
    export_path = write_export(tmp_path / "a.csv", HEADER, csv_line(1), "", csv_line(1))
    assert main(["audit", str(export_path), str(tmp_path / "out")]) == 0
    files_df, columns_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("files", "columns", "rejected")
    )
    assert_rows(
        files_df.select("line_count", "blank_lines", "repeated_lines"), [(4, 1, 1)]
    )
    assert (
        dict(columns_df.select("column_name", "inferred_type").collect())["txn_time"]
        == "timestamp"
    )
    assert_rows(rejected_df.select("line_no", "reason"), [(3, "blank")])


def test_republishing_overwrites_clean_table(spark, tmp_path):
    for name, rows in {
        "earlier": [txn(1), txn(2)],
        "later": [txn(2), txn(2), txn(3)],
    }.items():
        data_dir = write_tables(tmp_path / name, card_transactions=rows)
        assert (
            main(["query", "clean_transactions", str(data_dir), str(tmp_path / "out")])
            == 0
        )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).select("txn_id"), [(2,), (3,)]
    )


@pytest.mark.parametrize(
    "name", ["route_by_location", "rejected_lines", "publish_protected_spend"]
)
def test_parquet_reader_sees_only_latest_published_output(spark, tmp_path, name):
    for size in (12, 10):
        data_dir = write_tables(
            tmp_path / str(size),
            card_transactions=[txn(n, client_id=n) for n in range(size)],
            transaction_lines=[("a.csv", 2 + n, "short") for n in range(size)],
        )
        assert main(["query", name, str(data_dir), str(tmp_path / "out")]) == 0
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sum(row.asDict().get("transaction_count", 1) for row in rows) == 10


def test_failed_publish_preserves_previous_output(spark, tmp_path):
    published.publish(spark.range(1), str(tmp_path / "out"))
    failing_df = spark.range(4, numPartitions=2).filter(
        assert_true(col("id") < 3).isNull()
    )
    with pytest.raises(PySparkException):
        published.publish(failing_df, str(tmp_path / "out"))
    assert_rows(spark.read.parquet(str(tmp_path / "out")), [(0,)])


def test_publish_rejects_directory_with_unrelated_files(spark, tmp_path):
    existing_file = write_export(tmp_path / "out" / "notes.txt", "mine")
    with pytest.raises(FileExistsError):
        published.publish(spark.range(1), str(existing_file.parent))
    assert list(existing_file.parent.iterdir()) == [existing_file]


def test_query_result_is_written_as_parquet(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", card_transactions=[txn(1), txn(2)])
    assert main(["query", "city_summary", str(data_dir), str(tmp_path / "out")]) == 0
    assert_rows(spark.read.parquet(str(tmp_path / "out")), [(1, 2, 2, 1)])


def test_export_preserves_text_and_overwrites_previous_output(spark, tmp_path):
    # Synthetic values that stress CSV escaping and partition directory naming.
    texts = [
        " a ",
        'b"c',
        '"',
        "d,e",
        "f\ng",
        "h\r\ni",
        "j\r",
        "k\\",
        '\\"',
        "#é𝒜",
        "\x00m",
    ]
    locations = ["CA", "a/b", "A_B", "..", "007", "é" * 300, None]
    rows = [
        txn(
            n,
            merchant_city=text,
            error_text=text,
            merchant_state=locations[n % len(locations)],
        )
        for n, text in enumerate(texts)
    ]
    out = tmp_path / "export"
    publish.export_by_location(
        transactions(spark, [txn(99, merchant_state="WY")]), str(out)
    )
    exported_df = publish.export_by_location(transactions(spark, rows), str(out))

    assert_rows(exported_df.drop("location"), [row.values() for row in rows])
    assert len(list_partition_dirs(out)) == len(locations)
    assert {"place=CA", "place=UNKNOWN"} < set(list_partition_dirs(out))
    assert "place=WY" not in list_partition_dirs(out)
    [part_file] = out.glob("place=CA/*.csv")
    with part_file.open(newline="", encoding="utf-8") as file:
        assert sorted(row["merchant_city"] for row in csv.DictReader(file)) == [
            " a ",
            "k\\",
        ]


def test_routing_writes_three_destination_partitions(spark, tmp_path):
    rows = [
        txn(1),
        txn(2, merchant_state="PR"),
        txn(3, merchant_state="n/a"),
        txn(4, merchant_state=None, mcc="N/A"),
    ]
    states_df = create_df(spark, SCHEMAS["us_states"], [("CA",)])
    routed_df = publish.route_by_location(
        transactions(spark, rows), states_df, str(tmp_path)
    )
    assert_rows(
        routed_df.select("txn_id", "destination", "route"),
        [
            (1, "domestic", "domestic"),
            (2, "international", "international"),
            (3, "rejected", "no_location"),
            (4, "rejected", "no_mcc"),
        ],
    )
    assert len(list_partition_dirs(tmp_path)) == 3


CORRECTION_BATCHES = [
    [
        make_correction(9, 1, day=1, amount="$9.00"),
        make_correction(2, 2, day=2, kind="void"),
        make_correction(3, 4, day=1),
    ],
    [
        make_correction(1, 1, day=2, amount=None),
        make_correction(4, 2, day=1),
        make_correction(5, 4, day=1, amount="$4.00"),
    ],
]


@pytest.mark.parametrize("deliveries", list(permutations(CORRECTION_BATCHES)))
def test_corrections_merge_is_order_independent_and_idempotent(
    spark, tmp_path, deliveries
):
    def merge(changes: list[dict]) -> int:
        write_rows(tmp_path / "changes.parquet", "transaction_corrections", changes)
        assert (
            main(["merge", "corrections", str(tmp_path / "changes.parquet"), path]) == 0
        )
        return len(ledger.versions.folders)

    path = str(tmp_path / "ledger")
    ledger = Ledger(spark, path)
    ledger.create(transactions(spark, [txn(1), txn(2), txn(3), txn(3)]))
    first, second = deliveries
    assert merge(first) < merge(second) == merge(first)
    assert_rows(
        ledger.current().select("txn_id", "amount", "origin"),
        [(1, None, "replaced"), (3, "$1.00", "original"), (4, "$4.00", "inserted")],
    )


def test_failed_merge_preserves_previous_ledger(spark, tmp_path, monkeypatch):
    def raise_os_error(*_) -> None:
        raise OSError("stopped")

    ledger = Ledger(spark, str(tmp_path / "it's a ledger"))
    ledger.create(transactions(spark, [txn(1)]))
    monkeypatch.setattr(files, "rename", raise_os_error)
    with pytest.raises(OSError):
        ledger.merge(
            create_df(spark, SCHEMAS["transaction_corrections"], CORRECTION_BATCHES[0])
        )
    assert_rows(ledger.current().select("txn_id", "origin"), [(1, "original")])


@pytest.mark.parametrize("deliveries", list(permutations(CORRECTION_BATCHES)))
def test_history_orders_late_arriving_changes_chronologically(
    spark, tmp_path, deliveries
):
    def merge(changes: list[dict]) -> int:
        write_rows(tmp_path / "changes.parquet", "transaction_corrections", changes * 2)
        assert main(["merge", "history", str(tmp_path / "changes.parquet"), path]) == 0
        return len(history.versions.folders)

    path = str(tmp_path / "history")
    history = TransactionHistory(spark, path)
    history.create(transactions(spark, [txn(1), txn(2), txn(3), txn(3)]))
    first, second = deliveries
    assert merge(first) < merge([*second, make_correction(6, 2, day=2)]) == merge(first)
    april_1 = datetime(2024, 4, 1)
    april_2 = datetime(2024, 4, 2)
    assert_rows(
        history.read().select(*history.read().columns[:7], "amount"),
        [
            (1, 1, None, "original", None, april_1, False, "$1.00"),
            (1, 2, 9, "replaced", april_1, april_2, False, "$9.00"),
            (1, 3, 1, "replaced", april_2, None, True, None),
            (2, 1, None, "original", None, april_1, False, "$1.00"),
            (2, 2, 4, "replaced", april_1, april_2, False, "$1.00"),
            (2, 3, 2, "voided", april_2, april_2, False, None),
            (2, 4, 6, "inserted", april_2, None, True, "$1.00"),
            (3, 1, None, "original", None, None, True, "$1.00"),
            (4, 1, 3, "inserted", april_1, april_1, False, "$1.00"),
            (4, 2, 5, "replaced", april_1, None, True, "$4.00"),
        ],
    )


def test_history_handles_empty_tables_duplicates_and_nulls(spark, tmp_path):
    def merge(*changes: dict) -> int:
        history.merge(create_df(spark, SCHEMAS["transaction_corrections"], changes * 2))
        return len(history.versions.folders)

    history = TransactionHistory(spark, str(tmp_path / "it's a history"))
    history.create(transactions(spark, []))
    assert merge() == 1
    assert merge(make_correction(1, 1, day=1, amount=None)) == 2
    assert (
        merge(
            make_correction(1, 1, day=1, amount=None),
            make_correction(2, 1, day=2, amount=""),
        )
        == 3
    )
    undated = make_correction(5, 1, day=1) | {"changed_at": None}
    assert (
        merge(make_correction(3, None, day=1), make_correction(4, None, day=2), undated)
        == 4
    )
    april_1 = datetime(2024, 4, 1)
    april_2 = datetime(2024, 4, 2)
    assert_rows(
        history.read().select(*history.read().columns[:7], "amount"),
        [
            (1, 1, 5, "inserted", None, april_1, False, "$1.00"),
            (1, 2, 1, "replaced", april_1, april_2, False, None),
            (1, 3, 2, "replaced", april_2, None, True, ""),
            (None, 1, 3, "inserted", april_1, None, True, "$1.00"),
            (None, 2, 4, "inserted", april_2, None, True, "$1.00"),
        ],
    )


@pytest.mark.parametrize("page", [1, 7])
def test_transaction_versions_are_contiguous_across_pages(
    spark, tmp_path, monkeypatch, page
):
    monkeypatch.setattr(
        "tillroll.ingest.history._VERSIONS_PER_PAGE", page, raising=False
    )
    changes = [
        make_correction(n, 1, 1 + n % 29, "upsert" if n % 3 else "void")
        for n in range(200)
    ]
    data_dir = write_tables(
        tmp_path, card_transactions=[txn(1)], transaction_corrections=changes
    )
    expected = connect_duckdb(data_dir).sql(crosscheck_sql(queries.transaction_history))
    assert_rows(queries.transaction_history(spark, str(data_dir)), expected.fetchall())


def test_history_merge_writes_sorted_buckets_to_one_directory(spark, tmp_path):
    history = TransactionHistory(spark, str(tmp_path))
    history.create(transactions(spark, map(txn, range(40))))
    changes = [make_correction(n, 50 - n, day=1) for n in range(30)]
    history.merge(create_df(spark, SCHEMAS["transaction_corrections"], changes))

    assert sorted(tmp_path.iterdir()) == [*map(Path, history.versions.folders)]
    parts = [*map(pq.read_table, Path(history.versions.folders[-1]).glob("*.parquet"))]
    assert sum(map(len, parts)) == 70
    for part in parts:
        assert part.column_names == history.read().columns
        assert part["txn_id"].to_pylist() == sorted(part["txn_id"].to_pylist())
    version_counts_df = history.read().groupBy("txn_id").count()
    assert_rows(version_counts_df, [(n, 2 if 20 < n < 40 else 1) for n in range(51)])


def test_interrupted_merge_preserves_previous_history(spark, tmp_path, monkeypatch):
    def raise_os_error(*_) -> None:
        raise OSError("stopped")

    history = TransactionHistory(spark, str(tmp_path))
    history.create(transactions(spark, [txn(1), txn(3)]))
    monkeypatch.setattr("tillroll.ingest.history._in_sequence", raise_os_error)
    with pytest.raises(OSError):
        history.merge(
            create_df(spark, SCHEMAS["transaction_corrections"], CORRECTION_BATCHES[0])
        )
    assert [path.name for path in tmp_path.iterdir()] == ["version-00000001"]
    assert_rows(history.read().select("txn_id", "is_current"), [(1, True), (3, True)])


def test_rerun_merges_newly_posted_rows_without_reprocessing_history(spark, tmp_path):
    def run(rows: list[dict], **options) -> list:
        data_dir = write_tables(tmp_path / "tables", card_transactions=rows)
        merged_df = queries.merge_city_statistics(
            spark, str(data_dir), str(tmp_path / "out"), **options
        )
        return sorted(
            merged_df.select("city", "transaction_count", "merge_state").collect()
        )

    december_txn = txn(2, posted_at=datetime(2024, 12, 1))
    assert (
        run([txn(1), december_txn])
        == run([txn(1), december_txn])
        == [("ALTON", 2, "updated")]
    )
    later_rows = [
        december_txn,
        txn(3, posted_at=None),
        txn(4, posted_at=None, merchant_city="New"),
    ]
    assert run(later_rows) == [("ALTON", 3, "updated"), ("NEW", 1, "inserted")]
    with pytest.raises(FileExistsError, match="another cutoff"):
        run(later_rows, cutoff=date(2024, 11, 1))


def test_incremental_batch_is_merged_exactly_once(spark, tmp_path):
    def merge(batch_dir: str) -> None:
        assert main(["merge", "city_statistics", f"{tmp_path}/{batch_dir}", path]) == 0

    path = str(tmp_path / "statistics")
    for day, cities in {"monday": ["Old", "Both"], "tuesday": ["both", "New"]}.items():
        rows = [txn(n, merchant_city=city) for n, city in enumerate(cities)]
        write_rows(tmp_path / day / "rows.parquet", "card_transactions", rows)
        merge(day)
    merge("./tuesday/")
    amount = Decimal("1.00")
    assert_rows(
        StoredCityStatistics(spark, path).read(),
        [
            ("OLD", 1, amount, amount, "unchanged"),
            ("BOTH", 2, 2 * amount, amount, "updated"),
            ("NEW", 1, amount, amount, "inserted"),
        ],
    )
