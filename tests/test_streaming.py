"""Streaming job tests. A job restarted after a failure must match an uninterrupted run."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import (
    HEADER,
    NOON,
    assert_rows,
    make_correction,
    csv_line,
    connect_duckdb,
    txn,
    write_export,
    write_rows,
    write_tables,
)
from tillroll.catalog import QUERIES
from tillroll.cli import main
from tillroll.crosscheck import crosscheck_sql
from tillroll.storage.table import Table
from tillroll.streaming import bursts, clashes
from tillroll.streaming.catalog import STREAM_JOBS


@pytest.fixture
def catch_up(spark, tmp_path):
    """Run a job on `tmp_path/landing`, one file per micro-batch, and return its exit code."""

    def run(job_name: str, *options: str) -> int:
        paths = [str(tmp_path / "landing"), str(tmp_path / "out")]
        return main(["stream", job_name, *paths, "--files-per-batch", "1", *options])

    return run


@pytest.fixture
def deliver(spark, tmp_path, catch_up):
    """Write transactions to a new landing file, resume a job, and return its output table."""

    def run(job_name: str, rows: list[dict]):
        file_index = len(list(tmp_path.glob("landing/*")))
        write_rows(
            tmp_path / "landing" / f"{file_index}.parquet", "card_transactions", rows
        )
        assert catch_up(job_name) == 0
        return Table(spark, str(tmp_path / "out")).read()

    return run


def land_in_two_files(table_path: Path, landing_dir: Path) -> None:
    rows = pq.read_table(table_path)
    landing_dir.mkdir()
    for i, half in enumerate([rows[: len(rows) // 2], rows[len(rows) // 2 :]]):
        if "line_text" in half.column_names:
            write_export(landing_dir / f"{i}.csv", *half["line_text"].to_pylist())
        else:
            pq.write_table(half, landing_dir / f"{i}.parquet")


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_output_is_exactly_once_when_job_fails_after_commit(
    spark, tmp_path, catch_up, monkeypatch, name
):
    tables_dir = write_edge_case_tables(tmp_path / "tables")
    land_in_two_files(
        tables_dir / f"{STREAM_JOBS[name].arrivals}.parquet", tmp_path / "landing"
    )
    original_publish = Table._publish

    def publish_then_fail(table: Table, *args, **changes) -> None:
        original_publish(table, *args, **changes)
        if (tmp_path / "out" / "_checkpoint" / "offsets" / "1").exists():
            raise OSError("stopped before Spark heard of the commit")

    monkeypatch.setattr(Table, "_publish", publish_then_fail)
    exit_codes = (catch_up(name, "--tables", str(tables_dir)) for _ in range(3))
    assert next(exit_codes) == 1
    assert 0 in exit_codes

    expected = connect_duckdb(tables_dir).sql(crosscheck_sql(QUERIES[f"stream_{name}"]))
    actual = Table(spark, str(tmp_path / "out")).read().select(*expected.columns)
    assert_rows(actual, expected.fetchall())


def test_city_statistics_update_as_csv_files_arrive(spark, tmp_path, catch_up):
    for count in (1, 2):
        write_export(
            tmp_path / "landing" / f"{count}.csv", HEADER, csv_line(1, amount="$3.00")
        )
        catch_up("city_statistics")
        assert_rows(
            Table(spark, str(tmp_path / "out")).read(), [("ALTON", count, 3 * count, 3)]
        )


def test_category_is_deleted_when_it_leaves_top_three(deliver):
    deliver(
        "top_categories_by_state", [txn(n, mcc=code) for n, code in enumerate("ABC")]
    )
    ranking = deliver("top_categories_by_state", [txn(8, mcc="D"), txn(9, mcc="D")])
    assert_rows(ranking.select("category_rank", "mcc"), [(1, "D"), (2, "A"), (3, "B")])


def test_rows_posted_after_daily_close_go_to_late_table(spark, tmp_path, deliver):
    cutoff = datetime(2024, 3, 5)
    posted_times = [None, cutoff - timedelta(microseconds=1), cutoff]
    totals = deliver(
        "daily_close", [txn(n, posted_at=time) for n, time in enumerate(posted_times)]
    )
    assert_rows(totals, [(NOON.date(), 2, 2, 1, 1)])
    late_df = Table(spark, str(tmp_path / "out" / "late")).read()
    assert_rows(late_df, [txn(2, posted_at=cutoff).values()])


def use(minute: float, **changes) -> dict:
    return txn(
        round(minute * 1000), txn_time=NOON + timedelta(minutes=minute), **changes
    )


def expected_burst(
    start: float, end: float, txn_count: int, merchant_count: int = 1
) -> tuple:
    return 1, use(start)["txn_time"], use(end)["txn_time"], txn_count, merchant_count


def test_late_events_complete_and_merge_bursts(deliver):
    first_batch = [*map(use, (0, 10, 20, 40, 41, 42, 52.001, 90, 90, 90, 100))]
    assert_rows(
        deliver("card_bursts", first_batch),
        [expected_burst(0, 20, 3), expected_burst(40, 42, 3)],
    )
    late_batch = [use(30, merchant_id=2), use(80, merchant_id=None), use(10)]
    assert_rows(
        deliver("card_bursts", late_batch),
        [expected_burst(0, 42, 7, 2), expected_burst(80, 100, 3)],
    )


def test_burst_can_span_multiple_periods(deliver, monkeypatch):
    monkeypatch.setattr(bursts, "_PERIOD", timedelta(hours=1))
    minutes = random.Random(4).sample(range(0, 300, 9), 34)
    deliver("card_bursts", [*map(use, minutes), *map(use, (470, 479, 481))])
    assert_rows(
        deliver("card_bursts", [use(307)]),
        [expected_burst(0, 307, 35), expected_burst(470, 481, 3)],
    )


def test_late_event_creates_and_updates_subsequent_clashes(deliver, monkeypatch):
    def ingest_and_get_alerts(*events: tuple[float, str]) -> list:
        rows = [use(minute, merchant_state=state) for minute, state in events]
        online_txn = use(50, merchant_state="WA", merchant_city=" online")
        alerts = deliver("location_clashes", [*rows, online_txn]).drop(
            "card_id", "txn_time"
        )
        return sorted(alerts.collect())

    monkeypatch.setattr(clashes, "_PERIOD", timedelta(minutes=30))
    assert ingest_and_get_alerts(
        (0, "CA"), (60, "NY"), (60, "NY"), (61, "NY"), (121.001, "TX")
    ) == [(60_000, "NY", 1, 0, "CA")]
    assert ingest_and_get_alerts((1, "TX"), (0, "CA")) == [
        (1000, "TX", 1, 0, "CA"),
        (60_000, "NY", 2, 1000, "TX"),
        (61_000, "NY", 1, 1000, "TX"),
    ]


def test_sorts_only_events_near_new_events_of_multi_location_cards(
    deliver, monkeypatch
):
    def spy_clashes(slots, window):
        sorted_txn_ids.append({row.txn_id for row in slots.collect()})
        return original_clashes(slots, window)

    sorted_txn_ids = []
    original_clashes = clashes._clashes
    monkeypatch.setattr(clashes, "_clashes", spy_clashes)
    same_state = [use(minute, card_id=2) for minute in range(100, 200)]
    deliver(
        "location_clashes",
        [use(0), use(1, merchant_state="NY"), use(300), *same_state[::2]],
    )
    alerts = deliver(
        "location_clashes", [use(301, merchant_state="TX"), *same_state[1::2]]
    )
    assert sorted_txn_ids == [{0, 1000, 300_000}, {300_000, 301_000}]
    assert_rows(
        alerts.select("txn_id", "previous_txn_id"), [(1000, 0), (301_000, 300_000)]
    )


def test_small_batch_filters_large_history_to_its_own_cards(deliver, monkeypatch):
    def spy_suspect_slots(events, window):
        checked_txn_ids.extend(row.txn_id for row in events.collect())
        return original_suspect_slots(events, window)

    deliver("location_clashes", [use(minute, card_id=minute) for minute in range(5000)])
    checked_txn_ids = []
    original_suspect_slots = clashes._suspect_slots
    monkeypatch.setattr(clashes, "_suspect_slots", spy_suspect_slots)
    alerts = deliver("location_clashes", [use(7.5, card_id=7, merchant_state="NY")])
    assert sorted(checked_txn_ids) == [7000, 7500]
    assert_rows(alerts.select("txn_id", "previous_txn_id"), [(7500, 7000)])


def test_existing_clashes_between_late_events_are_preserved(deliver, monkeypatch):
    monkeypatch.setattr(clashes, "_PERIOD", timedelta(minutes=30))
    deliver("location_clashes", [use(470), use(490), use(500, merchant_state="NY")])
    alerts = deliver("location_clashes", [use(0), use(600)])
    assert_rows(alerts.select("txn_id", "clash_count"), [(500_000, 2)])


@pytest.mark.parametrize(
    "long_past", [0, 10**9], ids=["small_batches", "large_batches"]
)
def test_clashes_span_midnight_and_ignore_duplicates_and_nulls(
    deliver, as_if_large, monkeypatch, long_past
):
    monkeypatch.setattr(clashes, "_LONG_PAST", long_past, raising=False)
    midnight = 720
    evening = [use(midnight - 60), use(midnight - 1, merchant_city=None)]
    morning = [use(midnight + minute, merchant_state=" ny") for minute in (0, 59, 60)]
    invalid_rows = [
        use(midnight - 2, merchant_state=None),
        use(midnight - 3, merchant_state=""),
        use(midnight - 4, card_id=None),
        use(midnight - 5, card_id=None, merchant_state="TX"),
        txn(1, txn_time=None, merchant_state="TX"),
    ]
    for rows in ([], morning * 2, invalid_rows, evening + invalid_rows, evening[:1]):
        alerts = deliver("location_clashes", rows).drop("card_id", "txn_time")
    assert_rows(
        alerts, [(720_000, "NY", 2, 719_000, "CA"), (779_000, "NY", 1, 719_000, "CA")]
    )


def test_purchase_is_counted_in_seven_sliding_windows(deliver):
    deliver("weekly_location_spend", [txn(1, txn_time=datetime(2024, 3, 13, 23, 59))])
    late_txn = txn(2, txn_time=datetime(2024, 3, 7), amount="$2.00")
    windows = deliver("weekly_location_spend", [late_txn, txn(3, merchant_state="n/a")])
    totals = [(1, 2)] * 6 + [(2, 3)] + [(1, 1)] * 6
    assert_rows(
        windows,
        [("CA", date(2024, 3, day), *sums) for day, sums in enumerate(totals, 1)],
    )


def test_ingest_deduplicates_and_flags_delays_over_72_hours_as_late(deliver):
    cutoff = NOON + timedelta(hours=72)
    rows = [
        txn(1, posted_at=cutoff),
        txn(2, posted_at=cutoff + timedelta(microseconds=1)),
    ]
    deliver("ingest_once", [*rows, txn(3, posted_at=None)])
    actual = deliver(
        "ingest_once", [*rows, txn(3, posted_at=None), txn(4, txn_time=None)] * 2
    )
    assert_rows(
        actual.select("txn_id", "is_late"),
        [(1, False), (2, True), (3, False), (4, False)],
    )


def test_city_totals_handle_updates_voids_inserts_and_late_corrections(
    spark, tmp_path, catch_up
):
    def ingest_and_get_totals(name: str, changes: list[dict]) -> list:
        write_rows(
            tmp_path / "landing" / f"{name}.parquet", "transaction_corrections", changes
        )
        assert catch_up("corrected_city_totals", "--tables", str(tables_dir)) == 0
        return sorted(Table(spark, str(tmp_path / "out")).read().collect())

    rows = [txn(1), txn(1), txn(2, amount="$2.00"), txn(3, merchant_city="Bree")]
    tables_dir = write_tables(tmp_path / "tables", card_transactions=rows)
    city_update = make_correction(1, 2, day=5, merchant_city="Cole", amount="$7.00")
    voided = make_correction(2, 3, day=5, kind="void")
    assert ingest_and_get_totals("a", [city_update, voided]) == [
        ("ALTON", 1, 1),
        ("COLE", 1, 7),
    ]
    stale = make_correction(3, 3, day=4)
    tied = make_correction(4, 2, day=5, amount="$3.00")
    assert ingest_and_get_totals(
        "b", [stale, tied, city_update, make_correction(5, 9, day=1)]
    ) == [("ALTON", 3, 5)]
