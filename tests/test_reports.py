"""Tests for report output files and the CLI that writes them. Malformed lines are synthetic."""

from pathlib import Path

import pytest

from tests.support import HEADER, csv_line, write_export, write_rows, write_tables
from tillroll.cli import main
from tillroll.reports.catalog import REPORTS
from tillroll.reports.run import ReportResult

VALID_LINES = [
    csv_line(1, client_id=7, amount="$10.004"),
    csv_line(2, client_id=7, amount="$0.004", merchant_city=" alton", use_chip="no"),
    csv_line(3, client_id=8, amount="$-5.00", merchant_city='"Hill, West"', mcc="9999"),
    csv_line(
        4,
        client_id=10,
        amount="$-5.00",
        merchant_city="",
        merchant_state="Peru",
        mcc="5411",
    ),
    csv_line(5, client_id=9, amount="$3.01", use_chip="online", mcc=""),
]

EXPECTED_FILES = {
    "amount_by_client": ["7,10.01", "9,3.01", "10,-5.00", "8,-5.00"],
    "amount_by_city": ["Alton,13.01", " alton,0.00", ",-5.00", '"Hill, West",-5.00'],
    "amount_by_city_csv": [
        "merchant_city,TotalAmount",
        *["Alton,13.01", " alton,0.00", '"Hill, West",-5.00', ",-5.00"],
    ],
    "chip_usage_count": [
        "Chip Transaction,3",
        "Online Transaction,1",
        "Swipe Transaction,1",
    ],
    "city_statistics": [
        "ALTON,3,13.01,4.33",
        ",1,-5.00,-5.00",
        '"HILL, WEST",1,-5.00,-5.00',
    ],
    "top_categories_by_city": [
        "ALTON,Top-1: 5812 (Restaurants) 2 | Top-2:  (Unknown) 1",
        ",Top-1: 5411 (Supermarkets) 1",
        '"HILL, WEST",Top-1: 9999 (MCC-9999) 1',
    ],
    "top_categories_by_state": [
        "CA,Top-1: 5812 (Restaurants) 2 | Top-2: 9999 (MCC-9999) 1"
    ],
    "top_categories_by_country": ["PERU,Top-1: 5411 (Supermarkets) 1"],
}


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on the given export lines, writing to `tmp_path/out`."""

    def run(name: str, lines: list[str], *options: str) -> int:
        export_path = write_export(tmp_path / "in" / "export.csv", HEADER, *lines)
        return main(["report", name, str(export_path), str(tmp_path / "out"), *options])

    return run


def read_part_files(output_dir: Path) -> list[list[str]]:
    assert (output_dir / "_SUCCESS").exists()
    return [
        part.read_text("utf-8").splitlines()
        for part in sorted(output_dir.glob("part-*"))
    ]


@pytest.mark.parametrize("name", EXPECTED_FILES)
def test_each_report_writes_one_sorted_file(report, tmp_path, name):
    assert report(name, [*VALID_LINES, HEADER], "--strict") == 0
    assert read_part_files(tmp_path / "out") == [EXPECTED_FILES[name]]


def test_report_sorted_across_partitions_writes_one_file(report, as_if_large, tmp_path):
    report(
        "amount_by_client",
        [csv_line(n, client_id=n, amount=f"${n}.00") for n in range(300)],
    )
    assert read_part_files(tmp_path / "out") == [
        [f"{n},{n}.00" for n in reversed(range(300))]
    ]


def test_report_of_any_size_has_one_header_and_overwrites_previous_output(
    report, as_if_large, tmp_path
):
    for size in (300, 1, 0):
        lines = [csv_line(n, merchant_city=n, amount=f"${n}.00") for n in range(size)]
        assert report("amount_by_city_csv", lines) == 0
        expected_rows = [f"{n},{n}.00" for n in reversed(range(size))]
        assert read_part_files(tmp_path / "out") == [
            ["merchant_city,TotalAmount", *expected_rows]
        ]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["in", "out"]


def test_amount_reports_sum_at_full_precision(report, tmp_path):
    amounts = [
        "0.004999999999999999999",
        "0.000000000000000000001",
        "$99999999999999999.009",
    ]
    assert report("all", [csv_line(1, amount=amount) for amount in amounts]) == 0
    for name in ("amount_by_client", "amount_by_city", "amount_by_city_csv"):
        [[*_, line]] = read_part_files(tmp_path / "out" / name)
        assert line.endswith(",0.01")
    assert read_part_files(tmp_path / "out" / "chip_usage_count") == [
        ["Chip Transaction,3"]
    ]


@pytest.mark.parametrize(
    "arguments", [[], ["amount_by_city"], ["all", "in"], ["x", "in", "out"]]
)
def test_invalid_arguments_exit_with_usage_error(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(["report", *arguments])
    assert exc_info.value.code == 2
    assert "usage: tillroll report" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("name", "line", "problem"),
    [
        ("amount_by_client", "1,2,3", "the line ends before amount"),
        ("amount_by_client", csv_line(9, amount='"$1,000.00"'), "malformed amount"),
        ("amount_by_city", "1,2,3,4,$5.00", "the line ends before merchant_city"),
        ("amount_by_city", csv_line(9, amount=""), "malformed amount"),
        (
            "amount_by_city_csv",
            csv_line(9, amount="N/A"),
            "malformed value in the column amount",
        ),
        ("chip_usage_count", "1,2,3,4,$5.00", "the line ends before use_chip"),
        ("city_statistics", "", "the line ends before merchant_city"),
        ("top_categories_by_city", "END OF FILE", "the line ends before mcc"),
        ("all", "1,2,3,4,$5.00,Y,7,Alton", "the line ends before mcc"),
    ],
)
def test_strict_mode_fails_on_malformed_line(
    report, tmp_path, capsys, name, line, problem
):
    assert report(name, [*VALID_LINES, line], "--strict") == 1
    assert f"export.csv: {problem}: {line}" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_existing_output_dir_is_rejected_and_left_unchanged(report, tmp_path, capsys):
    unrelated_file = write_export(tmp_path / "out" / "notes.txt", "mine")
    assert report("amount_by_client", VALID_LINES) == 1
    assert "already exists" in capsys.readouterr().err
    assert list(unrelated_file.parent.iterdir()) == [unrelated_file]


def test_report_with_header_overwrites_only_its_own_output(spark, report, tmp_path):
    report("amount_by_city_csv", VALID_LINES)
    unrelated_file = write_export(tmp_path / "out" / "_notes.txt", "mine")
    new_lines = [
        csv_line(1, merchant_city="Bare", amount=""),
        csv_line(2, amount="$-2.00"),
    ]
    assert report("amount_by_city_csv", new_lines, "--strict") == 0
    assert read_part_files(tmp_path / "out") == [
        ["merchant_city,TotalAmount", "Alton,-2.00", "Bare,"]
    ]
    assert spark.read.text(str(tmp_path / "out")).count() == 3
    assert unrelated_file.exists()


def test_report_prints_twenty_rows_and_summary(report, capsys):
    report(
        "city_statistics",
        [csv_line(n, merchant_city=f"Town {n:02}") for n in range(25)],
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert stdout.count("|TOWN") == 20
    assert "|25|25|25.00|1.00|" in stdout


def test_all_transaction_types_are_shown(report, capsys):
    report("chip_usage_count", [csv_line(n, use_chip=f"way {n}") for n in range(25)])
    assert capsys.readouterr().out.count("|Way") == 25


def test_stored_tables_override_builtin_tables(report, tmp_path, capsys):
    tables_dir = write_tables(
        tmp_path / "tables", mcc_dim=[("5411", "Grocers")], us_states=[("PERU",)]
    )
    report("top_categories_by_state", VALID_LINES, "--tables", str(tables_dir))
    assert read_part_files(tmp_path / "out") == [["PERU,Top-1: 5411 (Grocers) 1"]]
    assert "|1|1|" in capsys.readouterr().out.replace(" ", "")


def test_builtin_table_fallback_prints_notice(report, capsys):
    report("top_categories_by_city", VALID_LINES)
    assert "Using the built-in mcc_dim" in capsys.readouterr().out


def test_report_does_not_require_unused_tables(spark, tmp_path):
    lines = [("export.csv", 1, HEADER), ("export.csv", 2, csv_line(1))]
    write_rows(tmp_path / "transaction_lines.parquet", "transaction_lines", lines)
    assert main(["query", "amount_by_city", str(tmp_path), str(tmp_path / "out")]) == 0
    assert read_part_files(tmp_path / "out") == [["Alton,1.00"]]


def test_rerun_of_all_reports_resumes_after_partial_failure(
    report, tmp_path, monkeypatch
):
    original_write = ReportResult.write
    failing_reports = {"city_statistics", "amount_by_city_csv"}

    def write_or_fail(result: ReportResult, folder: str, replace: bool) -> None:
        if result.report.name in failing_reports:
            write_export(Path(folder) / "part-00000.csv", "half a li")
            raise OSError("stopped")
        original_write(result, folder, replace)

    def get_marker_mtimes() -> dict[str, int]:
        return {
            p.parent.name: p.stat().st_mtime_ns for p in tmp_path.glob("out/*/_SUCCESS")
        }

    with monkeypatch.context() as patch:
        patch.setattr(ReportResult, "write", write_or_fail)
        assert report("all", VALID_LINES) == 1
    first_run_mtimes = get_marker_mtimes()
    assert set(first_run_mtimes) == {spec.name for spec in REPORTS} - failing_reports

    assert report("all", VALID_LINES) == 0
    assert first_run_mtimes.items() < get_marker_mtimes().items()
    for name, lines in EXPECTED_FILES.items():
        assert read_part_files(tmp_path / "out" / name) == [lines]
