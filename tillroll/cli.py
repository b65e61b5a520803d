"""Card-transaction reports, loads, analyses and streams on Spark."""

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillroll.catalog import QUERIES
from tillroll.ingest import audit
from tillroll.ingest.corrections import Ledger
from tillroll.ingest.history import TransactionHistory
from tillroll.ingest.increments import StoredCityStatistics
from tillroll.ingest.load import LoadedExports
from tillroll.plans.scratch import scratch_scope
from tillroll.reports.catalog import REPORTS
from tillroll.reports.run import ReportInput, run_all_reports, run_report
from tillroll.session import get_or_create_session
from tillroll.sources.landing import (
    FILES_PER_BATCH,
    read_line_stream,
    read_parquet_stream,
)
from tillroll.sources.lines import read_lines, read_numbered_lines
from tillroll.sources.lookups import BUILTIN_TABLES
from tillroll.sources.tables import SCHEMAS, Tables
from tillroll.storage import files
from tillroll.storage.published import publish
from tillroll.storage.table import BatchId, Table
from tillroll.streaming.catalog import STREAM_JOBS

_REPORTS = {report.name: report for report in REPORTS}
_CSV_INPUT_HELP = "CSV file, folder of CSV files, or pattern"
_LOOKUPS_HELP = "data folder with the stored tables; without it, built-in categories and states are used"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit status is 0 on success, 1 on failure and 2 on a usage error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "query"
        and args.cutoff
        and not _has_parameter(QUERIES[args.name], "cutoff")
    ):
        parser.error(f"{args.name} has no cutoff")
    spark = get_or_create_session(
        f"tillroll {args.command} {getattr(args, 'name', '')}".strip()
    )
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (OSError, PySparkException) as error:
        print(f"tillroll: {error}", file=sys.stderr)
        return 1
    return 0


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one standard report, or all of them, from CSV exports."""
    source = ReportInput(
        read_lines(spark, args.input),
        partial(_load_lookup_table, spark, args),
        args.strict,
    )
    if args.name == "all":
        run_all_reports(source, args.output).orderBy("report").show(truncate=False)
    else:
        run_report(_REPORTS[args.name], source, args.output, show=True)
    print(f"Written to {args.output}")


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check CSV exports, and publish the findings as the tables files, columns and rejected."""
    lines = read_numbered_lines(spark, args.input)
    checks = {
        "files": audit.audit_files,
        "columns": audit.infer_schema,
        "rejected": audit.rejected_lines,
    }
    for name, check in checks.items():
        publish(check(lines), f"{args.output}/{name}").show()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add CSV exports to a typed table, each line once, and set bad lines aside."""
    LoadedExports(spark, args.output).load(read_numbered_lines(spark, args.input))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery of Parquet files into a table. Merging it again changes nothing."""

    def read_batch(table_name: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[table_name]).parquet(args.input)

    if args.name == "corrections":
        Ledger(spark, args.table).merge(read_batch("transaction_corrections"))
    elif args.name == "history":
        TransactionHistory(spark, args.table).merge(
            read_batch("transaction_corrections")
        )
    else:
        batch_id = BatchId(files.qualify_path(spark, args.input))
        StoredCityStatistics(spark, args.table).merge(
            read_batch("card_transactions"), batch_id
        )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a data folder and show its first rows."""
    query = QUERIES[args.name]
    if args.cutoff:
        query = partial(query, cutoff=args.cutoff)
    if _has_parameter(query, "output"):
        result = query(spark, args.data_dir, output=args.output)
    else:
        result = query(spark, args.data_dir)
        if args.output:
            result.write.parquet(args.output)
            result = spark.read.parquet(args.output)
    result.show(truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the files that land in a folder. Starting again resumes."""
    job = STREAM_JOBS[args.name]
    if job.arrivals == "transaction_lines":
        input_stream = read_line_stream(spark, args.landing, args.files_per_batch)
    else:
        input_stream = read_parquet_stream(
            spark, args.landing, job.arrivals, args.files_per_batch
        )
    lookup_tables = [_load_lookup_table(spark, args, name) for name in job.tables]
    job.start(input_stream, *lookup_tables, args.output, args.every).awaitTermination()


def _table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Look at or tidy a table that a job has written."""
    table = Table(spark, args.path)
    if args.name == "show":
        table.read().show(truncate=False)
    elif args.name == "compact":
        table.compact()
    else:
        print(*table.unused_folders(), sep="\n")


def _load_lookup_table(
    spark: SparkSession, args: argparse.Namespace, name: str
) -> DataFrame:
    if args.tables:
        catalog = Tables(spark, args.tables)
        print(f"Using {catalog.path(name)}")
        return catalog.read(name)
    if name not in BUILTIN_TABLES:
        raise FileNotFoundError(
            f"{args.name} needs --tables, a data folder with {name}"
        )
    print(f"Using the built-in {name}; name a folder with your own by --tables")
    return BUILTIN_TABLES[name](spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, choices: Mapping[str, str] | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help="see below"
            )
            subparser.epilog = "\n".join(
                f"  {key:32}{summary}" for key, summary in choices.items()
            )
        return subparser

    summaries = {name: report.purpose for name, report in _REPORTS.items()}
    report = add_command(
        "report", _report, summaries | {"all": "All of these; can be restarted."}
    )
    report.add_argument("input", help=_CSV_INPUT_HELP)
    report.add_argument("output", help="folder for the report")
    report.add_argument(
        "--strict", action="store_true", help="fail on a line that is unusable"
    )
    report.add_argument("--tables", help=_LOOKUPS_HELP)

    for export_parser in (add_command("audit", _audit), add_command("load", _load)):
        export_parser.add_argument("input", help=_CSV_INPUT_HELP)
        export_parser.add_argument("output", help="folder for the result")

    targets = {
        "corrections": "Changes, into the ledger that the query upsert_corrections stored.",
        "history": "Changes, into the versions that the query transaction_history stored.",
        "city_statistics": "New transactions; each delivery needs a path of its own.",
    }
    merge = add_command("merge", _merge, targets)
    merge.add_argument("input", help="Parquet file or folder")
    merge.add_argument("table", help="folder of the table")

    query = add_command(
        "query",
        _query,
        {name: _get_docstring_summary(func) for name, func in QUERIES.items()},
    )
    query.add_argument("data_dir", help="folder with one <table>.parquet per table")
    query.add_argument(
        "output", nargs="?", default="", help="folder in which to keep the result"
    )
    query.add_argument(
        "--cutoff", type=date.fromisoformat, help="first day after the history"
    )

    summaries = {
        name: _get_docstring_summary(job.start) for name, job in STREAM_JOBS.items()
    }
    stream = add_command("stream", _stream, summaries)
    stream.add_argument(
        "landing", help="folder of Parquet files; of CSV for city_statistics"
    )
    stream.add_argument("output", help="folder for the table and the checkpoint")
    stream.add_argument(
        "--every", help="keep running, with a batch every '1 minute', say"
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.add_argument("--tables", help=_LOOKUPS_HELP)

    actions = {
        "show": "Print its first rows.",
        "compact": "Rewrite it into few files. No job may be writing to it.",
        "unused": "List the folders that it no longer needs.",
    }
    add_command("table", _table, actions).add_argument(
        "path", help="the job's output folder"
    )
    return parser


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _has_parameter(func: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(func).parameters
