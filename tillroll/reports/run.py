"""Run a single report, or all reports as a resumable job."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.plans.concurrency import run_concurrently
from tillroll.plans.scratch import materialize
from tillroll.reports.catalog import REPORTS, Report
from tillroll.reports.tallies import compute_aggregations
from tillroll.storage import files
from tillroll.storage.csv_report import is_complete, read_report, write_report


@dataclass(frozen=True)
class ReportInput:
    """The input data and options for a report.

    `table` loads `mcc_dim` or `us_states` by name for the reports that need them. With `strict`
    set, a line that is invalid for a report fails the run instead of being skipped.
    """

    lines: DataFrame
    table: Callable[[str], DataFrame]
    strict: bool = False


@dataclass(frozen=True)
class ReportResult:
    """A report's materialized `rows` and the metrics (`figures`) they were derived from."""

    report: Report
    rows: DataFrame
    figures: DataFrame

    def write(self, output_dir: str, replace: bool = False) -> None:
        """Write the report file to `output_dir`."""
        report = self.report
        aliases = report.header or report.columns
        columns = [
            col(c).alias(alias)
            for c, alias in zip(report.columns, aliases, strict=True)
        ]
        write_report(
            self.rows, output_dir, report.order(), columns, bool(report.header), replace
        )

    def show(self) -> None:
        """Print the first rows, or all rows one partition at a time, followed by any summary."""
        sorted_df = self.rows.orderBy(*self.report.order())
        if self.report.preview_rows:
            sorted_df.show(self.report.preview_rows, truncate=False)
        else:
            for values in chain([sorted_df.columns], sorted_df.toLocalIterator()):
                print("", *values, "", sep="|")
        if self.report.overall:
            self.report.overall(self.figures).show(truncate=False)


def run_report(
    report: Report, source: ReportInput, output_dir: str, show: bool = False
) -> DataFrame:
    """Write `report` to `output_dir` and return its rows.

    The directory must not exist unless `report.replaces` is set. With `show`, also print a
    preview and any summary, without rescanning the input.
    """
    if not report.replaces and files.exists(source.lines.sparkSession, output_dir):
        raise FileExistsError(f"{output_dir} already exists")
    [aggregated_df] = compute_aggregations(
        source.lines, [report.tally()], source.strict
    )
    result = _finalize_report(
        report,
        materialize(aggregated_df) if show and report.overall else aggregated_df,
        source,
    )
    result.write(output_dir, report.replaces)
    if show:
        result.show()
    return result.rows


def run_all_reports(source: ReportInput, output_root: str) -> DataFrame:
    """Write each pending report to `output_root/<name>` and return every report's `row_count`.

    All reports share one scan of the lines. Rerunning after an interruption skips the completed
    reports and writes the rest, so new input requires a new `output_root`.
    """
    spark = source.lines.sparkSession

    def finalize_and_write(report: Report, aggregated_df: DataFrame) -> None:
        _finalize_report(report, aggregated_df, source).write(
            f"{output_root}/{report.name}", replace=True
        )

    if pending := [
        report
        for report in REPORTS
        if not is_complete(spark, f"{output_root}/{report.name}")
    ]:
        aggregated_dfs = compute_aggregations(
            source.lines, [report.tally() for report in pending], source.strict
        )
        run_concurrently(
            spark,
            [
                partial(finalize_and_write, *args)
                for args in zip(pending, aggregated_dfs, strict=True)
            ],
        )
    return _count_report_rows(spark, output_root)


def _finalize_report(
    report: Report, aggregated_df: DataFrame, source: ReportInput
) -> ReportResult:
    metrics_df = report.figures(aggregated_df)
    if report.scope:
        metrics_df = report.scope(metrics_df, source.table("us_states"))
    output_df = (
        report.present(metrics_df, source.table("mcc_dim"))
        if report.present
        else metrics_df
    )
    materialized_df = materialize(output_df)
    return ReportResult(
        report,
        report.settle(materialized_df) if report.settle else materialized_df,
        metrics_df,
    )


def _count_report_rows(spark: SparkSession, output_root: str) -> DataFrame:
    def read_row_markers(report: Report) -> DataFrame:
        schema = ", ".join(f"{name} string" for name in report.header or report.columns)
        report_df = read_report(
            spark, f"{output_root}/{report.name}", schema, bool(report.header)
        )
        return report_df.select(
            lit(report.name).alias("report"), lit(1).alias("row_count")
        )

    names_df = spark.tvf.explode(lit([report.name for report in REPORTS])).toDF(
        "report"
    )
    zero_counts_df = names_df.withColumn("row_count", lit(0))
    combined_df = reduce(
        DataFrame.unionByName, map(read_row_markers, REPORTS), zero_counts_df
    )
    return combined_df.groupBy("report").agg(F.sum("row_count").alias("row_count"))
