"""Entry points for running reports on the exports stored in a data directory.

Each report writes its file to `output`, by default a new directory in the shared scratch space,
and returns its rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.scratch import new_scratch_folder
from tillroll.reports import catalog, reconciliation, run
from tillroll.sources.tables import Tables


def amount_by_client(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Compute total spend per client."""
    return _run_report_query(catalog.AMOUNT_BY_CLIENT, spark, data_dir, output)


def amount_by_city(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Compute total spend per city, without normalizing city names."""
    return _run_report_query(catalog.AMOUNT_BY_CITY, spark, data_dir, output)


def amount_by_city_csv(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Compute total spend per city, resolving columns by header name."""
    return _run_report_query(catalog.AMOUNT_BY_CITY_CSV, spark, data_dir, output)


def chip_usage_count(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Count transactions per card entry mode."""
    return _run_report_query(catalog.CHIP_USAGE_COUNT, spark, data_dir, output)


def city_statistics(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Compute the transaction count, total amount and average amount per city."""
    return _run_report_query(catalog.CITY_STATISTICS, spark, data_dir, output)


def top_categories_by_city(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Find the three most frequent categories per city."""
    return _run_report_query(catalog.TOP_CATEGORIES_BY_CITY, spark, data_dir, output)


def top_categories_by_state(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Find the three most frequent categories per US state."""
    return _run_report_query(catalog.TOP_CATEGORIES_BY_STATE, spark, data_dir, output)


def top_categories_by_country(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Find the three most frequent categories per foreign country."""
    return _run_report_query(catalog.TOP_CATEGORIES_BY_COUNTRY, spark, data_dir, output)


def run_all_reports(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write all eight reports, each to its own directory, and return their row counts."""
    return run.run_all_reports(
        _source(spark, data_dir), output or new_scratch_folder(spark)
    )


def reconcile_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between `amount_by_city` and `city_statistics` per city."""
    return reconciliation.reconcile_city_totals(Tables(spark, data_dir).lines)


def _run_report_query(
    report: catalog.Report, spark: SparkSession, data_dir: str, output: str
) -> DataFrame:
    return run.run_report(
        report, _source(spark, data_dir), output or new_scratch_folder(spark)
    )


def _source(spark: SparkSession, data_dir: str) -> run.ReportInput:
    tables = Tables(spark, data_dir)
    return run.ReportInput(tables.lines, tables.read)
