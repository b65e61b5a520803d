"""Backfills that replay an entire table from a data folder through a streaming job.

The job's tables and checkpoint go to a new folder in the shared scratch space. The result is the
job's table after the last batch. `tillroll stream` runs the same jobs on a landing folder, where
they can be stopped and resumed.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.scratch import new_scratch_folder, scratch_scope
from tillroll.sources.landing import replay_table
from tillroll.sources.tables import Tables
from tillroll.storage.table import Table
from tillroll.streaming import catalog


def stream_amount_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and total amount per client."""
    return _backfill(catalog.AMOUNT_BY_CLIENT, spark, data_dir)


def stream_city_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, total and average amount per city, from the CSV lines."""
    return _backfill(catalog.CITY_STATISTICS, spark, data_dir)


def stream_chip_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts by purchase date and card entry mode."""
    return _backfill(catalog.CHIP_USAGE, spark, data_dir)


def stream_top_categories_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent categories in each US state."""
    return _backfill(catalog.TOP_CATEGORIES_BY_STATE, spark, data_dir)


def stream_weekly_location_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per state or country over a sliding seven-day window."""
    return _backfill(catalog.WEEKLY_LOCATION_SPEND, spark, data_dir)


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closing totals, with late postings totaled separately."""
    return _backfill(catalog.DAILY_CLOSE, spark, data_dir)


def stream_ingest_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated transactions, flagging those posted late."""
    return _backfill(catalog.INGEST_ONCE, spark, data_dir).select(
        "txn_id", "txn_time", "client_id", "amount", "merchant_city", "mcc", "is_late"
    )


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card sessions of three or more transactions, with gaps of at most ten minutes."""
    return _backfill(catalog.CARD_BURSTS, spark, data_dir)


def stream_location_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions within an hour after the card was used in another state or country."""
    return _backfill(catalog.LOCATION_CLASHES, spark, data_dir)


def stream_corrected_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and total amount per city after all corrections."""
    return _backfill(catalog.CORRECTED_CITY_TOTALS, spark, data_dir)


def _backfill(job: catalog.StreamJob, spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    output = new_scratch_folder(spark)
    with scratch_scope(spark):
        stream = replay_table(tables, job.arrivals, job.columns)
        job.start(stream, *map(tables.read, job.tables), output).awaitTermination()
    return Table(spark, output).read()
