"""Entry points that run each analytics query on a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import (
    categories,
    cities,
    clients,
    estimates,
    geography,
    merchants,
    quality,
    tickets,
    trends,
)
from tillroll.sources.tables import Tables


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions and the excess amount that they add to the totals."""
    return quality.repeated_transactions(Tables(spark, data_dir).transactions)


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile reported string columns for nulls, blanks, placeholders, padding and cardinality."""
    return quality.column_quality_profile(Tables(spark, data_dir).transactions)


def amount_to_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lenient and strict parsing of each distinct amount string."""
    return quality.amount_to_cents(Tables(spark, data_dir).transactions)


def use_chip_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw `use_chip` value to its transaction type."""
    return quality.use_chip_classes(Tables(spark, data_dir).transactions)


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities whose raw totals are split across multiple spellings."""
    return quality.city_spellings(Tables(spark, data_dir).transactions)


def unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MCCs that appear in transactions but not in the category table."""
    tables = Tables(spark, data_dir)
    return quality.unknown_categories(tables.transactions, tables.categories)


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics across all cities."""
    return cities.city_summary(Tables(spark, data_dir).transactions)


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cities by transaction count."""
    return cities.top_cities(Tables(spark, data_dir).transactions)


def monthly_city_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly city statistics with the month-over-month change in spend."""
    return cities.monthly_city_statistics(Tables(spark, data_dir).transactions)


def similar_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's three nearest neighbours by category distribution."""
    return cities.similar_cities(Tables(spark, data_dir).transactions)


def city_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled city names and assign each cluster a canonical name."""
    return cities.city_name_clusters(Tables(spark, data_dir).transactions)


def city_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cities by PageRank over the card transitions between them."""
    return cities.city_flow_rank(Tables(spark, data_dir).transactions)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the three category reports."""
    tables = Tables(spark, data_dir)
    return categories.category_summary(tables.transactions, tables.states)


def category_ranks_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories in each city by transaction count."""
    return categories.category_ranks_by_city(Tables(spark, data_dir).transactions)


def category_ranks_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories in each state and country by transaction count, with descriptions."""
    tables = Tables(spark, data_dir)
    return categories.category_ranks_by_location(
        tables.transactions, tables.categories, tables.states
    )


def known_category_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count, total and average amount for each known category."""
    tables = Tables(spark, data_dir)
    return categories.known_category_statistics(tables.transactions, tables.categories)


def top_categories_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's three most frequent categories."""
    tables = Tables(spark, data_dir)
    return categories.top_categories_by_client(tables.transactions, tables.categories)


def top_categories_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by spend in each state or country."""
    tables = Tables(spark, data_dir)
    return categories.top_categories_by_spend(tables.transactions, tables.categories)


def category_lift_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's lift (over- or under-representation) in each US state."""
    tables = Tables(spark, data_dir)
    return categories.category_lift_by_state(
        tables.transactions, tables.categories, tables.states
    )


def category_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each US state's top three categories per month, with their previous month's ranks."""
    tables = Tables(spark, data_dir)
    return categories.category_rank_changes(tables.transactions, tables.states)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of categories used by the same client within a month."""
    return categories.frequent_category_sets(Tables(spark, data_dir).transactions)


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 clients by total spend."""
    return clients.top_clients(Tables(spark, data_dir).transactions)


def top_clients_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three clients by spend in each city."""
    return clients.top_clients_by_city(Tables(spark, data_dir).transactions)


def client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each client's spend, city and category counts, and most frequent category."""
    return clients.client_profile(Tables(spark, data_dir).transactions)


def client_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by spend, with decile and running total."""
    return clients.client_spend_ranking(Tables(spark, data_dir).transactions)


def client_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's daily spend, with a trailing 30-day total and a running total."""
    return clients.client_rolling_spend(Tables(spark, data_dir).transactions)


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend and client counts by city, location, domestic/international and overall."""
    tables = Tables(spark, data_dir)
    return geography.geo_rollup(tables.transactions, tables.states)


def payment_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction type's share per US state and month."""
    tables = Tables(spark, data_dir)
    return geography.payment_mix_by_state(tables.transactions, tables.states)


def home_to_destination_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate client spend by home and destination state or country."""
    tables = Tables(spark, data_dir)
    return geography.home_to_destination_spend(tables.transactions, tables.states)


def fill_missing_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing states and countries from other transactions in the same city."""
    return geography.fill_missing_location(Tables(spark, data_dir).transactions)


def ticket_percentiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles of purchase amounts per city."""
    return tickets.ticket_percentiles_by_city(Tables(spark, data_dir).transactions)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose amount is a high outlier for their category."""
    return tickets.amount_outliers(Tables(spark, data_dir).transactions)


def clipped_ticket_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sigma-clipped mean purchase amount per category."""
    return tickets.clipped_ticket_by_category(Tables(spark, data_dir).transactions)


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its likely original purchase."""
    return tickets.match_refunds(Tables(spark, data_dir).transactions)


def merchant_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that report multiple MCCs, with the most frequent one."""
    return merchants.merchant_code_conflicts(Tables(spark, data_dir).transactions)


def terminal_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of each terminal error message per transaction type."""
    return merchants.terminal_error_rates(Tables(spark, data_dir).transactions)


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the merchants and months in which cards were used shortly before their first fraud."""
    tables = Tables(spark, data_dir)
    return merchants.common_points_of_purchase(tables.transactions, tables.fraud_labels)


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client retention and spend for cohorts defined by month of first purchase."""
    return trends.client_cohort_retention(Tables(spark, data_dir).transactions)


def spend_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each location's year-over-year spend change into volume, mix and ticket size."""
    return trends.spend_change_drivers(Tables(spark, data_dir).transactions)


def approx_distinct_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients, merchants and categories per state or country."""
    return estimates.approx_distinct_by_location(Tables(spark, data_dir).transactions)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of purchase amounts per category."""
    return estimates.approx_ticket_quantiles(Tables(spark, data_dir).transactions)


def approx_heavy_city_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (city, category) pairs that account for a large share of all transactions."""
    return estimates.approx_heavy_city_categories(Tables(spark, data_dir).transactions)


def sample_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample, stratified so that small states and countries are represented."""
    return estimates.sample_by_location(Tables(spark, data_dir).transactions)
