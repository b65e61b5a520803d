"""Entry points that run the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import category_codes, forecast, fraud, recommendations, segments
from tillroll.sources.tables import Tables

TRAINING_CUTOFF = date(2024, 7, 1)
FORECAST_CUTOFF = date(2024, 12, 4)


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into six segments by their merchant category distribution."""
    return segments.segment_clients(Tables(spark, data_dir).transactions)


def predict_missing_mcc(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the MCC of every transaction that has none or is not dated before the cutoff."""
    return category_codes.predict_missing_mcc(
        Tables(spark, data_dir).transactions, cutoff
    )


def fraud_scores(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a fraud score for every transaction on or after the cutoff."""
    tables = Tables(spark, data_dir)
    return fraud.predict_fraud_scores(tables.transactions, tables.fraud_labels, cutoff)


def recommend_categories(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend the three new categories each client is most likely to use after the cutoff."""
    tables = Tables(spark, data_dir)
    return recommendations.recommend_categories(
        tables.transactions, tables.categories, cutoff
    )


def forecast_state_volume(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return forecast and actual daily counts per US state for the four weeks from the cutoff."""
    tables = Tables(spark, data_dir)
    return forecast.forecast_state_volume(tables.transactions, tables.states, cutoff)
