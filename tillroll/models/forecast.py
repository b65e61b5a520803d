"""Forecast daily transaction volume for each US state."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_diff,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tillroll.functions.money import integer_divide
from tillroll.functions.times import day_of
from tillroll.operators.cleaning import filter_not_null, normalise_transactions
from tillroll.operators.dimensions import domestic
from tillroll.operators.ranking import count_by
from tillroll.plans.scratch import materialize

# Exponential decay factors: the weight of a week relative to the following week.
_RECENT_DECAY = 0.75
_LONG_TERM_DECAY = 0.98
# Number of recent transactions at which a state's own level gets 50% of the weight.
_LEVEL_PRIOR = 400
# Pseudocount added to each weekday to avoid spurious seasonality in a short history.
_WEEKDAY_PRIOR = 20


def forecast_state_volume(
    transactions: DataFrame, states: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Return each state's `forecast_count` and `actual_count` for `days` days from `start`.

    The forecast is the state's daily level times a national weekday factor, both estimated from
    the days before `start`. Large states rely on their own recent level. That estimate is noisy for
    small states, so it is shrunk towards the recent national level times their long-term share.
    """
    normalised_txns = normalise_transactions(filter_not_null(transactions, "txn_time"))
    txn_date = col("txn_date")
    daily_counts = materialize(
        domestic(
            count_by(
                normalised_txns, "location", day_of(col("txn_time")).alias("txn_date")
            ),
            states,
        )
    )
    history = daily_counts.filter(txn_date < start).withColumn(
        "age", date_diff(lit(start), txn_date)
    )
    recent_count = _decay_weighted_count(_RECENT_DECAY)
    long_term_count = _decay_weighted_count(_LONG_TERM_DECAY)

    weekday_counts = [
        F.sum(when(F.weekday(txn_date) == weekday, long_term_count).otherwise(0))
        for weekday in range(7)
    ]
    weekday_factors = [
        (count + _WEEKDAY_PRIOR) / (F.sum(long_term_count) / 7 + _WEEKDAY_PRIOR)
        for count in weekday_counts
    ]
    national_stats = history.agg(
        struct(
            array(*weekday_factors).alias("weekday_factors"),
            coalesce(
                try_divide(F.sum(recent_count), F.sum(long_term_count)), lit(0)
            ).alias("pace"),
            _decay_weighted_days(F.max("age"), _RECENT_DECAY).alias("recent_days"),
        )
    ).scalar()

    expected_count = col("long_run") * col("nation.pace")
    smoothed_count = (
        expected_count
        * (col("recent") + _LEVEL_PRIOR)
        / (expected_count + _LEVEL_PRIOR)
    )
    weekday_factor = col("nation.weekday_factors")[F.weekday(txn_date)]
    forecasts = (
        history.groupBy("state")
        .agg(
            F.sum(recent_count).alias("recent"),
            F.sum(long_term_count).alias("long_run"),
        )
        .withColumn("nation", national_stats)
        .withColumn(
            "txn_date", explode(sequence(lit(start), lit(start + timedelta(days - 1))))
        )
        .withColumn(
            "forecast_count",
            smoothed_count / col("nation.recent_days") * weekday_factor,
        )
    )
    return forecasts.join(daily_counts, ["state", "txn_date"], "left").select(
        "state",
        "txn_date",
        coalesce("transaction_count", lit(0)).alias("actual_count"),
        "forecast_count",
    )


def _decay_weighted_count(decay: float) -> Column:
    """Decay a daily count by its age in whole weeks, so all weekdays are weighted equally."""
    return col("transaction_count") * F.pow(decay, integer_divide(col("age") - 1, 7))


def _decay_weighted_days(history_days: Column, decay: float) -> Column:
    """Return the decay-weighted number of days in the history, including days with no data."""
    oldest_weight = F.pow(decay, integer_divide(history_days, 7))
    return 7 * (1 - oldest_weight) / (1 - decay) + history_days % 7 * oldest_weight
