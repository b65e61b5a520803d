"""Date arithmetic on `timestamp_ntz` columns, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, trunc

from tillroll.functions.money import integer_divide

_MIN_DATE = date(1, 1, 1)


def midnight(day: date) -> Column:
    """Return the start of `day` as a timestamp literal that supports Parquet predicate pushdown."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: Column) -> Column:
    """Return the date of `timestamp`."""
    return timestamp.cast("date")


def month_of(timestamp: Column) -> Column:
    """Truncate `timestamp` to the first day of its month."""
    return trunc(day_of(timestamp), "month")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the tumbling window of size `width` that contains `timestamp`."""
    return integer_divide(timestamp - midnight(_MIN_DATE), lit(width))
