"""Month-over-month comparisons."""

from pyspark.sql import Column, Window
from pyspark.sql.functions import add_months, lag, when


def previous_month_value(column: str, *keys: str) -> Column:
    """Return `column` for the previous calendar month, or null if that month is missing.

    Expects one row per `keys` and `month_start`.
    """
    month_window = Window.partitionBy(*keys).orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    return when(is_consecutive, lag(column).over(month_window))
