"""Display labels for reports. Number formatting is locale-independent."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, format_string, lit, when


def rank_label(rank: Column, mcc: Column, description: Column, count: Column) -> Column:
    """Format a ranked merchant category, e.g. `Top-1: 5812 (Restaurants) 40`."""
    return format_string("Top-%d: %s (%s) %d", rank, mcc, description, count)


def count_label(mcc: Column, count: Column) -> Column:
    """Format an MCC and its count, e.g. `5812:40`."""
    return concat_ws(":", mcc, count)


def statistics_label(count: Column, total: Column, average: Column) -> Column:
    """Format summary statistics, e.g. `Transações: 4 | Total: $10.00 | Média: $2.50`."""
    return format_string(
        "Transações: %d | Total: $%s | Média: $%s",
        count,
        total.cast("string"),
        average.cast("string"),
    )


def fallback_description(mcc: Column) -> Column:
    """Return the default description for an MCC missing from the category lookup table."""
    return when(mcc != "", concat(lit("MCC-"), mcc)).otherwise("Unknown")
