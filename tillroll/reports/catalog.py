"""Definitions of the standard reports: their transformation steps and output layout."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from tillroll.operators.dimensions import domestic, international
from tillroll.operators.exact_sums import exact_totals
from tillroll.operators.spend import overall_spend
from tillroll.reports import top_categories, totals
from tillroll.reports.tallies import AggregationSpec


@dataclass(frozen=True, kw_only=True)
class Report:
    """A report definition. The last four of its steps are optional:

    - `tally` returns the aggregation spec to compute while scanning the lines.
    - `figures` derives per-key metrics from the aggregated data.
    - `scope` filters the metrics to the report's locations, using the state table.
    - `present` builds the output rows from the metrics and the category table.
    - `settle` finalizes those rows after they are materialized.
    - `overall` aggregates the metrics into one summary row across all keys.

    Output layout:

    - `columns` lists the output columns, key first; rows are sorted by `measure`, descending.
    - `header` holds the column names for the optional header row.
    - `replaces` controls whether a run may overwrite existing output.
    - `preview_rows` is the number of rows to display; `None` displays all.
    """

    name: str
    purpose: str
    tally: Callable[[], AggregationSpec]
    figures: Callable[[DataFrame], DataFrame]
    scope: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    present: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    settle: Callable[[DataFrame], DataFrame] | None = None
    overall: Callable[[DataFrame], DataFrame] | None = None
    columns: tuple[str, ...]
    measure: str
    header: tuple[str, ...] | None = None
    replaces: bool = False
    preview_rows: int | None = 20

    def order(self) -> list[Column]:
        """Return the sort order. The key breaks ties so that the output is deterministic."""
        return [desc_nulls_last(self.measure), asc_nulls_last(self.columns[0])]


def _build_category_report(place: str, **steps) -> Report:
    return Report(
        name=f"top_categories_by_{place}",
        purpose=f"The three most frequent categories per {place}.",
        present=partial(top_categories.top_category_lines, place=place),
        overall=partial(top_categories.overall_categories, place=place),
        columns=(place, "categories"),
        measure="transaction_count",
        **steps,
    )


AMOUNT_BY_CLIENT = Report(
    name="amount_by_client",
    purpose="Total spend per client.",
    tally=partial(totals.strict_amounts, "client_id", last_field="amount"),
    figures=partial(totals.amount_parts, key="client_id"),
    settle=partial(exact_totals, key="client_id"),
    columns=("client_id", "total_amount"),
    measure="total_amount",
)
AMOUNT_BY_CITY = Report(
    name="amount_by_city",
    purpose="Total spend per city as spelled.",
    tally=partial(totals.strict_amounts, "merchant_city", last_field="merchant_city"),
    figures=partial(totals.amount_parts, key="merchant_city"),
    settle=partial(exact_totals, key="merchant_city"),
    columns=("merchant_city", "total_amount"),
    measure="total_amount",
)
AMOUNT_BY_CITY_CSV = Report(
    name="amount_by_city_csv",
    purpose="Total spend per city, with columns found by header name; replaces earlier output.",
    tally=totals.named_amounts,
    figures=totals.named_parts,
    settle=partial(exact_totals, key="merchant_city"),
    columns=("merchant_city", "total_amount"),
    measure="total_amount",
    header=("merchant_city", "TotalAmount"),
    replaces=True,
)
CHIP_USAGE_COUNT = Report(
    name="chip_usage_count",
    purpose="Transactions per way of using the card.",
    tally=totals.card_uses,
    figures=totals.chip_usage_count,
    columns=("transaction_type", "transaction_count"),
    measure="transaction_count",
    preview_rows=None,
)
CITY_STATISTICS = Report(
    name="city_statistics",
    purpose="Count, total and average ticket per city.",
    tally=totals.lenient_amounts,
    figures=totals.city_statistics,
    overall=overall_spend,
    columns=("city", "transaction_count", "total_amount", "average_amount"),
    measure="transaction_count",
)
TOP_CATEGORIES_BY_CITY = _build_category_report(
    "city", tally=top_categories.city_codes, figures=top_categories.counts_by_city
)
TOP_CATEGORIES_BY_STATE = _build_category_report(
    "state",
    tally=top_categories.location_codes,
    figures=top_categories.counts_by_location,
    scope=domestic,
)
TOP_CATEGORIES_BY_COUNTRY = _build_category_report(
    "country",
    tally=top_categories.location_codes,
    figures=top_categories.counts_by_location,
    scope=international,
)

REPORTS = (
    AMOUNT_BY_CLIENT,
    AMOUNT_BY_CITY,
    AMOUNT_BY_CITY_CSV,
    CHIP_USAGE_COUNT,
    CITY_STATISTICS,
    TOP_CATEGORIES_BY_CITY,
    TOP_CATEGORIES_BY_STATE,
    TOP_CATEGORIES_BY_COUNTRY,
)
