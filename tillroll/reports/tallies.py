"""Single-pass aggregation of export lines for one or more reports.

Reports do not read lines directly. Each declares an `AggregationSpec`, a few aggregates grouped
by raw fields, and is built from the result. Any number of reports can therefore share one scan,
only partial aggregates are shuffled, and keys are normalized per group rather than per line.
"""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    grouping,
    lit,
    raise_error,
    when,
)

from tillroll.functions.csv_fields import EXPORT_FIELDS, get_field_by_position
from tillroll.operators.cleaning import parse_data_lines
from tillroll.plans.evaluation import with_column_once
from tillroll.plans.scratch import materialize


@dataclass(frozen=True)
class AggregationSpec:
    """The aggregation of export lines that a report requires.

    - `keys` are the grouping columns, and `measures` are the aggregates per group.
    - `readings` are derived columns, available to later derived columns, keys, measures and checks.
    - `checks` map error messages to the conditions that every line must meet in strict mode.

    Every export field is available as a raw string, or null if the line has too few fields. Specs
    that use the same name for a derived column, measure or check must define it identically.
    """

    keys: tuple[str, ...]
    measures: Mapping[str, Column]
    readings: Mapping[str, Column] = field(default_factory=dict)
    checks: Mapping[str, Column] = field(default_factory=dict)


def line_count() -> dict[str, Column]:
    """Return a measure that counts all lines in a group."""
    return {"line_count": count("*")}


def field_present_check(field_name: str) -> dict[str, Column]:
    """Return a check that a line has enough fields to include `field_name`."""
    return {f"the line ends before {field_name}": col(field_name).isNotNull()}


def compute_aggregations(
    lines_df: DataFrame, specs: Sequence[AggregationSpec], strict: bool
) -> list[DataFrame]:
    """Return a DataFrame of keys and measures for each spec, scanning `lines_df` once."""
    fields = {
        name: get_field_by_position(col("fields"), name) for name in EXPORT_FIELDS
    }
    parsed_df = parse_data_lines(lines_df).withColumns(fields)
    for name, expression in ChainMap(*[spec.readings for spec in specs]).items():
        # One projection of all derived columns would generate too much code for the JVM to compile.
        parsed_df = with_column_once(parsed_df, name, expression)
    if strict:
        parsed_df = _apply_checks(parsed_df, ChainMap(*[spec.checks for spec in specs]))
    measures = ChainMap(*[spec.measures for spec in specs])
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    if len(specs) == 1:
        aggregated_df = parsed_df.groupBy(*specs[0].keys).agg(*aggregates)
        # Materialize so that pushdown of a later key filter cannot hide bad lines from the checks.
        return [materialize(aggregated_df) if strict else aggregated_df]

    grouping_sets = sorted({spec.keys for spec in specs})
    keys = sorted(set(chain(*grouping_sets)))
    grouped_by = array(*[grouping(key) == 0 for key in keys]).alias("grouped_by")
    combined_df = materialize(
        parsed_df.groupingSets(grouping_sets, *keys).agg(grouped_by, *aggregates)
    )

    def select_grouping_set(spec: AggregationSpec) -> DataFrame:
        matches_spec = col("grouped_by") == lit([key in spec.keys for key in keys])
        return combined_df.filter(matches_spec).select(*spec.keys, *spec.measures)

    return [select_grouping_set(spec) for spec in specs]


def _apply_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    for reason, condition in checks.items():
        message = concat_ws(": ", "file_name", lit(reason), "line_text")
        df = df.filter(when(condition, True).otherwise(raise_error(message)))
    return df
