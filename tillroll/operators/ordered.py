"""Ordered window operations over groups that may be too large for one task.

A plain window puts a whole group into one task. Here a sample identifies the large groups and the
boundaries that range-partition them into even *slices*; any other group is a single slice. The rows
are shuffled once, by group and slice. State is passed between slices through a summary with one row
per slice of the large groups, which amounts to a few rows per task.

`keys` must not be null, and `order_by` names columns that sort ascending. Rows of a group that tie
on `order_by` must be interchangeable.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    last,
    lit,
    sort_array,
    struct,
    when,
)

from tillroll.plans.scratch import materialize
from tillroll.plans.sizing import get_shuffle_partitions

_SLICE_COL = "_slice"
_IS_BOUNDARY_COL = "_is_cut"
_SLICES_PER_TASK = 3
_SAMPLES_PER_SLICE = 32


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add the cumulative sum (`running_*`) and group total (`overall_*`) of each of `columns`."""
    sliced_df = _assign_slices(df, keys, order_by)

    group_window = Window.partitionBy(*keys)
    preceding_slices = group_window.orderBy(_SLICE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary_df = (
        sliced_df.filter(_IS_BOUNDARY_COL)
        .groupBy(*keys, _SLICE_COL)
        .agg(*[F.sum(name).alias(name) for name in columns])
        .select(
            *keys,
            _SLICE_COL,
            *[
                F.sum(name).over(preceding_slices).alias(f"_before_{name}")
                for name in columns
            ],
            *[F.sum(name).over(group_window).alias(f"_all_{name}") for name in columns],
        )
    )

    slice_window = Window.partitionBy(*keys, _SLICE_COL).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for name in columns:
        running = F.sum(name).over(running_window) + coalesce(f"_before_{name}", lit(0))
        overall = coalesce(f"_all_{name}", F.sum(name).over(full_window))
        totals += [running.alias(f"running_{name}"), overall.alias(f"overall_{name}")]
    return _join_slice_summary(sliced_df, summary_df, keys).select(*df.columns, *totals)


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Add `previous_<column>`: the last non-null `column` among the group's preceding rows."""
    sliced_df = _assign_slices(df, keys, order_by)

    sortable_value = struct(struct(*order_by), col(column).alias("value"))
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summary_df = (
        sliced_df.filter(_IS_BOUNDARY_COL)
        .groupBy(*keys, _SLICE_COL)
        .agg(
            F.max(when(col(column).isNotNull(), sortable_value))["value"].alias("_last")
        )
        .withColumn("_carried", last("_last", ignorenulls=True).over(preceding_slices))
        .drop("_last")
    )

    preceding_rows = (
        Window.partitionBy(*keys, _SLICE_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous = coalesce(last(column, ignorenulls=True).over(preceding_rows), "_carried")
    joined_df = _join_slice_summary(sliced_df, summary_df, keys)
    return joined_df.select(*df.columns, previous.alias(f"previous_{column}"))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute `value_count` and the named percentiles of `column` per group, without interpolation.

    Percentile p of n sorted values is the one at position ceil(p * n / 100); 0 gives the minimum.
    Equal values are aggregated into counts before sorting.
    """
    histogram = df.groupBy(*keys, column).agg(count("*").alias("copies"))
    scaled_rank = col("running_copies") * 100
    return (
        with_running_totals(histogram, keys, [column], ["copies"])
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("value_count"),
            *[
                F.min(
                    when(scaled_rank >= col("overall_copies") * p, col(column))
                ).alias(name)
                for name, p in percentiles.items()
            ],
        )
    )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's slice by binary search over its group's boundaries, without shuffling `df`."""
    df = materialize(df)
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(df)
    sort_key = struct(*order_by)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    boundaries = materialize(
        df.sample(
            min(num_slices * _SAMPLES_PER_SLICE / max(df.count(), 1), 1.0), seed=0
        )
        .withColumn("_number", row_number)
        .filter(col("_number") % _SAMPLES_PER_SLICE == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list(sort_key)).alias("_cuts"))
    )

    sliced_df = df.join(broadcast(boundaries), list(keys), "left").withColumn(
        _SLICE_COL, lit(0)
    )
    for bit in reversed(range((2 * num_slices).bit_length())):
        candidate_slice = col(_SLICE_COL) + 2**bit
        meets_lower_bound = get("_cuts", candidate_slice - 1) <= sort_key
        sliced_df = sliced_df.withColumn(
            _SLICE_COL,
            when(meets_lower_bound, candidate_slice).otherwise(col(_SLICE_COL)),
        )
    return sliced_df.withColumn(_IS_BOUNDARY_COL, col("_cuts").isNotNull()).drop(
        "_cuts"
    )


def _join_slice_summary(
    sliced_df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return sliced_df.join(
        broadcast(materialize(summary_df)), [*keys, _SLICE_COL], "left"
    )
