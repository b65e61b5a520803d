"""Arbitrary-precision sums of amounts, rounded only once.

One pass sums the cents and the sub-cent units (slivers, see `tillroll.functions.money`) as machine
integers, which covers twenty decimal places. The rare amounts with more are counted per
`fine_digits` value, and those excess digits are summed here in limbs with carry propagation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    repeat,
    rpad,
    sort_array,
    split_part,
    struct,
    zeroifnull,
)

from tillroll.functions.money import integer_divide, rounded_total
from tillroll.operators.cleaning import filter_not_null
from tillroll.plans.scratch import materialize

PARTIAL_SUM_COLUMNS = ("fine_digits", "amount_count", "cents_sum", "sliver_sum")

_LIMB_DIGITS = 18
_LIMB_BASE = 10**_LIMB_DIGITS


def exact_totals(parts: DataFrame, key: str) -> DataFrame:
    """Compute the `total_amount` per `key` from materialized partial sums.

    `parts` has the `PARTIAL_SUM_COLUMNS`, with one row per `key` and `fine_digits`.
    """
    cents = col("cents_sum")
    subcents = zeroifnull("sliver_sum")
    if filter_not_null(parts, "fine_digits").isEmpty():
        return parts.select(key, rounded_total(cents, subcents).alias("total_amount"))

    sums = parts.unionByName(
        _propagate_carries(filter_not_null(parts, "fine_digits"), key),
        allowMissingColumns=True,
    )
    total_subcents = F.sum(subcents) + zeroifnull(F.sum("carry"))
    total = rounded_total(F.sum(cents), total_subcents, count_if("has_rest") > 0)
    return materialize(sums.groupBy(key).agg(total.alias("total_amount")))


def _propagate_carries(parts: DataFrame, key: str) -> DataFrame:
    """Sum each key's excess digits, round down to whole sub-cent units and flag any remainder."""

    def add_limb(acc: Column, limb: Column) -> Column:
        total = limb["sum"] + acc["carry"]
        remainder = pmod(total, lit(_LIMB_BASE))
        return _carry_state(
            integer_divide(total - remainder, _LIMB_BASE),
            acc["has_rest"] | (remainder != 0),
        )

    limbs_low_to_high = sort_array(collect_list(struct("position", "sum")), asc=False)
    final_state = aggregate(
        limbs_low_to_high, _carry_state(lit(0).cast("long"), lit(False)), add_limb
    )
    return (
        _sum_limbs(parts, key)
        .groupBy(key)
        .agg(final_state.alias("end"))
        .select(key, "end.*")
    )


def _sum_limbs(parts: DataFrame, key: str) -> DataFrame:
    """Compute the signed `sum` per `key` of each 18-digit limb in use.

    Only two limbs of a long run of leading zeros are kept. After them the carry is 0 or -1, which
    further zero limbs would propagate unchanged.
    """
    sign, leading_zeros, digits = (
        split_part("fine_digits", lit(":"), lit(n)) for n in (1, 2, 3)
    )
    leading_zeros = leading_zeros.cast("long")
    skipped_limbs = greatest(integer_divide(leading_zeros, _LIMB_DIGITS) - 2, lit(0))
    padding = repeat(
        lit("0"), (leading_zeros - skipped_limbs * _LIMB_DIGITS).cast("int")
    )
    limbs = regexp_extract_all(
        concat(padding, digits), lit(f".{{1,{_LIMB_DIGITS}}}"), 0
    )
    limb_value = rpad("column", _LIMB_DIGITS, "0").cast(f"decimal({_LIMB_DIGITS},0)")
    return (
        parts.select("*", posexplode(limbs).alias("index", "column"))
        .groupBy(key, (skipped_limbs + col("index")).alias("position"))
        .agg(F.sum(limb_value * (sign.cast("long") * col("amount_count"))).alias("sum"))
    )


def _carry_state(carry: Column, has_remainder: Column) -> Column:
    return struct(carry.alias("carry"), has_remainder.alias("has_rest"))
