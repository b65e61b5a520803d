"""Parse amount strings into integer cents and aggregate them without precision loss or overflow.

There are two parsing modes. *Lenient* parsing ignores dollar signs, quotes, commas and spaces;
*strict* parsing ignores only dollar signs and padding. In both modes, the remaining text must be
a decimal number whose cents, rounded half away from zero, fit in 64 bits. Anything else is null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    rpad,
    struct,
    substr,
    translate,
    when,
)

from tillroll.functions.text import strip_padding

AMOUNT_TYPE = "decimal(19,2)"
TOTAL_TYPE = "decimal(38,2)"

DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Fast path: nearly every amount looks like $23.10 or $-3.20 and parses directly as an integer.
_STANDARD_AMOUNT_PATTERN = r"^\$-?[0-9]{1,15}\.[0-9]{2}\z"

# Zero or underflowing values that a decimal cast rejects (0E50) or takes minutes on (1E-99999999).
_ZERO_OR_UNDERFLOW_PATTERN = (
    r"^(?:[+-]?[0.]++[eE].*|[^eE]{1,90000}+[eE]-0*+[0-9]{6,})\z"
)
# Values so large that the cast fails the job instead of returning null (1E2147483647).
_OVERFLOW_PATTERN = r"^[^eE]++[eE]\+?0*+[0-9]{6,}\z"

# Captures the sign, integer part, fraction, exponent sign and exponent digits of a validated number.
_NUMBER_PARTS_PATTERN = (
    r"^[\x00-\x20]*+([+-]?)([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?)0*+([0-9]*+))?"
)

# A subcent is 1e-20 dollars: the smallest decimal unit in which one cent still fits in a long.
_SUBCENT_SCALE = 20
_SUBCENTS_PER_CENT = 10 ** (_SUBCENT_SCALE - 2)
_MAX_EXPONENT = 2**62
_LIMB_BASE = 2**31


def lenient_cents(amount: Column) -> Column:
    """Parse an amount such as `"$1,234.50"` into cents; return null if it is unparseable."""
    return _parse_cents(amount, _sanitize_number(translate(amount, '$", ', "")))


def strict_cents(amount: Column) -> Column:
    """Parse an amount such as `$1234.50` into cents; return null unless it is a plain number."""
    return _parse_cents(amount, _sanitize_number(replace(amount, lit("$"))))


def strict_fractional_part(amount: Column, cents: Column) -> Column:
    """Extract the fractional part of `amount` after applying its exponent.

    `cents` must be the amount's `strict_cents`. The result is a struct of the `sign`, a count of
    leading `zeros` and the remaining `digits`. It is null for unparseable amounts and for amounts
    in the standard two-decimal format.
    """
    text = replace(amount, lit("$"))
    sign, integer_part, fraction, exponent_sign, exponent_digits = (
        regexp_extract(text, _NUMBER_PARTS_PATTERN, group) for group in range(1, 6)
    )
    abs_exponent = least(
        concat(lit("0"), exponent_digits).try_cast("long"), lit(_MAX_EXPONENT)
    )
    point_index = (
        length(integer_part)
        + when(exponent_sign == "-", -1).otherwise(1) * abs_exponent
    )
    fraction_start = (
        least(greatest(point_index, lit(0)), length(amount)).cast("int") + 1
    )
    parts = struct(
        when(sign == "-", -1).otherwise(1).alias("sign"),
        greatest(-point_index, lit(0)).alias("zeros"),
        substr(concat(integer_part, fraction), fraction_start).alias("digits"),
    )
    return when(cents.isNotNull() & ~amount.rlike(_STANDARD_AMOUNT_PATTERN), parts)


def rounding_residual(fraction: Column) -> Column:
    """Return the `strict_cents` residual in subcents, using 20 digits of `strict_fractional_part`."""
    zeros = repeat(lit("0"), least(fraction["zeros"], lit(_SUBCENT_SCALE)).cast("int"))
    padded_digits = rpad(concat(zeros, fraction["digits"]), _SUBCENT_SCALE, "0")
    subcents = substr(padded_digits, lit(3)).cast("long")
    half_cent = _SUBCENTS_PER_CENT // 2
    return fraction["sign"] * ((subcents + half_cent) % _SUBCENTS_PER_CENT - half_cent)


def excess_precision_digits(fraction: Column) -> Column:
    """Encode `strict_fractional_part` beyond 20 digits as `sign:zeros:digits`; null if all zero."""
    zero_count = fraction["zeros"] - _SUBCENT_SCALE
    digits = substr(fraction["digits"], greatest(-zero_count, lit(0)).cast("int") + 1)
    encoded = concat_ws(":", fraction["sign"], greatest(zero_count, lit(0)), digits)
    return when(digits.rlike("[1-9]"), encoded)


def cents_to_dollars(cents: Column, data_type: str = AMOUNT_TYPE) -> Column:
    """Convert integer cents to an exact dollar amount."""
    return (cents * lit(Decimal("0.01"))).cast(data_type)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def overflow_safe_sum(value: Column) -> Column:
    """Aggregate 64-bit integers into a decimal sum, which may exceed 64 bits.

    The high and low halves are summed separately as longs, which is about twice as fast as
    keeping a wide decimal in the aggregation buffer.
    """
    high_sum = F.sum(integer_divide(value, _LIMB_BASE)).cast("decimal(20,0)")
    return (high_sum * _LIMB_BASE + F.sum(value % _LIMB_BASE)).cast("decimal(32,0)")


def total_dollars(cents: Column) -> Column:
    """Aggregate `cents` into a dollar total; return null if there are no non-null values."""
    return cents_to_dollars(overflow_safe_sum(cents), TOTAL_TYPE)


def rounded_total(
    cents: Column, subcents: Column, has_remainder: Column | bool = False
) -> Column:
    """Return summed cents and subcents in dollars, rounded to the cent.

    `has_remainder` indicates an additional fraction of one subcent.
    """
    half_subcents = 2 * subcents + lit(has_remainder).cast("int")
    whole_cents = cents + integer_divide(half_subcents, 2 * _SUBCENTS_PER_CENT)
    fraction = half_subcents % (2 * _SUBCENTS_PER_CENT)
    # Whole cents plus 18 decimal places would exceed the maximum decimal precision. Rounding only
    # depends on how the fraction compares to half a cent, so replace it with 0.25, 0.50 or 0.75.
    quarter_cents = F.sign(fraction) * (
        2 + F.sign(F.abs(fraction) - _SUBCENTS_PER_CENT)
    )
    total_cents = whole_cents.cast("decimal(33,0)") + (quarter_cents / 4).cast(
        "decimal(2,2)"
    )
    return cents_to_dollars(F.round(total_cents), TOTAL_TYPE)


def zero_if_null(total: Column) -> Column:
    """Replace a null dollar total with 0.00."""
    return coalesce(total, lit(0)).cast(TOTAL_TYPE)


def truncated_average(total: Column, count: Column) -> Column:
    """Return the dollar average, truncated toward zero to the cent; 0.00 if `count` is zero."""
    return cents_to_dollars(
        when(count > 0, integer_divide(total * 100, count)).otherwise(0), TOTAL_TYPE
    )


def rounded_average(total: Column, count: Column) -> Column:
    """Return the dollar average, rounded half away from zero; null if `count` is zero."""
    offset = when(total < 0, -count).otherwise(count)
    return cents_to_dollars(
        when(count > 0, integer_divide(total * 200 + offset, count * 2)), TOTAL_TYPE
    )


def rounded_divide(total: Column, divisor: Column) -> Column:
    """Divide by a positive `divisor` like `rounded_average`, but allow results beyond 64 bits."""
    numerator = (total * 200).cast("decimal(38,0)") + when(
        total < 0, -divisor
    ).otherwise(divisor)
    cents = (numerator - numerator % (2 * divisor)) / (2 * divisor)
    return cents_to_dollars(cents.cast("decimal(32,0)"), TOTAL_TYPE)


def _sanitize_number(text: Column) -> Column:
    """Trim `text` and make it safe to cast; return an empty string if it is not a valid decimal."""
    number = regexp_extract(strip_padding(text), DECIMAL_PATTERN, 0)
    return regexp_replace(
        regexp_replace(number, _ZERO_OR_UNDERFLOW_PATTERN, "0"), _OVERFLOW_PATTERN, ""
    )


def _parse_cents(amount: Column, sanitized: Column) -> Column:
    digits = replace(substr(amount, lit(2)), lit("."))
    rounded = (sanitized.try_cast(AMOUNT_TYPE) * 100).try_cast("long")
    return when(
        amount.rlike(_STANDARD_AMOUNT_PATTERN), digits.try_cast("long")
    ).otherwise(rounded)
