"""Normalise the card entry modes reported by payment terminals."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, replace, upper, when

from tillroll.functions.text import is_present, strip_padding, title_case

CHIP = "Chip Transaction"
SWIPE = "Swipe Transaction"
UNKNOWN = "Unknown Transaction"
_CANONICAL_TYPES = (CHIP, SWIPE, "Online Transaction", "Contactless Transaction")

# Values sent by terminals that treat `use_chip` as a boolean flag.
_TRUE_VALUES = ("Y", "YES", "TRUE", "1")
_FALSE_VALUES = ("N", "NO", "FALSE", "0")


def transaction_type(use_chip: Column) -> Column:
    """Map a raw `use_chip` value to a non-null display name.

    True and false values map to chip and swipe, and missing values map to unknown. Unrecognised
    values are preserved and reformatted, e.g. `mobile  wallet` becomes `Mobile Wallet Transaction`.
    """
    normalised = upper(replace(strip_padding(coalesce(use_chip, lit(""))), lit('"')))
    suffix = when(normalised.contains("TRANSACTION"), "").otherwise(" TRANSACTION")
    return (
        when(use_chip.isin(*_CANONICAL_TYPES), use_chip)
        .when(normalised.isin(*_TRUE_VALUES), CHIP)
        .when(normalised.isin(*_FALSE_VALUES), SWIPE)
        .when(is_present(normalised), title_case(concat(normalised, suffix)))
        .otherwise(UNKNOWN)
    )
