"""Trim and normalise the strings that reports use as grouping keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    rtrim,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
)

# Padding is the space and every control character below it; non-breaking spaces are preserved.
_PADDING = r"[\x00-\x20]"

# Placeholders that terminals send for missing values.
PLACEHOLDERS = ("NULL", "N/A")

# The city value for purchases not made at a physical merchant.
ONLINE = "ONLINE"


def strip_padding(text: Column) -> Column:
    """Strip padding from both ends. Evaluates `text` once, so it suits expensive expressions."""
    return regexp_replace(text, rf"^{_PADDING}++|(?<!{_PADDING}){_PADDING}++\z", "")


def trimmed(text: Column) -> Column:
    """Trim like `strip_padding`, but faster on a plain column whose values are rarely padded."""
    is_unpadded = (text >= "!") & (substring(text, -1, 1) >= "!")
    return when(is_unpadded, text).otherwise(strip_padding(text))


def is_blank(text: Column) -> Column:
    """Check whether `text` is empty or contains only padding."""
    return (text < "!") & (strip_padding(text) == "")


def place_key(text: Column) -> Column:
    """Build a city, state or country grouping key: trim, uppercase and map null to empty."""
    return coalesce(upper(trimmed(text)), lit(""))


def normalise_mcc(text: Column) -> Column:
    """Build a merchant category code grouping key: trim, preserve case and map null to empty."""
    return coalesce(trimmed(text), lit(""))


def is_present(key: Column) -> Column:
    """Check whether a normalised key is neither empty nor a placeholder."""
    return ~key.isin("", *PLACEHOLDERS)


def null_if_missing(key: Column) -> Column:
    """Replace a normalised key with null if it is empty or a placeholder."""
    return when(is_present(key), key)


def location_key(text: Column) -> Column:
    """Build a state or country grouping key; return null if the value is missing."""
    return null_if_missing(place_key(text))


def title_case(text: Column) -> Column:
    """Convert `text` to title case and collapse whitespace. A leading space is preserved."""
    words = split(rtrim(regexp_replace(lower(text), r"\s+", " ")), " ")
    capitalised = transform(
        words, lambda word: concat(upper(substring(word, 1, 1)), substr(word, lit(2)))
    )
    return array_join(capitalised, " ")
