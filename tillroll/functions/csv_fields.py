"""Split CSV export lines into fields.

In an export, every double quote toggles quoting regardless of its position, and an unclosed quote
extends to the end of the line. Spark's CSV reader parses such lines differently. It also cannot
distinguish truncated lines from lines with empty fields, or report the location of a malformed
line, so lines are split with column expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)

# The fields that every export has, in order. Newer exports append additional fields.
EXPORT_FIELDS = (
    "txn_id",
    "txn_time",
    "client_id",
    "card_id",
    "amount",
    "use_chip",
    "merchant_id",
    "merchant_city",
    "merchant_state",
    "zip",
    "mcc",
)

_COMMA_AND_FIELD = r',((?:[^,"]++|"[^"]*+"?+)*+)'
_EXPORT_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and empty fields, including trailing ones."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_COMMA_AND_FIELD)
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquoted(field: Column) -> Column:
    """Remove all double quotes from a field."""
    return replace(field, lit('"'))


def get_field_by_position(fields: Column, name: str) -> Column:
    """Return the value at the standard position of `name`, or null if the line is too short."""
    return unquoted(get(fields, EXPORT_FIELDS.index(name)))


def get_field_by_name(fields: Column, column_names: Column, name: str) -> Column:
    """Return the value of the first column called `name`, or null if it is missing."""
    position = array_position(column_names, name).cast("int") - 1
    return unquoted(get(fields, position))


def has_quoted_comma(line: Column, fields: Column) -> Column:
    """Check whether `line` has a quoted comma, i.e. more commas than delimiters between `fields`."""
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    return comma_count >= size(fields)


def as_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a long; return null for any other input."""
    return when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("long"))


def as_time(text: Column) -> Column:
    """Parse a timestamp in the exact format `yyyy-MM-dd HH:mm:ss`; return null if invalid."""
    return when(text.rlike(_EXPORT_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
