"""Profile and validate incoming CSV files before downstream processing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    posexplode,
    sha2,
    size,
    unhex,
    when,
)

from tillroll.functions.csv_fields import (
    EXPORT_FIELDS,
    as_time,
    get_field_by_position,
    has_quoted_comma,
    unquoted,
)
from tillroll.functions.money import DECIMAL_PATTERN, strict_cents
from tillroll.functions.text import is_blank, trimmed
from tillroll.operators.cleaning import parse_data_lines, with_cents, with_fields
from tillroll.plans.evaluation import with_column_once

BLANK = "blank"
SHORT = "short"
BAD_AMOUNT = "bad_amount"
LOOSE_AMOUNT = "loose_amount"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines with their `fields`, `cents` and first rejection `reason`, if any.

    A `bad_amount` is unparseable. A `loose_amount` parses only in lenient mode, so some reports
    accept the line and others reject it.
    """
    amount = col("amount")
    parsed_lines = with_cents(
        parse_data_lines(lines).withColumn(
            "amount", get_field_by_position(col("fields"), "amount")
        )
    )
    has_separator = amount.contains(",") | amount.contains(" ")
    reason = (
        when(
            _has_too_few_fields(),
            when(is_blank(col("line_text")), BLANK).otherwise(SHORT),
        )
        .when(col("cents").isNull(), BAD_AMOUNT)
        .when(has_separator & strict_cents(amount).isNull(), LOOSE_AMOUNT)
    )
    return with_column_once(parsed_lines, "reason", reason)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the location, reason and text of each line that at least one report would reject."""
    return (
        validate_lines(lines)
        .filter(col("reason").isNotNull())
        .withColumn("field_count", size("fields"))
        .select("file_name", "line_no", "reason", "field_count", "line_text")
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count the header, blank, short, duplicate and quoted-comma lines in each file.

    Duplicates are detected by SHA-256 hash to avoid shuffling the line text.
    """
    text = col("line_text")
    fields = col("fields")
    is_header = col("is_header")
    distinct_lines = (
        with_fields(lines)
        .groupBy(
            "file_name",
            unhex(sha2(text, 256)),
            is_header,
            when(is_header, size(fields)).alias("header_width"),
            (~is_header & is_blank(text)).alias("is_blank"),
            _has_too_few_fields().alias("is_short"),
            has_quoted_comma(text, fields).alias("has_quoted_comma"),
        )
        .count()
    )

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_data = ~is_header & ~col("is_blank")
    return distinct_lines.groupBy("file_name").agg(
        F.sum("count").alias("line_count"),
        count_lines_if(is_header).alias("header_lines"),
        F.max("header_width").alias("header_width"),
        count_lines_if(col("is_blank")).alias("blank_lines"),
        count_lines_if(is_data).alias("data_lines"),
        count_lines_if(is_data & col("is_short")).alias("short_lines"),
        count_lines_if(is_data & col("has_quoted_comma")).alias("quoted_comma_lines"),
        (count_lines_if(is_data) - count_if(is_data)).alias("repeated_lines"),
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column, and count the values that match each type.

    Only lines with the same field count as their header are used.
    """
    cells = (
        parse_data_lines(lines)
        .filter(size("fields") == size("column_names"))
        .select("column_names", posexplode("fields").alias("position", "field"))
        .select(
            get("column_names", "position").alias("column_name"),
            unquoted(col("field")).alias("value"),
        )
        .withColumn("value", trimmed(col("value")))
    )
    value, kind = col("value"), col("kind")
    narrowest_type = (
        when(value == "", "empty")
        # Signs, decimal points and digits all sort before ":", so words can skip the regex checks.
        .when(value >= ":", "string")
        .when(value.rlike(r"^[+-]?[0-9]{1,18}\z"), "bigint")
        .when(value.rlike(DECIMAL_PATTERN), "double")
        .when(as_time(value).isNotNull(), "timestamp")
        .otherwise("string")
    )
    counts = (
        cells.select("column_name", narrowest_type.alias("kind"))
        .groupBy("column_name")
        .agg(
            count_if(kind != "empty").alias("value_count"),
            count_if(kind == "empty").alias("empty_count"),
            count_if(kind == "bigint").alias("integer_count"),
            count_if(kind.isin("bigint", "double")).alias("number_count"),
            count_if(kind == "timestamp").alias("timestamp_count"),
        )
    )
    value_count = col("value_count")
    inferred_type = (
        when(value_count == 0, "string")
        .when(value_count == col("integer_count"), "bigint")
        .when(value_count == col("number_count"), "double")
        .when(value_count == col("timestamp_count"), "timestamp")
        .otherwise("string")
    )
    return counts.select(
        "column_name", inferred_type.alias("inferred_type"), *counts.columns[1:]
    )


def _has_too_few_fields() -> Column:
    return size("fields") < len(EXPORT_FIELDS)
