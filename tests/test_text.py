"""Tests for keys, payment types, CSV fields and timestamps. Malformed inputs are synthetic."""

import random
import re
from datetime import datetime

from pyspark.sql.functions import transform

from tests.support import evaluate_column_function
from tillroll.functions import csv_fields, text
from tillroll.functions.payment import transaction_type


def assert_maps(spark, column_fn, expected: dict) -> None:
    assert evaluate_column_function(spark, column_fn, list(expected)) == expected


def test_trim_strips_control_characters_but_not_unicode_spaces(spark):
    expected = {"\x00\t a b\r\n": "a b", " a ": " a ", "\x1f": "", None: None}
    assert_maps(spark, text.trimmed, expected)


def test_is_blank_matches_empty_strings_and_ascii_whitespace(spark):
    assert_maps(spark, text.is_blank, {"": True, " \t": True, " a": False, " ": False})


def test_place_key_trims_and_uppercases_but_preserves_accents(spark):
    expected = {" são  brás\t": "SÃO  BRÁS", "Straße": "STRASSE", "ıi": "II", None: ""}
    assert_maps(spark, text.place_key, expected)


def test_null_placeholders_are_case_insensitive_for_locations_but_not_mccs(spark):
    assert_maps(
        spark, text.location_key, {" n/a": None, "Null": None, "": None, "na": "NA"}
    )
    assert_maps(
        spark,
        lambda code: text.null_if_missing(text.normalise_mcc(code)),
        {" N/A": None, "NULL": None, None: None, "n/a": "n/a", "0742 ": "0742"},
    )


def test_transaction_types(spark):
    expected = {
        **dict.fromkeys(
            ["Y", "yes", " True", "1", '"y"', "CHIP  transaction"], "Chip Transaction"
        ),
        **dict.fromkeys(
            ["n", "No", "FALSE", "0", "Swipe Transaction"], "Swipe Transaction"
        ),
        **dict.fromkeys([None, "", " \t", '""', "null", "N/a"], "Unknown Transaction"),
        "online": "Online Transaction",
        "CONTACTLESS": "Contactless Transaction",
        "mobile \t wallet": "Mobile Wallet Transaction",
        "tap-to-PAY": "Tap-to-pay Transaction",
        "émv": "Émv Transaction",
        "microtransactions": "Microtransactions",
        '" Y "': " Y Transaction",
        '"a transaction "': "A Transaction",
        '" "': " Transaction",
    }
    assert_maps(spark, transaction_type, expected)


def test_lines_split_only_on_unquoted_commas(spark):
    def reference_split(line: str) -> list[str]:
        delimited = re.sub(
            ",", lambda m: "," if line[: m.start()].count('"') % 2 else "|", line
        )
        return delimited.replace('"', "").split("|")

    rng = random.Random(2)
    lines = [
        "".join(rng.choices(',,""aé \\\n', k=rng.randrange(12))) for _ in range(3000)
    ]
    lines.append('a,"' + 'x,""' * 5000)
    assert_maps(
        spark,
        lambda line: transform(csv_fields.split_fields(line), csv_fields.unquoted),
        {line: reference_split(line) for line in lines},
    )


def test_ids_must_be_at_most_eighteen_ascii_digits(spark):
    invalid_ids = dict.fromkeys(["", "+1", "-1", "1.0", "1\n", "٣", "1" * 19])
    assert_maps(
        spark, csv_fields.as_id, {"007": 7, "9" * 18: 10**18 - 1, **invalid_ids}
    )


def test_timestamps_must_be_valid_and_match_full_format(spark):
    invalid_timestamps = [
        *["2023-02-29 10:00:00", "2024-01-01 24:00:00", "2024-01-01 10:00:60"],
        *[
            "2024-01-01T10:00:00",
            "2024-1-1 10:00:00",
            "2024-01-01",
            "0000-01-01 00:00:00",
        ],
    ]
    dst_gap = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    assert_maps(spark, csv_fields.as_time, dict.fromkeys(invalid_timestamps) | dst_gap)
