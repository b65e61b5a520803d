"""Tests for amounts, checked against Python's exact arithmetic. Malformed amounts are synthetic."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col, lit

from tests.odd_tables import AMOUNTS
from tests.support import (
    HEADER,
    csv_line,
    evaluate_column_function,
    create_df,
    write_tables,
)
from tillroll.functions import money
from tillroll.reports.queries import amount_by_client

INT64_MAX = 2**63 - 1


def expected_cents(text: str | None, ignored_chars: str) -> int | None:
    cleaned = re.sub(f"[{ignored_chars}]", "", text or "").strip(
        "".join(map(chr, range(0x21)))
    )
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cleaned):
        return None
    with localcontext(prec=500):
        cents = (Decimal(cleaned) * 100).to_integral_value(ROUND_HALF_UP)
        return int(cents) if -INT64_MAX - 1 <= cents <= INT64_MAX else None


@pytest.fixture(scope="module")
def amount_texts():
    rng = random.Random(1)
    alphabet = '00011255799..$$-+eE, "\t'
    fuzz_inputs = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(5000)
    ]
    edge_cases = [
        *["$92233720368547758.07", "92233720368547758.074", "92233720368547758.075"],
        *[
            "-92233720368547758.085",
            "$999999999999999.99",
            "$1.00\n",
            "\x00$1.00",
            "$1.00\x7f",
        ],
        *[
            "0" * 60 + "1.5",
            "0." + "0" * 60 + "1",
            "0.004" + "9" * 60,
            "1" + "0" * 50 + "E-50",
        ],
        *["0E50", "0.001E19", "0." + "0" * 60 + "1E61", "1E-999999", "1E99999"],
    ]
    return [*AMOUNTS, *edge_cases, *fuzz_inputs]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("read", "ignored"), [(money.lenient_cents, '$", '), (money.strict_cents, "$")]
)
def test_cents_are_exact_or_null(spark, configure, amount_texts, read, ignored, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    expected = {text: expected_cents(text, ignored) for text in amount_texts}
    assert evaluate_column_function(spark, read, amount_texts) == expected


def test_extreme_exponents_do_not_fail_or_hang(spark):
    zeros = ["1E-99999999999", "0E99999999999"]
    overflows = ["1E99999999999", "1E2147483647"]
    expected = dict.fromkeys(zeros, 0) | dict.fromkeys(overflows)
    assert (
        evaluate_column_function(spark, money.lenient_cents, list(expected)) == expected
    )


def test_totals_can_exceed_int64_range(spark):
    df = create_df(spark, "cents bigint", [(INT64_MAX,)] * 5 + [(-1,), (None,)])
    total = df.agg(money.total_dollars(col("cents"))).first()[0]
    assert total == Decimal(5 * INT64_MAX - 1) / 100


@pytest.fixture
def totals_of(spark, tmp_path):
    """Return a function that totals each group of amounts with the `amount_by_client` report."""

    def compute_totals(groups) -> list[Decimal]:
        lines = [
            csv_line(1, client_id=client, amount=amount)
            for client, amounts in enumerate(groups)
            for amount in amounts
        ]
        numbered_lines = [
            ("export.csv", *line) for line in enumerate([HEADER, *lines], 1)
        ]
        data_dir = write_tables(tmp_path, transaction_lines=numbered_lines)
        totals = dict(amount_by_client(spark, str(data_dir)).collect())
        return [totals[str(client)] for client in range(len(groups))]

    return compute_totals


def test_totals_are_rounded_once_after_summing(totals_of):
    cases = {
        ("$0.004", "$0.004"): "0.01",
        ("$0.005", "$0.005"): "0.01",
        ("$1.00", "$-0.005"): "1.00",
        ("$-1.00", "$0.005"): "-1.00",
        ("$0.01", "$-0.015"): "-0.01",
        ("0.00499999999999999999",): "0.00",
        ("0.00499999999999999999", "1E-20"): "0.01",
        ("0.004" + "9" * 40,): "0.00",
        ("92233720368547758.074",) * 3: "276701161105643274.22",
        ("$1.004", "$99999999999999999.004"): "1.00",
        ("4.9999999999999999999999E-3",): "0.00",
        ("0.004999999999999999999", "0.000000000000000000001"): "0.01",
        ("0.005", "-1E-99999999999"): "0.00",
        ("-0.005", "3E-999999", "-2E-999999"): "0.00",
        ("-0.005", "3E-999999", "-30E-1000000"): "-0.01",
        ("0.005", "0E99999999999999999999999"): "0.01",
    }
    assert totals_of(cases) == list(map(Decimal, cases.values()))


def test_totals_near_half_cent_are_rounded_using_full_precision(totals_of):
    rng = random.Random(2)
    groups, expected = [], []
    with localcontext(prec=500):
        for _ in range(200):
            unit = Decimal(1).scaleb(-rng.randint(3, 120))
            amounts = [
                rng.randint(-int(9 / unit), int(9 / unit)) * unit for _ in range(3)
            ] * 2
            total = Decimal(rng.choice(["1.005", "-0.005"])) + rng.randint(-1, 1) * unit
            amounts.append(total - sum(amounts))
            groups.append([format(amount, rng.choice("fE")) for amount in amounts])
            expected.append(total.quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert totals_of(groups) == expected


@pytest.mark.parametrize(
    ("total", "count", "truncated", "rounded"),
    [
        ("0.07", 2, "0.03", "0.04"),
        ("-0.07", 2, "-0.03", "-0.04"),
        ("1.00", 3, "0.33", "0.33"),
        ("0.00", 0, "0.00", None),
        ("276701161105643274.21", 3, "92233720368547758.07", "92233720368547758.07"),
    ],
)
def test_averages(spark, total, count, truncated, rounded):
    input_cols = lit(total).cast(money.TOTAL_TYPE), lit(count).cast("long")
    averages = [
        money.truncated_average(*input_cols),
        money.rounded_average(*input_cols),
    ]
    result = (
        spark.range(1).select(*[average.cast("string") for average in averages]).first()
    )
    assert result == (truncated, rounded)
