"""Edge-case tests for analytics queries, using small inputs and hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import HEADER, NOON, assert_rows, csv_line, txn, write_tables
from tillroll.catalog import QUERIES

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def check(spark, tmp_path):
    """Assert that a query returns the expected rows. Of the MCCs used, only A has a description."""

    def run(query_name: str, rows: list[dict], expected: list[tuple], **tables) -> None:
        tables_dir = write_tables(
            tmp_path,
            card_transactions=rows,
            mcc_dim=[("A", "Apples"), ("Z", "Unused")],
            us_states=[("CA",), ("NY",)],
            **tables,
        )
        assert_rows(QUERIES[query_name](spark, str(tables_dir)), expected)

    return run


def make_transactions(columns: str, *values: tuple) -> list[dict]:
    """Build default transactions with IDs starting at 1, overriding `columns` with `values`."""
    return [
        txn(txn_id, **dict(zip(columns.split(), row, strict=True)))
        for txn_id, row in enumerate(values, 1)
    ]


def start_of_day(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def test_reconcile_city_totals(check):
    amounts = [("Alton", "$1.004")] * 2 + [(" alton", '"$1,000.00"'), ("Alton", "N/A")]
    lines = [
        HEADER,
        *[csv_line(1, merchant_city=city, amount=amount) for city, amount in amounts],
    ]
    check(
        "reconcile_city_totals",
        [],
        [("ALTON", 4, 1, 1, Decimal("2.01"), 1000, Decimal("-0.01"), 1002)],
        transaction_lines=[("a.csv", *line) for line in enumerate(lines, 1)],
    )


def test_category_ranks_by_location(check):
    values = [
        ("CA", "B"),
        (" ca", "A"),
        ("CA", "C"),
        ("CA", "C"),
        ("PR", "A"),
        ("n/a", "A"),
    ]
    check(
        "category_ranks_by_location",
        make_transactions("merchant_state mcc", *values, ("CA", "N/A")),
        [
            ("CA", True, "C", "MCC-C", 2, 4, 1),
            ("CA", True, "A", "Apples", 1, 4, 2),
            ("CA", True, "B", "MCC-B", 1, 4, 3),
            ("PR", False, "A", "Apples", 1, 1, 1),
        ],
    )


def test_merchant_code_conflicts(check):
    mccs_by_merchant = {1: "BBAAC", 2: ["A", " A", ""], None: "AB"}
    values = [
        (merchant, mcc) for merchant, mccs in mccs_by_merchant.items() for mcc in mccs
    ]
    check(
        "merchant_code_conflicts",
        make_transactions("merchant_id mcc", *values),
        [(1, 3, 5, "A", 3)],
    )


def test_terminal_error_rates(check):
    errors = [
        ("Y", "retry 1; retry 22, Bad PIN"),
        ("Y", "Bad PIN,"),
        ("Y", None),
        ("Y", ""),
    ]
    check(
        "terminal_error_rates",
        make_transactions("use_chip error_text", *errors, ("N", None)),
        [
            ("Chip Transaction", "retry #", 1, 0.25),
            ("Chip Transaction", "Bad PIN", 2, 0.5),
        ],
    )


def test_repeated_transactions(check):
    refund = txn(1, amount="$-2.50")
    unparseable = txn(2, amount="N/A", merchant_city=None)
    check(
        "repeated_transactions",
        [refund] * 3 + [unparseable] * 2 + [txn(3), txn(4)],
        [(1, 3, 1, "ALTON", -5), (2, 2, 1, "", None)],
    )


def test_column_quality_profile(check):
    cities = [None, "", " \t", " n/a", "Alton", "alton ", "𝒜𝒜𝒜𝒜𝒜𝒜𝒜"]
    check(
        "column_quality_profile",
        make_transactions("merchant_city mcc", *[(city, None) for city in cities]),
        [
            ("amount", 7, 0, 0, 0, 0, 1, 1, 5),
            ("use_chip", 7, 0, 0, 0, 0, 1, 1, 16),
            ("merchant_city", 7, 1, 2, 1, 2, 6, 4, 7),
            ("merchant_state", 7, 0, 0, 0, 0, 1, 1, 2),
            ("mcc", 7, 7, 0, 0, 0, 0, 0, None),
        ],
    )


def test_city_spellings(check):
    cities = [
        "alton",
        "alton",
        "Alton",
        "Alton",
        " ALTON",
        "Bree",
        "Bree",
        "",
        " ",
        None,
    ]
    check(
        "city_spellings",
        make_transactions("merchant_city", *zip(cities)),
        [("ALTON", 3, 5, "Alton", 3), ("", 2, 2, "", 1)],
    )


def test_unknown_categories(check):
    values = [
        (" A", 1, NOON),
        ("a", 1, NOON),
        ("a", 1, start_of_day(APRIL)),
        ("a", None, None),
        (None,) * 3,
    ]
    check(
        "unknown_categories",
        make_transactions("mcc merchant_id txn_time", *values),
        [
            ("a", "MCC-a", 3, 1, NOON, start_of_day(APRIL)),
            ("", "Unknown", 1, 0, None, None),
        ],
    )


def test_fill_missing_location(check):
    values = [
        ("Alton", "NY"),
        ("alton", "CA"),
        ("Alton", "n/a"),
        ("ONLINE", "CA"),
        ("ONLINE", ""),
    ]
    rows = make_transactions("merchant_city merchant_state", *values)
    check(
        "fill_missing_location",
        [*rows, rows[0], rows[2]],
        [(3, "ALTON", "CA", 2, 1), (5, "ONLINE", None, 0, 0)],
    )


def test_category_summary(check):
    values = [
        ("Alton", "CA", "A"),
        ("alton", "NY", "A"),
        (None, "CA", "N/A"),
        ("Lima", "Peru", ""),
    ]
    check(
        "category_summary",
        make_transactions("merchant_city merchant_state mcc", *values),
        [("city", 3, 3, 4), ("state", 2, 1, 2), ("country", 0, 0, 0)],
    )


def test_category_ranks_by_city(check):
    check(
        "category_ranks_by_city",
        make_transactions("mcc", *zip(["B", "B ", "A", None])),
        [
            ("ALTON", "B", 2, 4, 1, "B:2"),
            ("ALTON", "", 1, 4, 2, ":1"),
            ("ALTON", "A", 1, 4, 3, "A:1"),
        ],
    )


def test_known_category_statistics(check):
    amounts = [("A", "$-0.08"), (" A", "$0.01"), ("A", "N/A"), ("B", "$5.00")]
    check(
        "known_category_statistics",
        make_transactions("mcc amount", *amounts),
        [
            ("A", "Apples", 2, Decimal("-0.07"), Decimal("-0.03")),
            ("Z", "Unused", 0, 0, 0),
        ],
    )


def test_top_categories_by_client(check):
    check(
        "top_categories_by_client",
        make_transactions(
            "client_id mcc", *[(1, code) for code in "DDCBA"], (1, "NULL"), (None, "A")
        ),
        [
            (1, 1, "D", "MCC-D", 2, 5),
            (1, 2, "A", "Apples", 1, 5),
            (1, 3, "B", "MCC-B", 1, 5),
        ],
    )


def test_top_categories_by_spend(check):
    amounts = [("D", "9"), ("C", "5"), ("B", "5"), ("A", "20"), ("A", "-19")]
    check(
        "top_categories_by_spend",
        make_transactions("mcc amount", *amounts),
        [
            ("CA", 1, "D", "MCC-D", 9, 4),
            ("CA", 2, "B", "MCC-B", 5, 2),
            ("CA", 3, "C", "MCC-C", 5, 3),
        ],
    )


def test_category_lift_by_state(check):
    values = [("CA", "A"), ("CA", "B"), ("NY", "A"), ("NY", "A"), ("PR", "B")]
    check(
        "category_lift_by_state",
        make_transactions("merchant_state mcc", *values),
        [
            ("CA", "A", "Apples", 1, 0.5, 2 / 3),
            ("CA", "B", "MCC-B", 1, 0.5, 2.0),
            ("NY", "A", "Apples", 2, 1.0, 4 / 3),
        ],
    )


def test_category_rank_changes(check):
    values = [
        *[(start_of_day(JANUARY), code) for code in "ABCD"],
        (start_of_day(FEBRUARY), "D"),
        (start_of_day(APRIL), "D"),
    ]
    check(
        "category_rank_changes",
        make_transactions("txn_time mcc", *values),
        [
            *[
                ("CA", JANUARY, rank, code, 1, None)
                for rank, code in enumerate("ABC", 1)
            ],
            ("CA", FEBRUARY, 1, "D", 1, 4),
            ("CA", APRIL, 1, "D", 1, None),
        ],
    )


def test_top_clients(check):
    spend = [
        *[(client, "1") for client in range(1, 23)],
        (22, "2"),
        (1, "-1"),
        (None, "99"),
    ]
    check(
        "top_clients",
        make_transactions("client_id amount", *spend),
        [(1, 22, 3, 2), *[(client, client, 1, 1) for client in range(2, 21)]],
    )


def test_top_clients_by_city(check):
    check(
        "top_clients_by_city",
        make_transactions(
            "client_id amount",
            (4, "5"),
            (3, "2"),
            (2, "2"),
            (1, "2"),
            (None, "9"),
            (5, "x"),
        ),
        [
            ("ALTON", 1, 4, 5, 11, 4),
            ("ALTON", 2, 1, 2, 11, 4),
            ("ALTON", 3, 2, 2, 11, 4),
        ],
    )


def test_client_profile(check):
    rows = make_transactions(
        "client_id amount merchant_city mcc txn_time",
        (1, "1", "Alton", "B", NOON),
        (1, "1", "alton", "A", None),
        (1, "0", "", "N/A", start_of_day(JANUARY)),
        (1, "x", "Bree", "B", start_of_day(APRIL)),
        (2, "3", None, None, None),
    )
    check(
        "client_profile",
        rows,
        [(1, 3, 2, Decimal("0.66"), 1, 2, "A", NOON), (2, 1, 3, 3, 0, 0, None, None)],
    )


def test_client_rolling_spend(check):
    day_0, day_29, day_30 = (JANUARY + timedelta(days) for days in (0, 29, 30))
    amounts = [
        (start_of_day(day_0), "1"),
        (start_of_day(day_30) - ONE_MICROSECOND, "2"),
        (start_of_day(day_30), "4"),
    ]
    check(
        "client_rolling_spend",
        make_transactions("txn_time amount", *amounts),
        [(1, day_0, 1, 1, 1), (1, day_29, 2, 3, 3), (1, day_30, 4, 6, 7)],
    )


def test_amount_outliers(check):
    # Q1 = 2 and Q3 = 4 (the 2nd and 6th of eight purchases), so the upper fence is 4 + 3 * 2.
    rows = make_transactions(
        "amount", *zip(["1", "2", "3", "3", "3", "4", "10", "10.01", "-50", "0.004"])
    )
    check(
        "amount_outliers", rows + [rows[7]] * 5, [(8, 1, "5812", Decimal("10.01"), 10)]
    )


def test_match_refunds(check):
    rows = make_transactions(
        "amount txn_time card_id",
        ("-5", NOON, 1),
        ("5", NOON, 1),
        ("5.004", NOON, 1),
        ("5", NOON + ONE_MICROSECOND, 1),
        ("-5", NOON - ONE_MICROSECOND, 1),
        ("5", NOON, None),
        ("-5", NOON, None),
    )
    check(
        "match_refunds",
        rows * 2,
        [(1, -5, 3, NOON), (5, -5, None, None), (7, -5, None, None)],
    )


def test_top_cities(check):
    amounts = [
        ("Cole", "-0.01"),
        ("cole", "0"),
        ("Bree", "1234.5"),
        ("Alton", "0"),
        ("Bree", "x"),
    ]
    bree_amount = Decimal("1234.50")
    check(
        "top_cities",
        make_transactions("merchant_city amount", *amounts),
        [
            (
                1,
                "COLE",
                2,
                Decimal("-0.01"),
                0,
                "Transações: 2 | Total: $-0.01 | Média: $0.00",
            ),
            (2, "ALTON", 1, 0, 0, "Transações: 1 | Total: $0.00 | Média: $0.00"),
            (
                3,
                "BREE",
                1,
                bree_amount,
                bree_amount,
                "Transações: 1 | Total: $1234.50 | Média: $1234.50",
            ),
        ],
    )


def test_monthly_city_statistics(check):
    amounts = [
        (start_of_day(FEBRUARY) - ONE_MICROSECOND, "5"),
        (start_of_day(FEBRUARY), "2"),
        (start_of_day(APRIL), "9"),
        (None, "1"),
    ]
    check(
        "monthly_city_statistics",
        make_transactions("txn_time amount", *amounts),
        [
            ("ALTON", JANUARY, 1, 5, 5, None),
            ("ALTON", FEBRUARY, 1, 2, 2, -3),
            ("ALTON", APRIL, 1, 9, 9, None),
        ],
    )


def test_geo_rollup(check):
    values = [("CA", "Alton", 1), ("CA", "Bree", 1), ("NULL", None, None)]
    check(
        "geo_rollup",
        make_transactions("merchant_state merchant_city client_id", *values),
        [
            (0, None, None, None, 3, 3, 1),
            (1, "domestic", None, None, 2, 2, 1),
            (2, "domestic", "CA", None, 2, 2, 1),
            (3, "domestic", "CA", "ALTON", 1, 1, 1),
            (3, "domestic", "CA", "BREE", 1, 1, 1),
            (1, "unknown", None, None, 1, 1, 0),
            (2, "unknown", "", None, 1, 1, 0),
            (3, "unknown", "", "", 1, 1, 0),
        ],
    )


def test_payment_mix_by_state(check):
    values = [
        ("CA", "Y"),
        ("CA", '"yes"'),
        ("CA", "chip  transaction"),
        ("CA", None),
        ("PR", "N"),
    ]
    check(
        "payment_mix_by_state",
        make_transactions("merchant_state use_chip", *values),
        [
            ("CA", MARCH, "Chip Transaction", 3, 0.75),
            ("CA", MARCH, "Unknown Transaction", 1, 0.25),
        ],
    )


def test_home_to_destination_spend(check):
    values = [
        (1, "PR"),
        (1, "NY"),
        (2, "NY"),
        (2, "NY"),
        (2, "CA"),
        (2, None),
        (None, "CA"),
    ]
    check(
        "home_to_destination_spend",
        make_transactions("client_id merchant_state", *values),
        [
            ("NY", "NY", False, 2, 3, 3),
            ("NY", "PR", True, 1, 1, 1),
            ("NY", "CA", False, 1, 1, 1),
        ],
    )


def test_client_cohort_retention(check):
    rows = make_transactions(
        "client_id txn_time amount",
        (1, start_of_day(JANUARY), "1"),
        (2, start_of_day(FEBRUARY) - ONE_MICROSECOND, "2"),
        (2, start_of_day(MARCH), "4"),
        (3, start_of_day(JANUARY), "-8"),
        (3, start_of_day(MARCH), "8"),
    )
    check(
        "client_cohort_retention",
        rows * 2,
        [
            (JANUARY, 0, 2, 2, 1.0, 3),
            (JANUARY, 2, 2, 1, 0.5, 4),
            (MARCH, 0, 1, 1, 1.0, 8),
        ],
    )


def test_common_points_of_purchase(check):
    fraud_time = NOON + timedelta(hours=720)
    rows = make_transactions(
        "card_id merchant_id txn_time",
        (1, 9, fraud_time),
        (1, 1, NOON),
        (1, 2, NOON - ONE_MICROSECOND),
        (2, 1, NOON),
        (3, 2, NOON),
        (4, 2, NOON),
    )
    labels = [(1, 1), (4, 0), (99, 1)]
    check(
        "common_points_of_purchase", rows, [(1, MARCH, 2, 1, 2.0)], fraud_labels=labels
    )


def test_spend_change_drivers(check):
    # Last year's mean is 10 / 3, so one extra transaction contributes 3.33. The mean for MCC A
    # rises from 1.505 to 2, which contributes 1.485 across three transactions.
    december = datetime(2023, 12, 31)
    last_year = [(december, "A", "1"), (december, "A", "2.01"), (december, "B", "6.99")]
    this_year = [(NOON, "A", "2")] * 3 + [(NOON, "C", "1")]
    check(
        "spend_change_drivers",
        make_transactions(
            "txn_time mcc amount",
            *last_year,
            *this_year,
            (datetime(2026, 1, 1), "A", "1"),
        ),
        [("CA", 2024, 10, 7, Decimal("3.33"), Decimal("-7.82"), Decimal("1.49"))],
    )


def test_publish_protected_spend(check):
    groups = [
        (range(10), "A", "CA", "Alton"),
        (range(9), "A", "CA", "Bree"),
        (range(8, 10), "A", "CA", "Cole"),
        (range(5), "B", "CA", "Alton"),
        (range(5, 10), "B", None, "Alton"),
        (range(9), "C", "CA", "Alton"),
        (range(9), "D", "CA", "Alton"),
    ]
    values = [
        (client, *group_key) for clients, *group_key in groups for client in clients
    ]
    check(
        "publish_protected_spend",
        make_transactions("client_id mcc merchant_state merchant_city", *values) * 2,
        [
            (3, "A", "CA", "ALTON", 10, 10, 10),
            (2, "A", "CA", None, 10, 11, 11),
            (1, "B", None, None, 10, 10, 10),
        ],
    )
