"""Generate a small dataset of mostly edge-case values. All malformed text is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import HEADER, make_correction, csv_line, write_tables

AMOUNTS = [
    *[
        "$1.00",
        "$1.00",
        "$-1.00",
        "$2.50",
        "$-2.50",
        "$0.00",
        "$-0.00",
        "$19.99",
        "$4000.00",
    ],
    *[
        "$0.005",
        "$-0.005",
        "$0.004",
        "$12.345",
        "$.5",
        "5.",
        "+5",
        "1.2E2",
        "1e-3",
        "$$3$",
    ],
    *[" $7.10\t", '"$7.10"', '"$1,234.50"', "$1 000.00", "$-92233720368547758.08"],
    *[
        None,
        "",
        " ",
        "$",
        "N/A",
        "NaN",
        "Infinity",
        "($4.00)",
        "€4.00",
        "1.5d",
        "0x10",
        "٣",
    ],
    *[" $1.00", "$92233720368547758.08", "1" * 22],
]
USE_CHIP_VALUES = [
    *[
        "Chip Transaction",
        "swipe   TRANSACTION",
        "Y",
        "no",
        "1",
        " online ",
        '"Y"',
        '" Y "',
    ],
    *[None, "", "\t", '""', "null", "N/A", "mobile\twallet", "tap-to-pay", "émv"],
]
CITIES = [
    *[
        "Alton",
        "Alton",
        "Alton",
        " alton\t",
        "ALTON",
        "Altun",
        "Altuns",
        "Alto",
        "Balton",
    ],
    *[
        "ONLINE",
        "online ",
        "São Brás",
        "Sao Brás",
        " Alton",
        "𝒜lton",
        "Ｚed",
        "New  Town",
    ],
    *[None, "", " ", "NULL", '"Hill, West"', "back\\slash", "#1", "Long " * 60],
]
STATES = [
    "CA",
    "CA",
    " ca",
    "NY",
    "TX",
    "PR",
    "Norvalia",
    "Côte d'Or",
    "a/b=c",
    "..",
    "UNKNOWN",
]
MCC_CODES = ["5812", "5812", " 5812 ", "5411", "0742", "742", "9999", "null", "n/a"]
MISSING = [None, "", "NULL", "N/A"]
ERRORS = [
    None,
    None,
    "",
    "PIN mismatch",
    "Limit reached, PIN mismatch,",
    "retry 1; retry 2",
]
IDS = [None, 0, -5, 1, 1, 1, 1, 2, 3, 2**62]

# Month boundaries, job cutoffs, a daylight saving time gap, and extreme years.
TIMES = [
    datetime(2023, 12, 31, 23, 40),
    datetime(2024, 2, 29, 23, 40),
    datetime(2024, 3, 10, 1, 40),
    datetime(2024, 6, 30, 23, 40),
    datetime(2024, 11, 30, 23, 40),
    datetime(2024, 12, 3, 23, 40),
    datetime(1969, 12, 31, 23, 40),
    datetime(1000, 1, 1),
    datetime(9999, 1, 1),
]
DELAYS = [timedelta(hours=hours) for hours in (-1, 0, 0, 0, 72, 72.01, 96, 900)]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> Path:
    rng = random.Random(seed)
    rows = [_random_transaction_fields(rng) | {"txn_id": 2**33 + i} for i in range(900)]
    rows[0]["merchant_city"] = "Two\nlines\r\nand a\rreturn"
    corrections = [
        make_correction(
            change_id,
            2**33 + rng.randrange(860, 920),
            rng.randint(1, 3),
            change_type,
            **fields,
        )
        for change_id in range(150)
        for change_type, fields in [
            (rng.choice(["upsert", "void", "VOID"]), _random_transaction_fields(rng))
        ]
    ]
    rows += rng.sample(rows, 60) + [rows[1]] * 400
    corrections += rng.sample(corrections, 20)
    rng.shuffle(rows)
    rng.shuffle(corrections)
    return write_tables(
        data_dir,
        card_transactions=rows,
        transaction_lines=_lines(rng),
        transaction_corrections=corrections,
        fraud_labels=[(2**33 + n, rng.choice([0, 0, 1, 2])) for n in range(0, 1000, 3)],
        mcc_dim=[
            ("5812", "Cafés, bars"),
            ("0742", "Vets"),
            ("1111", "Unused"),
            ("", "Empty"),
        ],
        us_states=[("CA",), ("NY",), ("TX",), ("WY",)],
    )


def _random_transaction_fields(rng: random.Random) -> dict:
    txn_time = rng.choice(TIMES) + timedelta(minutes=5 * rng.randrange(12))
    return {
        "txn_time": rng.choice([None, *[txn_time] * 20]),
        "client_id": rng.choice(IDS),
        "card_id": rng.choice(IDS),
        "amount": rng.choice(AMOUNTS),
        "use_chip": rng.choice(USE_CHIP_VALUES),
        "merchant_id": rng.choice(IDS),
        "merchant_city": rng.choice(CITIES),
        "merchant_state": rng.choice(STATES + MISSING),
        "zip": None,
        "mcc": rng.choice(MCC_CODES + MISSING),
        "error_text": rng.choice(ERRORS),
        "posted_at": rng.choice([None, *[txn_time + delay for delay in DELAYS]]),
    }


def _lines(rng: random.Random) -> list[tuple[str, int, str]]:
    def generate_line() -> str:
        fields = _random_transaction_fields(rng)
        fields["client_id"] = rng.choice([*IDS, " 1", "01"])
        fields["txn_time"] = rng.choice(
            [
                *[fields["txn_time"]] * 5,
                "2023-02-29 10:00:00",
                "2024-01-01 24:00:00",
                "2024-1-1",
            ]
        )
        text = csv_line(rng.randrange(10**6), **fields)
        truncated = text[: rng.randrange(len(text))]
        malformed = [
            truncated,
            f'"{text}"',
            f'{truncated}",x,y',
            text.replace(",", ";"),
            f",{text}",
            f"{text},",
        ]
        return rng.choice([*[text] * 12, *malformed, HEADER, "", " \t", "," * 10])

    files = {
        "usual.csv": [HEADER, *[generate_line() for _ in range(500)]],
        "wider.csv": [
            f"{HEADER},error_text",
            *[generate_line() for _ in range(200)] * 2,
        ],
        "header_only.csv": [HEADER],
        "no_header.csv": [csv_line(1), csv_line(2), csv_line(1)],
        "reordered.csv": [
            'merchant_city,"amount",amount',
            "Alt,$1.005,9",
            ",2,9",
            "Bare,,9",
            "x",
        ],
        "blank_header.csv": ["", "", " ", csv_line(3)],
    }
    numbered_lines = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    return [
        *numbered_lines,
        ("lost_start.csv", 2, csv_line(4)),
        ("lost_start.csv", 3, HEADER),
    ]
