"""Small test datasets. All cards, customers and data quality issues are synthetic."""

import datetime
import random
from decimal import Decimal

from tests.support import day

# Twelve cards whose expected mart and reports were calculated by hand.
EXAMPLE_CARDS = [
    ("C01", "U1", "2022-01-05", 100, "USD", "ACTIVE"),
    ("C02", "U1", "2022-01-31", 200, "EUR", "ACTIVE"),
    ("C03", "U2", "2022-01-10", 50, "USD", "ACTIVE"),
    ("C04", "U3", "2022-01-12", 25, "GBP", "ACTIVE"),
    ("C05", "U4", "2022-01-15", 75, "USD", "ACTIVE"),
    ("C06", "U5", "2022-01-18", 150, "USD", "VOIDED"),
    ("C07", "U2", "2022-01-20", 40, "USD", "ACTIVE"),
    ("C08", "U6", "2022-02-01", 100, "USD", "ACTIVE"),
    ("C09", "U7", "2022-02-14", 100, "USD", "ACTIVE"),
    ("C10", "U8", "2022-02-28", 80, "EUR", "ACTIVE"),
    ("C11", "U8", "2022-02-10", 50, "USD", "ACTIVE"),
    ("C12", "U9", "2023-12-25", 60, "GBP", "ACTIVE"),
]
EXAMPLE_REDEMPTIONS = [
    ("C01-R1", "C01", "2022-03-05", 100),
    ("C02-R1", "C02", "2022-02-10", 50),
    ("C02-R2", "C02", "2022-02-20", 30),
    ("C02-R3", "C02", "2022-07-01", 120),
    ("C04-R1", "C04", "2022-01-20", 25),
    ("C05-R1", "C05", "2023-04-15", 75),
    ("C06-R1", "C06", "2024-02-01", 10),
    ("C07-R1", "C07", "2024-01-10", 40),
    ("C08-R1", "C08", "2022-03-01", 120),
    ("C08-R2", "C08", "2022-04-01", -30),
    ("C09-R1", "C09", "2022-02-20", -20),
    ("C09-R2", "C09", "2022-03-20", 50),
    ("C10-R1", "C10", "2022-01-31", 5),
    ("C10-R2", "C10", "2022-02-01", 10),
    ("C10-R3", "C10", "2024-01-31", 20),
    ("C11-R1", "C11", "2022-05-10", 60),
    ("C12-R1", "C12", "2024-01-05", 15),
]

EDGE_CASE_TEXTS = [
    *("", " ", "A", "A ", " A", "a", "#1", "NULL", "顧客", "🙂", "￮", "\\"),
    *("x,y", 'say "hi"', '"', '""', '\\"', "a\nb", "a\r\nb", "a\r", "\n", "a\0b", "\t"),
]


def make_edge_case_ledgers(seed=7, cards=160):
    """Build ledgers with unusual IDs and values, overdrafts, ties, late postings and a multi-year gap."""
    rng = random.Random(seed)
    end_date = day("2025-03-20")

    def sample_posted_at(date):
        delay_days = rng.choice([0, 0, 0, 1, 40, 900])
        posted_at = datetime.datetime.combine(
            min(date + datetime.timedelta(delay_days), end_date), datetime.time()
        )
        return None if rng.random() < 0.1 else posted_at

    issuance, redemptions = [], []
    for card_id in [*EDGE_CASE_TEXTS, *(f"K{i}" for i in range(cards))]:
        issued_on = end_date - datetime.timedelta(
            rng.randrange(1300) if rng.random() < 0.95 else 3000
        )
        face = Decimal(
            rng.choice(
                ["-10", "0", "0.01", "24.99", "25", "50", "50", "100", "100", "200"]
            )
        )
        status = rng.choice(
            ["ACTIVE"] * 20 + ["VOIDED", "active", " ACTIVE ", "ACTIVE\t", "actıve", ""]
        )
        currency = rng.choice(["USD", "USD", "EUR", "usd", "€", ""])
        issuance.append(
            (
                card_id,
                rng.choice(EDGE_CASE_TEXTS),
                issued_on,
                face,
                currency,
                status,
                sample_posted_at(issued_on),
            )
        )
        for _ in range(rng.choice([0, 1, 1, 2, 3, 8])):
            date = issued_on + datetime.timedelta(
                rng.choice([-40, -1, 0, 3, 3, 45, 200, 400, 690, 720, 760])
            )
            amount = rng.choice(
                [
                    face,
                    face,
                    face / 2,
                    face * 2,
                    -face / 2,
                    Decimal(0),
                    Decimal("3.33"),
                    Decimal(-5),
                ]
            )
            if date <= end_date:
                redeemed_id = card_id if rng.random() < 0.97 else "UNKNOWN"
                redemptions.append(
                    (
                        f"R{len(redemptions)}",
                        redeemed_id,
                        date,
                        round(amount, 2),
                        sample_posted_at(date),
                    )
                )
    redemptions += [(text, "K1", end_date, 1) for text in EDGE_CASE_TEXTS]
    return issuance, redemptions


# Deliberately malformed and boundary field values.
DATE_STRINGS = [
    *(
        "2024-02-29",
        "2023-02-29",
        "2024-1-05",
        "2024",
        "0000-01-01",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-5T",
    ),
    *("05.01.2024", "２０２４-01-05", "", None),
]
AMOUNT_STRINGS = [
    *(
        "25",
        "+25.5",
        "-0.004",
        "1.005",
        "-1.005",
        "0" * 50 + "7",
        "0." + "9" * 50,
        "99999999.994",
        "99999999.995",
    ),
    *("9" * 50, "1e3", ".5", "5.", " 5", "5\n", "1,000", "NaN", "٥", "", None),
]


def make_edge_case_feeds():
    """Build feeds with one batch and a valid control row per edge-case value, plus duplicate and unknown keys."""
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "🙂" * 3,
        "🙂" * 4,
        "x" * 20,
        "x" * 21,
        "x" * 31,
        '",' * 1500,
    ]
    issuance, redemptions = [], []

    def add_batch(card_field, redemption_field, value):
        batch_id = len(issuance)
        card = [f"F{batch_id}", "B1", "2023-05-05", "50", "USD", "ACTIVE", batch_id]
        redemption = [f"T{batch_id}", "F0", "2023-07-01", "1.25", batch_id]
        issuance.append((f"G{batch_id}", *card[1:]))
        redemptions.append(
            (f"U{batch_id}", f"G{batch_id}", "2025-05-01", "20", -batch_id - 1)
        )
        if card_field is not None:
            card[card_field] = value
        if redemption_field is not None:
            redemption[redemption_field] = value
        issuance.append(tuple(card))
        redemptions.append(tuple(redemption))

    add_batch(None, None, None)
    cases = {
        (0, 0): texts,
        (1, 1): texts,
        (4, None): texts,
        (2, 2): DATE_STRINGS,
        (3, 3): AMOUNT_STRINGS,
    }
    for fields, values in cases.items():
        for value in values:
            add_batch(*fields, value)
    dup_card = ("TWIN", "B1", "2023-05-05", "50", "USD")
    issuance += [(*dup_card, "ACTIVE", 900)] * 2 + [
        (*dup_card, "", 901),
        (*dup_card, None, 902),
        (*[None] * 6, 903),
    ]
    redemptions += [("TWICE", "F0", "2023-06-01", "1", 900)] * 2 + [
        ("T-TWIN", "TWIN", "2023-06-01", "1", 901)
    ]
    redemptions += [(None, "NO-CARD", None, None, 902)] * 2
    return issuance, redemptions


def make_edge_case_uploads():
    """Build CSV uploads with reordered, missing, extra and quoted columns, and malformed lines."""
    issuance = [
        [
            "card_id,customer_id,issuance_date,issued_amount,currency,status\r",
            "A,B,2024-01-05,5,EUR,VOIDED\r",
        ],
        [
            "status,memo,card_id",
            '"","a, ""b""","x,y"',
            "ACTIVE",
            "",
            "\r",
            "\r\r",
            None,
            ",,,,,",
            " ,, A ",
        ],
        ['"issued_amount","card_id","Currency"', '1.005,"""",EUR', "1e3,C,EUR,surplus"],
        [None, "A,B,2024-01-05,5,EUR,ACTIVE"],
        ["memo," * 300 + "card_id", '"' + 'x""' * 5000 + '"' + "," * 300 + "LAST"],
    ]
    redemption = [
        "redemption_amount,redemption_date,card_id,redemption_id",
        "-5.5,2024-02-30,A,R1",
        "-5.5,2024-02-29",
    ]
    files = [("issuance", texts) for texts in issuance]
    files += [("redemption", redemption), ("Redemption", ["redemption_id", "R2"])]
    lines = [
        (file_id, line_no, ledger, text)
        for file_id, (ledger, texts) in enumerate(files)
        for line_no, text in enumerate(texts, start=1)
    ]
    return [*lines, (99, 2, "redemption", "R3,A,2024-01-05,1")]


def make_edge_case_updates(issuance, redemptions, seed=11):
    """Build update queues with duplicate messages, timestamp ties, card and month reassignments, and nulls."""
    rng = random.Random(seed)

    def build_queue(rows, new_keys, num_columns):
        messages = []
        for update_id in range(120):
            key = rng.choice([*(row[0] for row in rows[:40]), *new_keys])
            base = next((row for row in rows if row[0] == key), rows[0])
            values = [
                value if rng.random() < 0.7 else rng.choice(rows)[i]
                for i, value in enumerate(base[:num_columns])
            ]
            message = [
                update_id,
                key,
                *values[1:],
                f"2025-04-0{rng.randint(1, 2)} 12:00:00",
            ]
            if rng.random() < 0.15:
                message[rng.randrange(1, len(message))] = None
            messages += [tuple(message)] * rng.choice([1, 1, 2])
        rng.shuffle(messages)
        return messages

    latest_ts = "2025-04-03 00:00:00"
    extra = [
        (500, "LATE1", "NEW1", "2025-06-02", 5, latest_ts),
        (501, "R1", "NO-CARD", "2025-09-02", 5, latest_ts),
    ]
    return (
        build_queue(issuance, ["NEW1", "NEW2", "NEW3"], 6),
        build_queue(redemptions, ["N1", "N2", "N3"], 4) + extra,
    )


def make_edge_case_histories():
    """Build nested transactions with duplicate cards and elements, and null or empty arrays, elements and fields."""
    entry = {"redemption_date": day("2024-03-01"), "redemption_amount": Decimal(5)}
    card = (None, "2024-01-01", 50, "USD", "VOIDED")
    history = ("H1", *card, [entry, None, entry, {**entry, "redemption_date": None}])
    return [
        history,
        history,
        ("H1 ", *card, [entry]),
        ("H2", *card, []),
        ("H3", *card, None),
    ]


def make_edge_case_rates():
    """Build exchange rates with corrections, gaps, late start dates and invalid rows."""
    quotes = [
        ("EUR", "2022-01-01", "1.111111"),
        ("EUR", "2022-01-01", "1.000005"),
        ("EUR", "2023-06-01", "0"),
    ]
    quotes += [
        ("EUR", "2024-01-01", "0.5"),
        ("EUR", "2024-01-01", None),
        ("EUR", None, 2),
        (None, "2020-01-01", 2),
    ]
    quotes += [
        ("USD", "2020-01-01", 3),
        ("usd", "2024-06-15", "9999.999999"),
        ("", "2023-01-01", -1),
    ]
    return [(rate_id, *quote) for rate_id, quote in enumerate(quotes)]


def make_edge_case_tables():
    """Return all edge-case input tables, keyed by table name."""
    issuance, redemptions = make_edge_case_ledgers()
    issuance_feed, redemption_feed = make_edge_case_feeds()
    issuance_updates, redemption_updates = make_edge_case_updates(issuance, redemptions)
    return {
        "card_issuance": issuance,
        "card_redemption": redemptions,
        "issuance_feed": issuance_feed,
        "redemption_feed": redemption_feed,
        "issuance_updates": issuance_updates,
        "redemption_updates": redemption_updates,
        "ledger_csv_lines": make_edge_case_uploads(),
        "card_histories": make_edge_case_histories(),
        "exchange_rates": make_edge_case_rates(),
    }


def make_skewed_tables(hot_rows=8_000):
    """Return the edge-case tables, skewed toward one card, one upload, one message key and one duplicate group."""
    tables = make_edge_case_tables()
    row_ids = range(hot_rows)
    tables["card_issuance"] += [("POOL", "A", "2025-01-01", 10, "USD", "ACTIVE")]
    tables["card_redemption"] += [
        (f"P{n}", "POOL", "2025-03-03", n % 21 - 10, "2025-03-03 12:00:00")
        for n in row_ids
    ]
    tables["redemption_updates"] += [
        (1_000 + n, "P0", "POOL", "2025-03-04", n, "2025-04-01 00:00:00")
        for n in row_ids
    ]
    start = datetime.datetime(2025, 4, 1)
    changes = (
        (n, "POOL", "A", "2025-01-01", n // 3 % 4, "USD", "ACTIVE")
        for n in range(1_000, 1_000 + hot_rows)
    )
    tables["issuance_updates"] += [
        (*change, start + datetime.timedelta(seconds=change[0])) for change in changes
    ]
    tables["issuance_feed"] += [
        ("COPY", "B1", "2024-01-01", "5", "USD", "ACTIVE", 5_000)
    ] * hot_rows
    tables["issuance_feed"] += [
        (f"BULK{n}", "B1", "2024-01-01", "5", "USD", "ACTIVE", 5_001) for n in row_ids
    ]
    tables["redemption_feed"] += [
        (None, "NO-CARD", "2024-01-01", "5", 5_000)
    ] * hot_rows
    tables["ledger_csv_lines"] += [
        (0, 10 + n, "issuance", f"L{n},B,2024-01-05,5") for n in row_ids
    ]
    return tables
