"""Small synthetic source tables with frequent data quality issues and edge cases, for use in tests.

Values are sampled from short lists, so ties, duplicates, rounding midpoints and boundary dates are common.
"""

import random
from datetime import date, datetime, time, timedelta

SECTORS = [
    "NORTH",
    "North",
    "NORTH ",
    'Key "A"; B',
    "SÃO  JOSÉ",
    "D'OESTE",
    "NA",
    None,
    "NORTH",
]
CUSTOMER_NAMES = [
    "Armazém",
    "ARMAZEM  ",
    " Armazém",
    "Açaí",
    "acai",
    "NA",
    "",
    "  ",
    None,
    'Say "x"; y',
    "a\nb\r\n",
    "1,5",
]
FISCAL_CODES = [
    ("v", "V"),
    ("r", "R"),
    ("sr", "SR"),
    ("x", "X"),
    ("lower", "v"),
    ("blank", None),
]
PRICES = ["10.005", "0.335", "100", "33.3333", "0", None, "250.5", "7.125"]
QUANTITIES = ["1", "1", "3", "-1", "0.5", None, "2", "0"]
EVENT_CODES = [
    "1810",
    "1810",
    "1810",
    "1000",
    "2100",
    "2200",
    "2350",
    "3000",
    "9000",
    "01810",
    None,
]
BOUNDARY_DATES = [
    date.fromisoformat(day)
    for day in (
        "2022-12-31 2023-01-01 2023-02-28 2023-05-01 2023-05-22 2023-05-23 2023-05-31 2023-10-31 2023-11-01 "
        "2023-12-31 2024-01-01 2024-02-29 2024-04-30 2024-05-01 2024-05-22 2024-05-23 2024-12-31 2025-01-02"
    ).split()
]
FIRST_ORDER_ID = 3_000_000_000
ORDER_COUNT = 1500


def make_messy_tables(seed):
    rng = random.Random(seed)
    choice = rng.choice

    def random_date():
        may_date = date(choice([2023, 2024]), 5, rng.randint(1, 31))
        uniform_date = date(2022, 12, 1) + timedelta(rng.randrange(760))
        return choice(
            [choice(BOUNDARY_DATES), may_date, uniform_date, uniform_date, uniform_date]
        )

    def maybe_null(value, null_rate=0.05):
        return None if rng.random() < null_rate else value

    def random_entry_time(base_date):
        delay = timedelta(days=choice([0, 0, 0, 0, 1, 2, 40, -1]))
        return (
            datetime.combine(
                base_date or random_date(),
                time(choice([0, 2, 9, 23]), choice([0, 4, 59])),
            )
            + delay
        )

    def random_order_id():
        return FIRST_ORDER_ID + choice(
            [0, rng.randrange(ORDER_COUNT + 20), rng.randrange(ORDER_COUNT + 20)]
        )

    def random_order_ref():
        order_id = FIRST_ORDER_ID + choice(
            [0, rng.randrange(-5, 300), rng.randrange(-5, 300)]
        )
        return maybe_null(
            choice([f"{order_id:,}"] * 8 + [str(order_id), f"0{order_id}"])
        )

    def random_customer_id():
        return maybe_null(choice([1, rng.randint(1, 44), rng.randint(1, 44)]))

    def random_fiscal_code():
        return choice(
            ["v", "v", "v", "r", "sr", "v", "r", "x", "lower", "blank", "unknown", None]
        )

    def make_order(order_id):
        issue_date = maybe_null(random_date())
        settlement_date = maybe_null(
            (issue_date or random_date())
            + timedelta(choice([-2, 0, 1, 3, 10, 30, 31, 32, 400])),
            0.15,
        )
        status = maybe_null(choice("FFFFFAABCc"))
        flag = maybe_null(choice("SSSSLLNNXs"))
        return (
            order_id,
            random_customer_id(),
            maybe_null(choice([1, 1, 2, 3])),
            issue_date,
            settlement_date,
            status,
            flag,
            random_entry_time(issue_date),
        )

    def make_invoice(branch, invoice_number):
        issue_date = maybe_null(random_date())
        return (
            branch,
            invoice_number,
            random_customer_id(),
            issue_date,
            maybe_null(choice("NNNNNNNCDn")),
            maybe_null(choice("SLN"), 0.3),
            random_entry_time(issue_date),
        )

    def make_invoice_line():
        branch, invoice_number = choice(
            [
                (4, 100),
                (choice([1, 3, 4, 7, 9]), rng.randint(95, 205)),
                (3, rng.randint(95, 205)),
            ]
        )
        amounts = [
            maybe_null(choice(options), 0.01)
            for options in (["0", "1.5"], ["10", "-3"], ["1", "0"], ["0.1"], ["0.4"])
        ]
        price = choice(PRICES[:5])
        quantity = choice(QUANTITIES[:5])
        return (
            branch,
            invoice_number,
            random_fiscal_code(),
            maybe_null(price, 0.02),
            quantity,
            *amounts,
            maybe_null(choice("SSSNNXs")),
        )

    def make_event():
        event_date = maybe_null(
            choice(
                [
                    date(2024, 5, rng.randint(3, 25)),
                    date(2024, 3, 10),
                    date(2024, rng.randint(1, 12), 9),
                ]
            )
        )
        note = (
            f"Importação via loja nº {choice('RRRRr')}{rng.randrange(400):07d}"
            + choice(["", " ok", "\nmore"])
        )
        return (
            random_order_ref(),
            choice([note] * 6 + [note[:27], "", None]),
            event_date,
            choice(EVENT_CODES),
            random_entry_time(event_date),
        )

    def make_targets(units):
        months = [
            date(year, month, 1) for year in (2023, 2024) for month in range(1, 13)
        ]
        amounts = ["400", "1000", "250.55", "80", "2000", "400", "1000", "0", "-400"]
        rows = [
            (month, unit, maybe_null(choice(amounts), 0.02))
            for month in months
            for unit in units
            for _ in range(choice([0, 1, 1, 1, 2]))
        ]
        return rows + [
            (maybe_null(random_date(), 0.3), choice(units), "50") for _ in range(12)
        ]

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 8)

    def random_customer_name():
        name = choice(CUSTOMER_NAMES)
        return None if name is None else name.encode("latin-1")

    zone_ids = [*range(20, 29), 20, 20, 20, 21, 5, 77]
    invoice_numbers = [number for number in range(101, 200) if rng.random() < 0.8] + [
        100,
        9_000_000_000,
    ]
    return {
        "fiscal_codes": FISCAL_CODES,
        "zones": [*enumerate(SECTORS, 20), (5, "ABROAD")],
        "customers": [
            (customer_id, maybe_null(choice("SSSSSNs")), random_customer_name())
            for customer_id in range(1, 41)
        ],
        "addresses": with_duplicates(
            [
                (
                    random_customer_id() or 1,
                    choice([1, 2]),
                    maybe_null(choice(zone_ids)),
                    maybe_null(choice("SSSSSSNs")),
                )
                for _ in range(170)
            ]
        ),
        "sales_orders": [
            make_order(FIRST_ORDER_ID + offset) for offset in range(ORDER_COUNT)
        ],
        "order_lines": with_duplicates(
            [
                (
                    random_order_id(),
                    random_fiscal_code(),
                    choice(PRICES),
                    choice(QUANTITIES),
                )
                for _ in range(6000)
            ]
        ),
        "invoices": [
            make_invoice(branch, number)
            for branch in (1, 3, 4, 9)
            for number in invoice_numbers
        ],
        "invoice_lines": with_duplicates([make_invoice_line() for _ in range(1500)]),
        "tracking_events": with_duplicates([make_event() for _ in range(1500)]),
        "order_routes": with_duplicates(
            [(random_order_ref(), maybe_null(rng.randint(1, 3))) for _ in range(500)]
        ),
        "sector_targets": make_targets([*SECTORS[:-1], "GERAL", "ABROAD"]),
        "branch_targets": make_targets([1, 3, 4, 5, None]),
    }
