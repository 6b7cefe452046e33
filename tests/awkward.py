"""A small synthetic portfolio with many ties, nulls, skewed keys and malformed strings.

The data satisfies only the constraints the library relies on: keys are non-null and unique, and
signups or messages with the same sequence number are exact duplicates.
"""

from __future__ import annotations

import random
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from cardfolio.model import (
    APPROVED,
    CHARGEBACK,
    DECLINED,
    DUPLICATE,
    INPUT_TABLES,
    TRANSACTIONS,
)
from tests.support import add_file

LAST_DAY = date(2024, 2, 29)

_EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    'say "hi"',
    '"',
    "a,b",
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "é旧😀",
    "x" * 175,
]
_STATUSES = [APPROVED] * 9 + [
    DECLINED,
    DECLINED,
    CHARGEBACK,
    DUPLICATE,
    "approved",
    "APPROVED ",
]
_AMOUNTS = [
    "0.00",
    "0.50",
    "-0.50",
    "10.00",
    "10.00",
    "10.00",
    "16.50",
    "-20.00",
    "250.17",
    "99999999.99",
]
_CODES = [
    "9135",
    "9135",
    "9135",
    "9136",
    "9145",
    "9148",
    "9144",
    "9165",
    "9170",
    "",
    " 9135",
    "MISC",
    "é",
]
_ZIPS = [
    "01001",
    "02200",
    "02201",
    "10483",
    " 75001 ",
    "85500-1234",
    "85500-12",
    "1001",
    "ONLINE",
    "27001\n",
    "١٢٣٤٥",
]
_PLACES = [
    "Tessary",
    "tessary",
    "Tessary ",
    "",
    "Upper/Lower",
    "澄舟港",
    "a=b%",
    "__HIVE_DEFAULT_PARTITION__",
]
_DAYS_BACK = [
    0,
    1,
    7,
    8,
    15,
    29,
    30,
    59,
    89,
    90,
    91,
    365,
    366,
    367,
    394,
    395,
    730,
    731,
    732,
]
_SECONDS = [
    0,
    0,
    1,
    299,
    299.999999,
    300,
    300.000001,
    599,
    600,
    900,
    3500,
    3600,
    3700,
    86400,
    86401,
    720 * 3600,
]
_MALFORMED_VALUES = [
    *(
        "",
        "101.0",
        "1,204.50",
        "NaN",
        "1e3",
        "+5",
        " 5",
        "5 ",
        "12.",
        ".5",
        "1.234",
        "-0",
        "007",
        "12.0",
        "١٢",
    ),
    *(
        "100000000.00",
        "99999999.99",
        "10000000000",
        "9223372036854775807",
        "9223372036854775808",
        "9" * 45,
    ),
    *(
        "2025-02-30",
        "2024-02-29",
        "2025-2-3",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "2025-01-01T10:00:00",
    ),
    *(
        "2025-01-01 10:00:00.1",
        "2025-01-01 10:00:00.1234567",
        "2025-01-01 10:00",
        "0000-01-01",
        "not-a-uuid",
    ),
    *("😀" * 15, "😀" * 16, "x" * 176),
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.customer_ids = self.uuids(70)
        self.account_ids = self.uuids(110)
        self.trnx_ids = self.uuids(1500)

    def uuids(self, count: int) -> list[str]:
        return [
            str(uuid.UUID(int=self.random.getrandbits(128), version=4))
            for _ in range(count)
        ]

    def pick(self, values):
        return None if self.random.random() < 0.06 else self.random.choice(values)

    def skewed(self, values):
        return values[0] if self.random.random() < 1 / 3 else self.pick(values)

    def day(self) -> date | None:
        days_back = self.pick(
            _DAYS_BACK + [self.random.randrange(800) for _ in _DAYS_BACK]
        )
        return None if days_back is None else LAST_DAY - timedelta(days=days_back)

    def moment(self) -> datetime | None:
        # US daylight saving time starts on this date, so local time skips an hour.
        seconds = self.pick(_SECONDS + [self.random.randrange(12000) for _ in _SECONDS])
        return (
            None
            if seconds is None
            else datetime(2024, 3, 10, 1) + timedelta(seconds=seconds)
        )

    def product(self, code: int | None) -> dict:
        return {
            "product_code": code,
            "product_name": self.pick(
                ["Plain", 'Héritage "Open", no limit', "n" * 100]
            ),
            "credit_line": self.pick(["0.00", "20.00", "500.00"]),
            "apr": self.pick(["19.99"]),
            "cashback_pct": {101: "1.25", 102: "3.00", 103: "5.50"}.get(code),
        }

    def customer(self, customer_id: str | None) -> dict:
        phone_id = self.random.randrange(70)
        email_id = self.random.randrange(70)
        return {
            "customer_id": customer_id,
            "customer_age": self.pick([-1, 17, 18, 29, 30, 44, 45, 59, 60, 120, 121]),
            "marital_status": self.pick(
                ["Single", " single ", "MARRIED", "", " ", "Unknown"]
            ),
            "customer_contact_no": self.pick(
                [f"+999-{phone_id}", f"(999) {phone_id}", f"999{phone_id}", "n/a"]
            ),
            "customer_email": self.pick(
                [
                    f"u{email_id}@mail.test",
                    f" U{email_id}@MAIL.TEST ",
                    f"999{email_id}",
                    " ",
                ]
            ),
            "customer_birthdate": self.day(),
            "state": self.skewed(_PLACES),
            "city": self.pick(_PLACES),
            "country": self.skewed(_PLACES[:4]),
            "zipcode": self.pick(_ZIPS),
        }

    def account(self, account_id: str | None, customer_id: str | None) -> dict:
        return {
            "account_id": account_id,
            "customer_id": customer_id,
            "product_code": self.pick([101, 101, 102, 103, 104, 999]),
            "account_number": self.pick(["", *(f"N-{i}" for i in range(200))]),
            "account_type": self.pick(["Credit Card", "Checking"]),
            "account_start_date": self.day(),
            "account_end_date": self.pick(
                [None, None, None, self.day(), LAST_DAY, LAST_DAY + timedelta(days=1)]
            ),
        }

    def transaction(self, trnx_ids: list[str]) -> dict:
        return {
            "account_id": self.skewed(self.account_ids[:90]),
            "product_code": self.pick([101, 101, 102, 103, 104, 105, 999]),
            "merchant_code": self.pick(_CODES),
            "merchant_code_description": self.pick(_EDGE_CASE_STRINGS),
            "credit_card_number": self.skewed([f"{i:015d}" for i in range(8)]),
            "trnx_id": self.skewed(trnx_ids),
            "trnx_amt": self.pick(
                [*_AMOUNTS, Decimal(self.random.randrange(100000)) / 100]
            ),
            "trnx_date": self.day(),
            "trx_timestamp": self.moment(),
            "location_zipcode": self.pick(_ZIPS),
            "ip_address": self.skewed([f"10.0.0.{i}" for i in range(250)]),
            "credit_line": self.pick(["Credit_card", "Cash_advance"]),
            "fees": self.pick(["0.00", "0.00", "12.00"]),
            "interest": self.pick(["0.00", "0.35"]),
            "credits": self.pick(["0.00", "0.00", "1.10"]),
            "previous_balance": self.pick(["-3.00", "120.45", "9999999999.99"]),
            "status": self.pick(_STATUSES),
        }

    def assignment(self, assignment_id: int) -> dict:
        return {
            "assignment_id": assignment_id,
            "customer_id": self.pick(self.customer_ids[:60]),
            "stratum": self.pick(range(7)),
            "arm": self.pick(["offer"] * 5 + ["control"] * 3 + ["Offer", "staff"]),
            "launch_date": self.pick(
                [LAST_DAY - timedelta(days) for days in (395, 731)]
            ),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + rows[:1] * (len(rows) // 3)
        )

    def signups(self) -> list[dict]:
        rows = []
        for i in range(90):
            customer_id = self.pick(self.customer_ids[45:])
            row = self.customer(customer_id) | self.account(
                self.pick(self.account_ids[72:]), customer_id
            )
            oversized_fields = self.random.choice(
                [{}] * 8 + [{"customer_email": "e" * 101}, {"account_number": "9" * 21}]
            )
            rows.append(
                row
                | oversized_fields
                | {"signup_seq": 3 * i, "product_code": self.pick([101, 102, 105, 999])}
            )
        return self.with_copies(rows)

    def feed(self) -> list[dict]:
        rows = []
        for i in range(400):
            row = self.transaction(self.trnx_ids[:-150:-1] + self.trnx_ids[:40])
            oversized_fields = (
                {"merchant_code_description": "é" * 176} if i % 19 == 5 else {}
            )
            rows.append(
                row
                | oversized_fields
                | {
                    "feed_seq": 2 * i,
                    "received_at": self.moment() or datetime(2024, 6, 1),
                }
            )
        return self.with_copies(rows)

    def csv_line(self, row: dict) -> str:
        fields = [
            "" if row[name] is None else " ".join(str(row[name]).splitlines())
            for name in TRANSACTIONS.columns
        ]
        if self.random.random() < 0.6:
            fields[self.random.choice([0, 1, 2, 4, 5, 7, 7, 8, 9, 9, 16])] = (
                self.random.choice(_MALFORMED_VALUES)
            )
        if self.random.random() < 0.2:
            fields[1] = fields[1].upper()
        quote_all = self.random.random() < 0.2
        line = ",".join(
            '"' + f.replace('"', '""') + '"' if quote_all or set(f) & set('",') else f
            for f in fields
        )
        truncated = line[: self.random.randrange(len(line))]
        malformed_lines = [
            truncated,
            truncated,
            "",
            " ",
            f"{line},extra",
            f"{line},",
            f'{line}"',
            f"{line}\r",
        ]
        return self.random.choice([line] * 14 + malformed_lines)

    def chunk_lines(self, facts: list[dict]) -> list[dict]:
        lines = []
        for batch_no, batch_size in ((1, 300), (2, 0), (3, 500), (7, 200)):
            records = [
                self.csv_line(self.skewed(facts[:400]) or facts[1])
                for _ in range(batch_size)
            ]
            lines += [
                {"batch_no": batch_no, "raw_line": line}
                for line in [",".join(TRANSACTIONS.columns), *records]
            ]
        return [line | {"line_id": 2 * i + 5} for i, line in enumerate(lines)]

    def tables(self) -> dict[str, list[dict]]:
        facts = [
            self.transaction(self.trnx_ids[:1300]) | {"id": 2**32 + 3 * i}
            for i in range(1800)
        ]
        categories = {
            "9135": "shopping",
            "9136": "shopping",
            "9145": "travel",
            "9148": "travel",
            "9144": "other",
        }
        return {
            "dim_products": [self.product(code) for code in (101, 102, 103, 104)],
            "dim_merchants": [
                {
                    "merchant_code": code,
                    "merchant_code_description": self.pick(_EDGE_CASE_STRINGS),
                    "category": category,
                }
                for code, category in (
                    categories | {"9165": None, "9166": "travel", "9170": "Travel"}
                ).items()
            ],
            "dim_customers": [
                self.customer(customer_id) for customer_id in self.customer_ids[:55]
            ],
            "dim_accounts": [
                self.account(
                    account_id,
                    self.skewed(self.customer_ids[:58]) if i else self.customer_ids[1],
                )
                for i, account_id in enumerate(self.account_ids[:80] + self.uuids(12))
            ],
            "fact_transactions": facts,
            "incoming_products": [
                self.product(code)
                | {"row_seq": i}
                | ({"product_name": "n" * 101} if i == 2 else {})
                for i, code in enumerate([101, None, 105, 105, 105, 106, None])
            ],
            "incoming_signups": self.signups(),
            "incoming_transactions": self.feed(),
            "chunk_lines": self.chunk_lines(facts),
            "offer_assignments": [self.assignment(i) for i in range(120)],
            "offer_transactions": [
                self.transaction(self.trnx_ids[:700]) | {"id": i} for i in range(1500)
            ],
        }


def write_edge_case_source(output_dir: Path, seed: int = 7, num_files: int = 3) -> str:
    """Write each input table in random row order, split across ``num_files`` files."""
    generator = _EdgeCaseGenerator(seed)
    tables = generator.tables()
    for table in INPUT_TABLES:
        rows = generator.random.sample(tables[table.name], len(tables[table.name]))
        for part in range(num_files):
            add_file(output_dir, table, rows[part::num_files])
    return str(output_dir)
