"""Generate synthetic households covering the edge cases that the table schemas allow.

Values are drawn from small pools, so ties, duplicates, chained rules and boundary cases are common.
All names and text, including the malformed files, are synthetic.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

from hearthledger.sources.tables import COLUMNS
from tests.support import read_rows

HOUSEHOLDS = range(-1, 11)
MERCHANTS = [
    *(
        None,
        "",
        " ",
        "Shop 1",
        "SHOP 12",
        "shop 1 ",
        "a",
        "A",
        "b",
        "Z",
        "é",
        "100%_.*",
    ),
    *(
        "Café",
        "Cafe\u0301",
        "ＺＥＤ",
        "😀😀 Bar",
        "Own Bank",
        "ACME Card",
        'The "Q", Inc',
        "Two\nLines",
    ),
]
CATEGORIES = [
    *(None, "", "A", "B", "a", "é", "😀", "Ｚ", "nan", "_transfer", "_refund", "Wages"),
    *("Other Income", "Rental Income", "Balance Adjustments"),
    *["Transfer", "Credit Card Payment"] * 4,
    *["A", "B"] * 4,
    *(f"Rare {i}" for i in range(6)),
]
ACCOUNTS = [None, "", "card", "Untracked", *["Card", "Debit"] * 6]
STATEMENTS = [
    None,
    "",
    " 7",
    "to savings",
    "POS #1",
    "POS 2",
    "DEP 911110",
    " RENT  22",
    "A\tB\n3",
]
AMOUNTS = ["0.01", "0.49", "2.50", "5.00", "12.50", "50.00", "100.00", "200.00"]
DAYS = [
    "2024-12-29",
    "2025-01-30",
    "2025-03-05",
    "2025-10-29",
    "2025-12-28",
    "2026-03-28",
]
DAYS += ["2026-01-28", "2026-05-28", "2026-06-27", "2026-12-28"]
DATE_STYLES = [
    "%Y-%m-%d",
    "%Y-%m-%dT%H:%M:%S",
    " %m/%d/%Y ",
    "%m/%d/%y",
    "%Y%m%d",
    "%B %d, %Y",
]


def build_edge_case_tables(sample_dir, seed=7):
    """Return the tables in ``sample_dir`` with edge-case rows appended."""
    rng = random.Random(seed)
    edge_case_rows = {
        "ledger_rows": _make_ledger(rng),
        "export_files": _make_exports(rng),
        "households": [
            _make_settings(rng, household_id) for household_id in [*HOUSEHOLDS[:-1], 99]
        ],
        "category_overrides": [
            _make_override(rng, override_id)
            for override_id in rng.sample(range(-9, 99), 70)
        ],
        "income_rules": [
            _make_income_rule(rng, rule_id) for rule_id in rng.sample(range(-9, 99), 25)
        ],
        "view_requests": rng.choices(
            [_make_request(rng, request_id) for request_id in range(500)], k=700
        ),
    }
    return {
        table: read_rows(sample_dir, table) + edge_case_rows[table] for table in COLUMNS
    }


def _random_list(rng, pool, max_size=3):
    return None if rng.random() < 0.2 else rng.choices(pool, k=rng.randint(0, max_size))


def _random_household_id(rng):
    return 0 if rng.random() < 0.35 else rng.choice(HOUSEHOLDS)


def _make_transaction(rng):
    offset = timedelta(days=rng.randrange(8), minutes=rng.choice([0, 0, 150, 1439]))
    amount = Decimal(rng.choice(AMOUNTS)) * rng.choice([-1, -1, 1])
    edge_case_amount = rng.choice(
        [None, Decimal(0), Decimal("-98765432109.87"), Decimal("12345678901.23")]
    )
    return {
        "txn_ts": (
            None
            if rng.random() < 0.02
            else datetime.fromisoformat(rng.choice(DAYS)) + offset
        ),
        "merchant": rng.choice(MERCHANTS),
        "category": rng.choice(CATEGORIES),
        "account_name": rng.choice(ACCOUNTS),
        "original_statement": rng.choice(STATEMENTS),
        "amount": edge_case_amount if rng.random() < 0.03 else amount,
    }


def _make_ledger(rng):
    rows = [
        {"household_id": _random_household_id(rng), **_make_transaction(rng)}
        for _ in range(2500)
    ]
    rows = [row for row in rows if row["household_id"] < 7 or rng.random() < 0.1]
    for column in ("category", "category", "original_statement", "txn_ts", "amount"):
        rows += [
            {**row, column: _make_transaction(rng)[column]}
            for row in rng.sample(rows, 200)
        ]
    for old_account, new_account in [
        ("Card", "Card 2"),
        ("Card 2", "Card 3"),
        ("Debit", "Debit 2"),
    ]:
        relinked_rows = [
            row
            for row in rows
            if row["account_name"] == old_account and row["household_id"] > 3
        ]
        rows += [
            {**row, "account_name": new_account}
            for row in relinked_rows
            if rng.random() < 0.5
        ]
    hour_offsets = [0, 168, 336.01, 1000, 1010, 1178, 2500, 2520, 2688.5]
    for row, row_seq in zip(rows, rng.sample(range(-(10**9), 10**9), len(rows))):
        received_at = datetime(2025, 12, 17) + timedelta(hours=rng.choice(hour_offsets))
        row.update(row_seq=row_seq, received_at=received_at)
    return rows


def _make_settings(rng, household_id):
    tracked_accounts = [
        "Card",
        "Debit",
        *(_random_list(rng, [None, "", "Card", "CARD", "Closed", "Card 3"]) or []),
    ]
    return {
        "household_id": household_id,
        "tracked_accounts": {8: None, 9: []}.get(household_id, tracked_accounts),
        "card_keywords": _random_list(rng, [None, "", "acme", "ACME", "shop", ".*"]),
        "transfer_merchants": _random_list(
            rng, [None, "", "Own Bank", "own bank", "Z"]
        ),
        "transfer_keywords": _random_list(rng, [None, "", "SAVINGS", "savings", "POS"]),
    }


def _make_override(rng, override_id):
    categories = ["A", "B", "Transfer", "", "Wages"]
    return {
        "override_id": override_id,
        "household_id": _random_household_id(rng),
        "merchants": rng.choices(MERCHANTS, k=rng.randrange(12)),
        "from_category": rng.choice(categories),
        "to_category": rng.choice(categories),
    }


def _make_income_rule(rng, rule_id):
    return {
        "rule_id": rule_id,
        "household_id": rng.choice(HOUSEHOLDS),
        "statement_contains": _random_list(
            rng, [None, "", "1111", "1111", "rent", "RENT", "none"], 2
        ),
        "merchant_contains": rng.choice(
            [None, None, None, None, "Shop", "Caf", "%", ""]
        ),
        "merchant_exact": rng.choice([None, *MERCHANTS]),
        "source_label": rng.choice(
            ["Pay", "Wages", "Rental Income", "_transfer", "_refund", ""]
        ),
    }


def _make_request(rng, request_id):
    kinds = [
        "search",
        "category",
        "merchant",
        "income_source",
        "income_month",
        "Search",
    ]
    return {
        "request_id": request_id,
        "household_id": rng.choice(
            [_random_household_id(rng), _random_household_id(rng), 404]
        ),
        "request_kind": rng.choice(kinds),
        "clicked_name": rng.choice(
            [None, "", "A", "Shop 1", "Wages", "Pay", "nan", "É"]
        ),
        "chosen_month": rng.choice(
            [None, "", "2026-01", "2025-03", "2024-12", "2026-1"]
        ),
        "chosen_category": rng.choice([None, "", "", "A", "a"]),
        "search_text": rng.choice([None, None, "", " ", "SHOP", "%", ".*", "É"]),
        "sort_column": rng.choice(
            [None, "date", "Date", "Merchant", "Category", "Account", "Spend"]
        ),
        "sort_ascending": rng.choice([None, True, False]),
    }


def _make_csv_text(rng, transactions):
    headers = ["Date", "Merchant", "Category", "Account", "Amount"]
    headers += [
        header for header in ("Original Statement", "Notes") if rng.random() < 0.8
    ]
    rng.shuffle(headers)
    buffer = io.StringIO()
    line_terminator = rng.choice(["\n", "\r\n", "\n\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.DictWriter(
        buffer,
        headers,
        extrasaction="ignore",
        lineterminator=line_terminator,
        quoting=quoting,
    )
    writer.writeheader()
    for row in transactions:
        writer.writerow(
            {
                "Date": (
                    row["txn_ts"].strftime(rng.choice(DATE_STYLES))
                    if row["txn_ts"]
                    else "N/A"
                ),
                "Merchant": row["merchant"],
                "Category": (
                    rng.choice(CATEGORIES) if rng.random() < 0.2 else row["category"]
                ),
                "Account": row["account_name"],
                "Amount": "$5.00" if rng.random() < 0.03 else row["amount"],
                "Original Statement": row["original_statement"],
            }
        )
    return rng.choice(["", "\ufeff"]) + buffer.getvalue()


def _make_exports(rng):
    file_names = [
        "transactions.csv",
        "Transactions 2.csv",
        "_my transaction.csv",
        "😀transaction.csv",
    ] * 3
    file_names += [
        ".transactions.csv",
        "old/transactions.csv",
        "transactions.CSV",
        "budget.csv",
    ]
    corruptions = [
        lambda text: "",
        lambda text: "\ufeff\r\n\n",
        lambda text: text.splitlines()[0],
        lambda text: text + '"cut off',
        lambda text: text + "," * 9,
        lambda text: text + "soon,soon,soon,soon,soon",
        lambda text: text + '""',
        lambda text: text.replace("Amount", "amount", 1),
    ]
    files = []
    for household_id in [*HOUSEHOLDS, 50, 51]:
        transactions = [_make_transaction(rng) for _ in range(90)]
        text = _make_csv_text(rng, transactions)
        for _ in range(1 if household_id >= 50 else rng.randint(2, 7)):
            if rng.random() < 0.7:
                text = _make_csv_text(
                    rng, rng.choices(transactions, k=rng.randrange(140))
                )
            files.append(
                {
                    "household_id": household_id,
                    "file_name": (
                        "budget.csv" if household_id == 50 else rng.choice(file_names)
                    ),
                    "modified_at": datetime(2026, 6, 29)
                    + timedelta(days=rng.randrange(4)),
                    "csv_text": (
                        rng.choice(corruptions)(text) if rng.random() < 0.25 else text
                    ),
                }
            )
    rng.shuffle(files)
    return [{"export_id": export_id, **file} for export_id, file in enumerate(files)]
