"""Property-based tests for invariants that hold for any ledger."""

from hypothesis import given, settings
from hypothesis import strategies as st

from hearthledger import Books
from hearthledger.operators import audits, cashflow
from hearthledger.operators.classify import REPORTED_FLOWS
from tests.support import make_ledger, make_default_rules, collect_rows, txn

categories = st.sampled_from(
    [None, "", "Goods", "Transfer", "Balance Adjustments", "_refund"]
)
transactions = st.builds(
    txn,
    day=st.sampled_from(
        [None, "2024-12-31", "2025-01-01", "2025-01-01 00:00:01", "2026-12-31"]
    ),
    amount=st.sampled_from([None, 0, "0.01", -5, 5, "-9999999999999999.99"]),
    merchant=st.sampled_from([None, "", "Shop"]),
    category=categories,
    account=st.sampled_from(["Card", "Card", "card", None]),
    household_id=st.sampled_from([1, 1, 2, 9]),
)
ledgers = st.lists(transactions, min_size=30, max_size=120)
few_examples = settings(max_examples=3, deadline=None, database=None, derandomize=True)


def collect_monthly_summary(spark, rows):
    books = Books.from_ledger(make_ledger(spark, *rows), make_default_rules(spark))
    return sorted(collect_rows(cashflow.monthly_summary(books)))


@few_examples
@given(rows=ledgers)
def test_row_counts_and_amounts_reconcile(spark, rows):
    reconciliation = audits.money_reconciliation(
        make_ledger(spark, *rows), make_default_rules(spark)
    ).collect()
    assert sum(entry.row_count for entry in reconciliation) == len(rows)
    assert sum(entry.total for entry in reconciliation) == sum(
        row["amount"] or 0 for row in rows
    )
    reported_total = sum(
        entry.total for entry in reconciliation if entry.fate in REPORTED_FLOWS
    )
    assert reported_total == sum(
        income + transfers - spend
        for *_, spend, income, transfers in collect_monthly_summary(spark, rows)
    )


@few_examples
@given(rows=ledgers, category=categories)
def test_reimport_is_idempotent(spark, rows, category):
    duplicates = [{**row, "category": category} for row in reversed(rows)]
    assert collect_monthly_summary(spark, rows + duplicates) == collect_monthly_summary(
        spark, rows
    )
