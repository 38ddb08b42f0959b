"""Tests for report boundary conditions, with manually calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from hearthledger.plans import catalogue
from tests.support import (
    HEADER,
    make_export,
    with_row_seq,
    collect_rows,
    txn,
    write_tables,
)

HEADER_WITH_STATEMENT = HEADER.strip() + ",Original Statement\n"


@pytest.fixture
def report(spark, tmp_path):
    """Return a query runner for test transactions; households 1 to 4 track "Card" by default."""

    def run_report(name, *rows, settings=None, **tables):
        households = [
            {
                "household_id": household_id,
                "tracked_accounts": ["Card"],
                **(settings or {}),
            }
            for household_id in range(1, 2 if settings else 5)
        ]
        data_dir = write_tables(
            tmp_path, ledger_rows=with_row_seq(*rows), households=households, **tables
        )
        return sorted(collect_rows(catalogue.discover_queries()[name](spark, data_dir)))

    return run_report


def make_wage_txn(day, amount, source="Wages", **extra_fields):
    return txn(day, amount, source, source, **extra_fields)


def days_before(end_date, *gaps):
    """Return ISO dates ending on ``end_date``, separated by the given gaps in days."""
    end_date = date.fromisoformat(end_date)
    return [str(end_date - timedelta(sum(gaps[i:]))) for i in range(len(gaps) + 1)]


def test_running_cashflow_resets_ytd_in_january_and_does_not_bridge_missing_months(
    report,
):
    rows = [
        make_wage_txn("2025-12-01", 100),
        txn("2025-12-31", -30),
        txn("2026-01-01", -10),
    ]
    assert report("running_cashflow", *rows, txn("2026-03-01", -50)) == [
        (1, "2025-12", 70, 100, 30, 70, 30.0, None),
        (1, "2026-01", -10, 0, 10, 60, 20.0, -20),
        (1, "2026-03", -50, 0, 60, 10, 30.0, None),
    ]


def test_deficit_streak_spans_year_end_but_not_break_even_missing_or_current_month(
    report,
):
    monthly_spend = {
        "2025-11": 5,
        "2025-12": 9,
        "2026-01": 9,
        "2026-02": 4,
        "2026-03": 1,
    }
    monthly_spend |= {"2026-06": 2, "2026-07": 50, "2026-08": 3}
    rows = [txn(f"{month}-01", -amount) for month, amount in monthly_spend.items()]
    assert report("deficit_streaks", *rows, make_wage_txn("2026-02-01", 4)) == [
        (1, "2025-11", "2026-01", 3, 23, "2025-12"),
        (1, "2026-03", "2026-03", 1, 1, "2026-03"),
        (1, "2026-06", "2026-06", 1, 2, "2026-06"),
        (1, "2026-08", "2026-08", 1, 3, "2026-08"),
    ]


def test_year_over_year_compares_through_last_completed_month(report):
    rows = [
        txn("2025-06-30 23:59:59", -40),
        txn("2025-07-01", -99),
        txn("2026-01-01", -50),
    ]
    rows += [txn("2026-07-01", -99), txn("2026-06-30", -10, category="Art")]
    assert report("year_over_year", *rows) == [
        (1, "Art", 0, 10, 10, None, 1),
        (1, "Goods", 40, 50, 10, 25.0, 2),
    ]


def test_spike_requires_over_twice_baseline_and_increase_of_at_least_100(report):
    spending = {
        "Twice": (150, 150, 150, 300),
        "Over twice": (150, 150, 150, "300.01"),
        "Hundred": (30, 0, 0, 110),
        "Under hundred": (30, 0, 0, "109.99"),
        "Too early": (1, 1, 900, 0),
    }
    rows = [
        txn(f"2026-0{month}-01", f"-{amount}", name, name)
        for name, amounts in spending.items()
        for month, amount in enumerate(amounts, 1)
    ]
    assert report("category_spikes", *rows) == [
        (1, "Hundred", "2026-04", 110, 10.0, 3),
        (1, "Over twice", "2026-04", Decimal("300.01"), 150.0, 3),
    ]


def test_recurring_charge_requires_75_percent_regular_intervals_and_lapses_after_two_periods(
    report,
):
    charge_dates = {
        "Just enough": days_before("2026-06-29", 6, 8, 20, 7),
        "Two thirds": days_before("2026-07-01", 7, 9, 7),
        "Three times": days_before("2026-07-01", 7, 7),
        "Lapsed": days_before("2026-06-28", 7, 7, 7),
    }
    rows = [txn(day, -5, name) for name, days in charge_dates.items() for day in days]
    assert report(
        "recurring_charges", *rows, txn("2026-06-29 10:00", -2, "Just enough")
    ) == [
        (
            1,
            "Just enough",
            "weekly",
            5,
            date(2026, 5, 19),
            date(2026, 6, 29),
            7,
            2,
            True,
        ),
        (1, "Lapsed", "weekly", 4, date(2026, 6, 7), date(2026, 6, 28), 5, 0, False),
    ]


def test_income_is_overdue_after_more_than_one_and_a_half_pay_intervals(report):
    paydays = {
        "Due": [*days_before("2026-06-30", 9, 11), "2026-07-16"],
        "Late": days_before("2026-06-29", 9, 11),
        "Rare": days_before("2026-01-30", 9),
    }
    rows = [
        make_wage_txn(day, 8, name) for name, days in paydays.items() for day in days
    ]
    assert report("income_cadence", *rows) == [
        (1, "Due", 3, 10.0, date(2026, 6, 30), 8, 15, False),
        (1, "Late", 3, 10.0, date(2026, 6, 29), 8, 16, True),
    ]


def test_peer_benchmark_ranks_ties_equally_and_uses_lower_median(report):
    amount_by_household = {1: "-0.01", 2: -10, 3: -30, 4: -30}
    rows = [
        txn("2026-01-01", amount, household_id=household_id)
        for household_id, amount in amount_by_household.items()
    ]
    assert report(
        "peer_benchmark", *rows, make_wage_txn("2026-02-01", 1), txn("2026-07-01", -900)
    ) == [
        (1, "Goods", Decimal("0.01"), 4, 10, 0.0),
        (2, "Goods", 10, 4, 10, 25.0),
        (3, "Goods", 30, 4, 10, 50.0),
        (4, "Goods", 30, 4, 10, 50.0),
    ]


def test_transaction_received_at_month_close_restates_earlier_month(report):
    month_close = datetime(2026, 4, 1)
    before_close = month_close - timedelta(microseconds=1)
    rows = [
        txn("2026-03-01", 20, received_at=before_close),
        make_wage_txn("2026-02-01", 5, received_at=before_close),
    ]
    rows += [
        txn("2026-04-01", -70, received_at=month_close),
        make_wage_txn("2026-02-01", 5, received_at=month_close),
    ]
    assert report("restated_months", *rows) == [(1, "2026-03", 0, -20, 20, 0, 0, 0)]


def test_snapshots_are_compared_as_multisets(report):
    coffee_row = "2026-01-05,Cafe,Food,Card,-3,{}\n"
    book_row = "2026-01-06,Shop,{},Card,-9,\n"
    previous_csv = (
        HEADER_WITH_STATEMENT
        + "".join(map(coffee_row.format, "ABC"))
        + book_row.format("Goods")
    )
    latest_csv = (
        HEADER_WITH_STATEMENT + book_row.format("Books") + coffee_row.format("Z")
    )
    files = [
        make_export(1, HEADER),
        make_export(2, previous_csv),
        make_export(3, latest_csv),
        make_export(4, ""),
    ]
    assert [row[3:] for row in report("snapshot_diff", export_files=files)] == [
        ("Cafe", "Food", "Card", 3, "removed", 2),
        ("Shop", "Books", "Card", 9, "added", 1),
        ("Shop", "Goods", "Card", 9, "removed", 1),
    ]


def test_export_gaps_flags_missing_rows_but_not_missing_statement_column(report):
    january_row = "2026-01-05,Shop,Goods,Card,-5"
    february_row = "2026-02-05,Shop,Goods,Card,-7"
    base_csv = f"{HEADER}{january_row}\n"
    statement_csv = f"{HEADER_WITH_STATEMENT}{january_row},POS 1\n"
    files = [
        make_export(1, statement_csv, 1),
        make_export(2, base_csv, 1),
        make_export(3, base_csv, 2),
        make_export(4, statement_csv, 2),
    ]
    files += [
        make_export(5, base_csv, 3),
        make_export(6, statement_csv, 3),
        make_export(7, HEADER + february_row, 3),
    ]
    files += [
        make_export(8, f"{statement_csv}{january_row},POS 2", 4),
        make_export(9, statement_csv, 4),
    ]
    assert report("export_gaps", export_files=files) == [
        (3, "2026-01", 7, 0, 1, 5, 0),
        (4, "2026-01", 9, 1, 1, 5, 0),
    ]


def test_transfer_rule_audit_reports_active_unused_and_wrong_case_rules(report):
    settings = {
        "card_keywords": ["visa", "Visa", "amex"],
        "transfer_merchants": ["Bank"],
    }
    rows = [
        txn("2026-01-01", -40, "VISA", "Credit Card Payment"),
        txn("2026-01-02", -9, "Bank"),
    ]
    assert report("transfer_rule_audit", *rows, settings=settings) == [
        (1, "card_keywords", "Visa", 0, 0, "wrong_case"),
        (1, "card_keywords", "amex", 0, 0, "unused"),
        (1, "card_keywords", "visa", 1, 40, "active"),
        (1, "transfer_merchants", "Bank", 0, 0, "unused"),
    ]


def test_missed_transfer_requires_arrival_within_five_days_and_no_matching_rule(report):
    def make_transfer_pair(merchant, amount, arrival_day):
        outgoing_txn = txn("2026-01-01", -amount, merchant, "Transfer")
        return [
            outgoing_txn,
            txn(f"2026-01-0{arrival_day}", amount, merchant, "Transfer", "Savings"),
        ]

    rows = (
        make_transfer_pair("App", 10, 6)
        + make_transfer_pair("App", 20, 7)
        + make_transfer_pair("Bank", 30, 1)
    )
    assert report(
        "missed_transfers", *rows, settings={"transfer_merchants": ["Bank"]}
    ) == [(1, "Transfer", "App", "Savings", 1, 10, date(2026, 1, 1))]


def test_tracking_account_can_reclassify_income_on_another_account_as_refunds(report):
    rows = [txn("2026-01-01", 30), txn("2026-02-01", -20, account="Spare")]
    rows += [
        make_wage_txn("2026-03-01", 5, account="Spare"),
        txn("2024-12-31", -1, account="Old"),
    ]
    assert report("untracked_accounts", *rows) == [
        (1, "Spare", 2, date(2026, 3, 1), 20, -10, -25)
    ]
