"""End-to-end tests on one synthetic export, with expected values calculated by hand."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from hearthledger import Books, Policy, Rules
from hearthledger.cli import main
from hearthledger.jobs import dashboard
from hearthledger.operators import cashflow, exports, rankings, trends
from hearthledger.sources.export_folders import read_export_folders
from tests.support import collect_rows

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


@pytest.fixture(scope="module")
def rules(spark):
    return Rules.from_toml(spark, EXAMPLES_DIR / "rules.toml")


@pytest.fixture(scope="module")
def files(spark):
    return read_export_folders(spark, EXAMPLES_DIR / "exports", household_id=1)


@pytest.fixture(scope="module")
def ledger(files):
    return exports.transactions(exports.parse_exports(files, keep_extra_columns=True))


@pytest.fixture(scope="module")
def books(ledger, rules):
    return Books.from_ledger(ledger, rules).stored


def test_classification_matches_expect_column(ledger, books):
    labels = dict(collect_rows(ledger, "row_seq", "extra_columns.Expect"))
    expected = {
        row_seq: label
        for row_seq, label in labels.items()
        if label not in ("duplicate", "out_of_scope")
    }
    assert len(labels) == 30
    assert expected == {
        row_seq: f"{flow}:{source}" if source else flow
        for row_seq, flow, source in collect_rows(
            books.rows, "row_seq", "flow", "income_source"
        )
    }


def test_dry_run_counts(files, rules):
    (report,) = dashboard.check(files, rules).drop("export_id").collect()
    assert report[:12] == (1, "ok", 30, 28, 25, 10, 4, 6, 6, 1, False, ["Closed Card"])
    assert {"Card", "Debit"} < set(report.available_names)
    assert [hit.rows_hit for hit in report.override_hits] == [1]


def test_headline_metrics_exclude_current_month(books, rules):
    monthly_df = cashflow.monthly_summary(books)
    metrics_df = cashflow.compute_headline_metrics(
        monthly_df, rules.households, Policy(today=date(2026, 3, 15))
    )
    (row,) = collect_rows(metrics_df)
    assert row[:5] == (1, 3, Decimal("4017.00"), Decimal("1364.50"), Decimal("2652.50"))
    assert row[5:] == pytest.approx((1339, 454.8333, 884.1667, 66.0319), abs=1e-4)


def test_monthly_ranking_rounds_half_toward_positive_infinity(books):
    march_df = (
        rankings.rank_monthly_categories(books)
        .filter("month = '2026-03'")
        .orderBy("rank")
    )
    assert collect_rows(march_df, "name", "whole_total") == [
        ("Dining", 13),
        ("Groceries", -2),
    ]


def test_merchant_spend_as_percentage_of_top_merchant(books):
    overall_df = rankings.top_merchants(books).filter("period = 'all'").orderBy("rank")
    assert collect_rows(overall_df, "merchant", "pct_of_leader") == [
        ("Home Lender", 100),
        ("Car Lender", 22),
        ("Corner Grocer", 19),
        ("Other Card Co", 6),
        ("Own Bank Plus", 3),
        ('The "Blue" Diner, Inc', 1),
        ("Kiosk", 1),
    ]


def test_category_trend_zero_fills_months_without_spend(books):
    groceries_df = (
        trends.build_category_trend(books).filter("name = 'Groceries'").orderBy("month")
    )
    assert [total for (total,) in collect_rows(groceries_df, "total")] == [
        200,
        -25.5,
        0,
        -2.5,
    ]


def test_published_json_has_expected_values(spark, tmp_path):
    source_args = ["--export-folder", str(EXAMPLES_DIR / "exports"), "--household", "1"]
    build_args = [
        "--rules",
        str(EXAMPLES_DIR / "rules.toml"),
        "--output",
        str(tmp_path / "site"),
    ]
    assert main(["build", *source_args, *build_args], spark) == 0
    assert (
        main(
            ["export-site", str(tmp_path / "site"), "--output", str(tmp_path / "www")],
            spark,
        )
        == 0
    )

    document = json.loads((tmp_path / "www" / "1" / "data.json").read_text())
    assert document["monthly"] == [
        {"month": "2025-12", "expenses": 200, "income": 2000, "transfers": 0},
        {"month": "2026-01", "expenses": 1164.5, "income": 807, "transfers": 500},
        {"month": "2026-02", "expenses": 0, "income": 1210, "transfers": 40},
        {"month": "2026-03", "expenses": 10, "income": 4, "transfers": 0},
    ]
    assert document["categories"][2] == {"name": "Groceries", "total": 172, "count": 4}
    assert document["catByMonth"]["Groceries"] == {
        "2025-12": 200,
        "2026-01": -25.5,
        "2026-03": -2.5,
    }
    assert list(document["catByMonth"]) == [
        entry["name"] for entry in document["categories"]
    ]
    assert document["incomeCategories"][-1] == {"name": "nan", "total": 7, "count": 1}
    assert sum(document["incByMonth"]["Paycheck A"].values()) == 2004
    assert [entry["Spend"] for entry in document["transactions"]][-3:] == [
        12.5,
        -25.5,
        -2.5,
    ]
    assert document["transactions"][6] == {
        "Date": "2026-01-09",
        "Merchant": "Kiosk",
        "Category": None,
        "Account": "Card",
        "Spend": 10,
        "Month": "2026-01",
    }
    assert document["incomeTransactions"][0] == {
        "Date": "2025-12-31",
        "IncomeSource": "Paycheck A",
        "Amount": 2000,
        "Account": "Debit",
        "Month": "2025-12",
    }
