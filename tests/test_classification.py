"""Edge cases in transaction classification."""

from dataclasses import replace

import pytest

from hearthledger import Books, Rules
from hearthledger.operators import audits, cashflow, rankings, search
from hearthledger.plans.inputs import DEFAULT_POLICY
from hearthledger.sources.tables import MissingColumnsError, read_table
from tests.support import make_df, make_ledger, make_default_rules, collect_rows, txn


def classify_flows(spark, rules, *rows):
    classified = Books.from_ledger(make_ledger(spark, *rows), rules).rows
    return dict(collect_rows(classified, "row_seq", "flow"))


def make_override(override_id, household_id, from_category, to_category):
    return {
        "override_id": override_id,
        "household_id": household_id,
        "merchants": ["Shop", "Shop", None],
        "from_category": from_category,
        "to_category": to_category,
    }


def test_overrides_chain_in_id_order_only(spark):
    forward = [make_override(2, 1, "B", "C"), make_override(1, 1, "A", "B")]
    backward = [make_override(3, 2, "B", "C"), make_override(4, 2, "A", "B")]
    ledger = make_ledger(
        spark,
        *(
            txn(None, None, category="A", household_id=household)
            for household in (1, 2, 3)
        ),
    )
    result = audits.find_overridden_rows(
        ledger, make_default_rules(spark, forward + backward)
    )
    assert sorted(collect_rows(result)) == [(1, 1, "A", "C", 2), (2, 2, "A", "B", 1)]


def test_refund_requires_deduplicated_in_scope_outflow_in_same_household(spark):
    assert classify_flows(
        spark,
        make_default_rules(spark),
        txn("2026-01-01", -9, category="Food"),
        txn("2026-01-01", -9),
        txn("2024-12-31", -9),
        txn("2026-01-01", -9, account="Untracked"),
        txn("2026-01-01", -9, household_id=2),
        txn("2025-01-01", 9),
        txn("2025-01-02", 9, category="Food"),
    ) == {1: "expense", 5: "expense", 6: "income", 7: "refund"}


def test_policy_sets_years_and_transfer_categories(spark):
    policy = replace(
        DEFAULT_POLICY,
        years=(1999, 2001),
        transfer_categories=("Moves",),
        income_transfer_categories=(),
    )
    assert classify_flows(
        spark,
        make_default_rules(spark, policy=policy),
        txn("1999-12-31 23:59:59.999999", -1, category="Moves"),
        txn("2000-01-01", -1),
        txn("2001-01-01", 1, category="Transfer"),
    ) == {1: "transfer_out", 3: "income"}


def test_monthly_summary_omits_months_with_only_outgoing_transfers(spark):
    ledger = make_ledger(
        spark,
        txn("2026-01-01", -5, category="Balance Adjustments"),
        txn("2026-02-01", 0),
    )
    assert cashflow.monthly_summary(
        Books.from_ledger(ledger, make_default_rules(spark))
    ).isEmpty()


def test_pct_of_leader_divides_by_one_when_top_total_is_zero(spark):
    ledger = make_ledger(
        spark,
        txn("2026-01-01", -5),
        txn("2026-01-02", 5),
        txn("2026-01-03", 2.5, "Other"),
    )
    overall = rankings.top_merchants(
        Books.from_ledger(ledger, make_default_rules(spark))
    ).filter("period = 'all'")
    assert sorted(collect_rows(overall, "rank", "whole_total", "pct_of_leader")) == [
        (1, 0, 0),
        (2, -2, -250),
    ]


def test_search_sorts_alphabetically_and_computes_totals_before_pagination(spark):
    names = ["b", "A", "a", "Z", "é"] + [None] * 196
    ledger = make_ledger(
        spark, *(txn("2026-01-01", -cost, name) for cost, name in enumerate(names, 1))
    )
    books = Books.from_ledger(ledger, make_default_rules(spark))
    request = {
        "request_id": 1,
        "household_id": 1,
        "request_kind": "search",
        "sort_column": "Merchant",
    }
    requests = make_df(spark, "view_requests", [request, request])

    page = search.get_spend_pages(books, requests).orderBy("position")
    assert [name for (name,) in collect_rows(page, "merchant")] == [
        "a",
        "A",
        "b",
        "é",
        "Z",
    ] + [None] * 195
    assert collect_rows(
        search.selection_totals(books, requests), "matches", "total"
    ) == [(201, 20301)]


def test_missing_columns_error_lists_column_names(spark, tmp_path):
    ledger = make_ledger(spark, txn("2026-01-01", -1)).drop("amount", "merchant")
    with pytest.raises(MissingColumnsError, match="merchant, amount"):
        Books.from_ledger(ledger, make_default_rules(spark))
    ledger.write.parquet(str(tmp_path / "ledger_rows.parquet"))
    with pytest.raises(MissingColumnsError, match="merchant, amount"):
        read_table(spark, tmp_path, "ledger_rows")


@pytest.mark.parametrize(
    ("mistake", "message"),
    [
        ('tracked_acounts = ["Card"]', "unknown keys in households: tracked_acounts"),
        ("[policy]\nyear = 2026", "unknown keys in policy: year"),
        ("[[household.income_rule]]", "missing keys in income_rules: source_label"),
        ("[[household]]\nhousehold_id = 1", "household 1 has two sections"),
    ],
)
def test_rejects_invalid_rules_file(spark, tmp_path, mistake, message):
    path = tmp_path / "rules.toml"
    path.write_text(f"[[household]]\nhousehold_id = 1\n{mistake}\n")
    with pytest.raises(ValueError, match=message):
        Rules.from_toml(spark, path)
