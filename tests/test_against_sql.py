"""Tests comparing queries that have exact results against their reference SQL in DuckDB."""

import pytest

from hearthledger.operators import rulebook, substrings
from hearthledger.plans import catalogue, sql
from tests.support import assert_same_rows, run_sql_query, collect_rows

QUERIES = {
    name: query
    for name, query in catalogue.discover_queries().items()
    if sql.exists(name)
}


@pytest.mark.parametrize(
    "name",
    [
        "classify_ledger",
        "apply_overrides",
        "income_rule_match",
        "override_audit",
        "override_impact",
        "build_diagnostics",
        "stream_monthly_summary",
    ],
)
def test_query_matches_reference_sql_for_households_with_many_rules(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(rulebook, "MANY_RULES", 5)
    monkeypatch.setattr(substrings, "_FEW_FRAGMENTS", 2)
    assert_same_rows(
        collect_rows(QUERIES[name](spark, awkward_dir)),
        run_sql_query(awkward_dir, name),
    )
