"""Partitioning tests: small households are shuffled once, and large ones give the same results."""

import re

import pytest
from pyspark.sql import functions as F

from hearthledger.jobs import classified
from hearthledger.operators import layout
from hearthledger.plans import catalogue, publishing
from tests.support import make_ledger, make_default_rules, collect_rows, settings, txn

DETAIL_COLUMNS = {
    "txn_ts",
    "merchant",
    "month",
    "category",
    "row_seq",
    "day",
    "_offset",
}

# Columns that each query must not use as shuffle keys for small households.
FORBIDDEN_SHUFFLE_KEYS = {
    "report_publish": DETAIL_COLUMNS,
    "site_publish": DETAIL_COLUMNS,
    "spend_rollup": DETAIL_COLUMNS,
    "stream_overspend_alerts": DETAIL_COLUMNS,
    "stream_monthly_summary": DETAIL_COLUMNS,
    "missed_transfers": {"txn_ts", "merchant"},
    "selection_totals": {"txn_ts", "category", "month_key"},
    "expense_list": DETAIL_COLUMNS,
    "transaction_search": {"txn_ts", "category", "month_key"},
    "classify_ledger": DETAIL_COLUMNS,
    "restated_months": DETAIL_COLUMNS,
    "stream_dedup": DETAIL_COLUMNS,
    "money_reconciliation": DETAIL_COLUMNS,
    "refund_matching": {"txn_ts", "category"},
    "stream_feed_outages": DETAIL_COLUMNS,
    "category_spikes": DETAIL_COLUMNS,
    "unusual_charges": DETAIL_COLUMNS,
    "top_merchants": DETAIL_COLUMNS,
    "category_by_month": DETAIL_COLUMNS,
}


@pytest.fixture
def shuffle_keys(spark, monkeypatch):
    """Collect the shuffle keys of every DataFrame written during a test."""
    keys, dataframe_cls = set(), type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def spy_write(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for columns in re.findall(r"Exchange hashpartitioning(.*)", plan):
            keys.update(re.findall(r"(\w+)#\d", columns))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(spy_write))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield keys


@pytest.mark.parametrize("name", FORBIDDEN_SHUFFLE_KEYS)
def test_small_households_are_not_reshuffled(spark, smallest_dir, shuffle_keys, name):
    assert catalogue.discover_queries()[name](spark, smallest_dir).write
    assert "household_id" in shuffle_keys
    assert not shuffle_keys & FORBIDDEN_SHUFFLE_KEYS[name]


@pytest.mark.parametrize("size", [1000, 4000])
def test_partition_count_scales_with_rows_excluding_large_households(spark, size):
    df = spark.range(size).selectExpr("if(id % 2 = 0, id, null) AS household_id")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "25k"}):
        small_layout, large_layout = layout.plan_layouts(df)
    assert (small_layout.partitions, large_layout.partitions) == (size // 200, None)
    assert small_layout.arrange(df).agg(F.count("household_id")).first()[0] == size // 2
    assert collect_rows(large_layout.arrange(df)) == [(None,)] * (size // 2)


def test_publish_compresses_output_and_leaves_catalog_unchanged(
    spark, smallest_dir, tmp_path
):
    tables = spark.catalog.listTables()
    publishing.report_publish(spark, smallest_dir, output=str(tmp_path))
    assert {path.suffix for path in tmp_path.rglob("part-*")} == {".gz"}
    assert spark.catalog.listTables() == tables


def test_backfill_diff_does_not_shuffle_by_detail_columns(
    spark, shuffle_keys, tmp_path
):
    ledger = make_ledger(spark, txn("2026-01-01", -5), txn("2026-01-02", -6, "Other"))
    override = {"merchants": ["Shop"], "from_category": "Goods", "to_category": "Gifts"}
    classified.write(ledger, make_default_rules(spark), tmp_path)
    updated_rules = make_default_rules(
        spark, [{"override_id": 1, "household_id": 1, **override}]
    )
    changes = classified.backfill(ledger, updated_rules, tmp_path)
    assert collect_rows(changes, "row_seq", "new_category") == [(1, "Gifts")]
    assert not shuffle_keys & DETAIL_COLUMNS
