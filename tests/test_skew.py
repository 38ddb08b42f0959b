"""Tests that compare skew-safe operators with window functions and check their physical plans."""

import random
import statistics
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearthledger import Books, Policy
from hearthledger.operators import cashflow, listings, rulebook, search, skew
from hearthledger.plans import browsing, importing, inputs, reporting
from hearthledger.sources.workspace import temporary_scratch
from tests.support import (
    executed_plan,
    make_df,
    make_ledger,
    make_default_rules,
    collect_rows,
    settings,
    txn,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    positions = rng.sample(range(-5000, 5000), 900)
    values = [
        (rng.choice([0, 0, 1, rng.randrange(99)]), pos, rng.randint(1, 9))
        for pos in positions
    ]
    return spark.createDataFrame(values, "owner int, at bigint, weight int")


@pytest.mark.parametrize("rows_per_slice", [1, 40, 10_000])
def test_with_position_matches_window_row_number(rows, rows_per_slice):
    rows = rows.withColumn("row_seq", F.col("at") * 10_000)
    is_high_weight = F.col("weight") > 6
    expected = F.row_number().over(
        Window.partitionBy("owner").orderBy(is_high_weight, "row_seq")
    )
    actual_df = skew.with_position(rows, ["owner"], [is_high_weight], rows_per_slice)
    assert sorted(collect_rows(actual_df, "at", "position")) == sorted(
        collect_rows(rows, "at", expected)
    )


def test_with_running_total_matches_window_sum(rows):
    expected = F.sum("weight").over(Window.partitionBy("owner").orderBy("at"))
    actual_df = skew.with_running_total(
        rows, ["owner"], F.shiftright("at", 9), "at", "weight", "sum"
    )
    assert sorted(collect_rows(actual_df, "at", "sum")) == sorted(
        collect_rows(rows, "at", expected)
    )


def test_prefilter_broadcasts_keys_only_within_row_limit(rows, monkeypatch):
    keys_df = rows.filter("owner < 2").select("owner")
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 2)
    assert sorted(collect_rows(skew.prefilter_by_keys(rows, keys_df))) == sorted(
        collect_rows(rows.filter("owner < 2"))
    )
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1)
    assert skew.prefilter_by_keys(rows, keys_df) is rows


@pytest.mark.parametrize("bits", [0, 6, 20])
def test_with_previous_matches_window_lag(rows, bits):
    expected = F.lag("weight").over(Window.partitionBy("owner").orderBy("at"))
    bucket_cols = [F.shiftright("at", bits)]
    actual_df = skew.with_previous(
        rows, ["owner"], bucket_cols, ["at"], F.col("weight"), "lag"
    )
    assert sorted(collect_rows(actual_df, "at", "lag")) == sorted(
        collect_rows(rows, "at", expected)
    )


def test_with_lower_median_matches_median_low(rows):
    groups = dict(collect_rows(rows.groupBy("owner").agg(F.collect_list("weight"))))
    histogram_df = rows.groupBy("owner", "weight").agg(
        F.count("*").alias("occurrences")
    )
    medians_df = skew.with_lower_median(histogram_df, ["owner"], "weight", "median")
    assert dict(collect_rows(medians_df, "owner", "median")) == {
        owner: statistics.median_low(weights) for owner, weights in groups.items()
    }


def make_skewed_ledger(spark, num_rows):
    """Build a ledger in which household 1 has 90% of the rows."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id * 100 AS row_seq",
        "if(id % 10 = 0, 2L, 1L) AS household_id",
        "timestamp_ntz '2026-01-01' + make_dt_interval(0, 0, 0, id) AS txn_ts",
        "concat('Shop ', id % 1000) AS merchant",
        "'Goods' AS category",
        "'Card' AS account_name",
        "string(id) AS original_statement",
        "CAST(-1 AS decimal(18,2)) AS amount",
    )


def test_uses_skew_join_when_rules_cannot_be_broadcast(spark):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, NO_BROADCASTS | skew_join_conf):
        books = Books.from_ledger(
            make_skewed_ledger(spark, 100_000), make_default_rules(spark)
        )
        assert "skew=true" in executed_plan(cashflow.monthly_summary(books))


def test_skewed_household_row_numbering_uses_multiple_tasks(spark):
    books = Books.from_ledger(
        make_skewed_ledger(spark, 600_000), make_default_rules(spark)
    )
    expenses_df = listings.expense_list(books).withColumn(
        "task", F.spark_partition_id()
    )
    row_index = F.col("row_seq") / 100
    has_expected_position = F.col("position") == row_index - F.floor(row_index / 10)
    stats_df = expenses_df.filter("household_id = 1").agg(
        F.count_if(has_expected_position), F.count_distinct("task")
    )
    correct_count, task_count = stats_df.first()
    assert correct_count == 540_000
    assert task_count > 2


def test_monthly_summary_scans_ledger_once_without_python_udfs(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = executed_plan(reporting.monthly_summary(spark, sample_dir))
    (scan,) = [line for line in plan.splitlines() if "ledger_rows" in line]
    assert "GreaterThanOrEqual(txn_ts" in scan
    assert "notes" not in scan and "received_at" not in scan
    for forbidden in ("Python", "SinglePartition", "NestedLoop", "Cartesian"):
        assert forbidden not in plan


def test_household_with_many_rules_does_not_rescan_ledger(spark, sample_dir):
    rules = inputs.rules(spark, sample_dir, inputs.DEFAULT_POLICY)
    large_rule_set = [
        {
            "rule_id": -i,
            "household_id": 1,
            "merchant_contains": "a",
            "source_label": "A",
        }
        for i in range(1, rulebook.MANY_RULES + 2)
    ]
    large_rule_set = rules.income_rules.union(
        make_df(spark, "income_rules", large_rule_set)
    )
    books = Books.from_ledger(
        inputs.ledger(spark, sample_dir), replace(rules, income_rules=large_rule_set)
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = executed_plan(cashflow.monthly_summary(books))
    assert plan.count("ledger_rows") == 1


def test_income_list_materializes_only_result_rows(spark, smallest_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with temporary_scratch(spark):
        income_count = reporting.income_list(spark, smallest_dir).count()
        (scratch_dir,) = set(checkpoint_dir.iterdir()) - existing_paths
        assert (
            sum(
                pq.read_metadata(file).num_rows
                for file in scratch_dir.rglob("*.parquet")
            )
            == income_count
        )


@pytest.mark.parametrize("others", [0, 200])
def test_search_without_month_filter_covers_all_stored_years(spark, others):
    ledger_df = make_ledger(spark, txn("2026-01-01", -5), txn("2027-01-01", -7))
    classified_df = Books.from_ledger(
        ledger_df, make_default_rules(spark, policy=Policy(years=(2026, 2027)))
    ).rows
    requests = [
        {
            "request_id": request_id,
            "household_id": 1,
            "request_kind": "search",
            "search_text": text,
        }
        for request_id, text in enumerate([None, *map(str, range(others))])
    ]
    books = Books.from_classified(classified_df, Policy())
    totals_df = search.selection_totals(
        books, make_df(spark, "view_requests", requests)
    )
    assert collect_rows(
        totals_df.filter("matches > 0"), "request_id", "matches", "total"
    ) == [(0, 2, 12)]


def test_page_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "200, Partial" in executed_plan(
        browsing.transaction_search(spark, sample_dir)
    )


def test_latest_export_prunes_csv_text_column(spark, sample_dir):
    assert "csv_text" not in executed_plan(importing.latest_export(spark, sample_dir))
