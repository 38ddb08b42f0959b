"""Tests that compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from hearthledger import Books, Policy
from hearthledger.operators import sketches
from hearthledger.plans import insights
from tests.support import (
    run_sql_query,
    connect_database,
    make_ledger,
    collect_rows,
    txn,
)


def test_merchant_reach(spark, awkward_dir):
    exact = connect_database(awkward_dir).sql("""
        SELECT merchant, coalesce(year, 'all'), count(*), count(DISTINCT household_id)
        FROM (SELECT *, strftime(txn_ts, '%Y') AS year FROM ledger_rows)
        WHERE amount < 0 AND merchant IS NOT NULL AND txn_ts IS NOT NULL
        GROUP BY merchant, ROLLUP (year)
        """)
    assert sorted(
        collect_rows(insights.approx_merchant_reach(spark, awkward_dir))
    ) == sorted(exact.fetchall())


def test_reach_counts_distinct_households_across_months(spark):
    ledger_df = spark.range(300_000).selectExpr(
        "id % 100003 AS household_id",
        "make_timestamp_ntz(2026, 1 + int(id % 12), 1, 0, 0, 0) AS txn_ts",
        "'Chain' AS merchant",
        "-1 AS amount",
    )
    for row in sketches.estimate_merchant_reach(
        sketches.build_reach_sketches(ledger_df)
    ).collect():
        assert row.row_count == 300_000
        assert row.household_estimate == pytest.approx(100_003, rel=0.03)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, awkward_dir):
    query = """
        SELECT category, month, list(spend ORDER BY spend) FROM result
        WHERE flow = 'expense' AND category IS NOT NULL GROUP BY 1, 2
    """
    groups = {
        row[:2]: row[2] for row in run_sql_query(awkward_dir, "classify_ledger", query)
    }
    estimates = insights.approx_spend_quantiles(spark, awkward_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        amounts = groups[row.category, row.month]
        assert (row.txn_count, row.smallest, row.largest) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = 1 + 0.005 * len(amounts)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_precision_in_large_group(spark):
    expenses_df = spark.range(1, 400_001, numPartitions=9).selectExpr(
        "'Goods' AS category",
        "'2026-01' AS month",
        "'expense' AS flow",
        "string(NULL) AS income_source",
        "CAST(-9000000000000000.01 - id AS decimal(18,2)) AS amount",
    )
    estimates = sketches.estimate_spend_quantiles(
        Books.from_classified(expenses_df, Policy())
    ).first()
    for name, quantile in sketches.QUANTILES.items():
        rank = estimates[name] - estimates.smallest + 1
        assert rank == int(rank) == pytest.approx(quantile * 400_000, abs=2000)


def test_finds_frequent_merchants_when_long_tail_exceeds_sketch_capacity(spark):
    ledger_df = spark.range(1_000_000, numPartitions=7).selectExpr(
        """CASE WHEN id % 3 = 0 THEN 'Giant' WHEN id % 300 = 1 OR id % 600 = 2 THEN 'Just enough'
                WHEN id % 258 = 5 THEN 'Too few' ELSE string(id) END AS merchant""",
        "-1 AS amount",
    )
    frequent_df = sketches.find_frequent_merchants(ledger_df)
    assert dict(collect_rows(frequent_df, "merchant", "row_estimate")) == pytest.approx(
        {"Giant": 333_334, "Just enough": 5001}, abs=1000
    )
    assert set(collect_rows(frequent_df, "total_rows")) == {(1_000_000,)}


def test_frequent_merchants_ignores_inflows_and_null_merchants(spark):
    assert (
        collect_rows(
            sketches.find_frequent_merchants(
                make_ledger(spark, txn(None, 5), txn(None, -5, None))
            )
        )
        == []
    )
