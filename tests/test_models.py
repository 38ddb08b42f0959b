"""Tests for the ML models on held-out data and on cases with known results."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from hearthledger import Books
from hearthledger.models import categories, forecast, income_rules, segments
from hearthledger.plans import inputs, learning
from hearthledger.sources.store import VersionedStore
from tests.support import (
    run_sql_query,
    make_ledger,
    make_default_rules,
    collect_rows,
    txn,
)

APRIL = datetime(2026, 4, 1)


def most_frequent(counts):
    return min(counts, key=lambda name: (-counts[name], name))


def test_category_accuracy_meets_merchant_baseline(spark, sample_dir, tmp_path):
    query = "SELECT row_seq, txn_ts, merchant, category FROM result WHERE amount < 0"
    by_merchant = defaultdict(Counter)
    category_counts = Counter()
    held_out = {}
    for row_seq, txn_ts, merchant, category in run_sql_query(
        sample_dir, "ledger_dedup", query
    ):
        if category is not None and txn_ts is not None and txn_ts < APRIL:
            by_merchant[merchant][category] += 1
            category_counts[category] += 1
        else:
            held_out[row_seq] = merchant
    by_merchant.pop(None, None)

    predictions = learning.category_prediction(
        spark, sample_dir, output=tmp_path
    ).collect()
    assert sorted(row.row_seq for row in predictions) == sorted(held_out)
    assert all(
        row.predicted in category_counts and 0 <= row.confidence <= 1
        for row in predictions
    )
    labeled = [row for row in predictions if row.category is not None]
    accuracy = fmean(row.predicted == row.category for row in labeled)
    baseline = fmean(
        most_frequent(by_merchant.get(held_out[row.row_seq], category_counts))
        == row.category
        for row in labeled
    )
    assert accuracy >= baseline
    stored_metrics = VersionedStore(spark, tmp_path).latest("accuracy").first()
    assert tuple(stored_metrics) == pytest.approx((len(labeled), accuracy, baseline))


def test_saved_model_scores_unseen_and_missing_text(spark, tmp_path):
    training_rows = [
        txn("2026-01-01", -n, f"{name} Pharmacy", "Health")
        for n, name in enumerate("ABC", 1)
    ]
    training_rows += [txn("2026-01-01", -n, "Grocer", "Food") for n in range(1, 6)]
    categories.train_and_score(make_ledger(spark, *training_rows), APRIL, tmp_path)
    unseen_df = make_ledger(
        spark, *(txn(None, -1, name, None) for name in ("NEW PHARMACY", None, "", "?"))
    )
    scored_df = categories.score(
        unseen_df, categories.load_model(spark, tmp_path)
    ).orderBy("row_seq")
    assert [row.predicted for row in scored_df.collect()] == [
        "Health",
        "Food",
        "Food",
        "Food",
    ]


def test_no_predictions_without_training_data(spark, tmp_path):
    assert categories.train_and_score(
        make_ledger(spark, txn("2026-04-01", -1)), APRIL, tmp_path
    ).isEmpty()


def test_forecast_error_is_within_tolerance_of_mean_baseline(
    spark, sample_dir, tmp_path
):
    query = """
        SELECT household_id, count(*) FILTER (month < '2026-06') AS months,
               avg(expenses) FILTER (month < '2026-06'), max(expenses) FILTER (month = '2026-06')
        FROM result GROUP BY 1 HAVING months >= 3
    """
    expected = {
        row[0]: row[1:] for row in run_sql_query(sample_dir, "monthly_summary", query)
    }
    forecasts = learning.spend_forecast(spark, sample_dir, output=tmp_path).collect()
    assert len(forecasts) == len(expected)
    for row in forecasts:
        assert (
            row.training_months,
            pytest.approx(row.baseline),
            row.actual,
        ) == expected[row.household_id]
        assert math.isfinite(row.forecast)
    eval_rows = [row for row in forecasts if row.actual is not None]

    def median_abs_error(column):
        return median(abs(row[column] - float(row.actual)) for row in eval_rows)

    assert median_abs_error("forecast") <= 1.25 * median_abs_error("baseline")
    stored_metrics = VersionedStore(spark, tmp_path).latest("errors").first()
    assert stored_metrics == pytest.approx(
        (len(eval_rows), median_abs_error("forecast"), median_abs_error("baseline")),
        rel=0.1,
    )


def test_forecast_does_not_leak_target_month(spark, awkward_dir):
    monthly_df = inputs.load_monthly_summary(spark, awkward_dir, inputs.DEFAULT_POLICY)
    with_target, without_target = (
        dict(
            collect_rows(
                forecast.forecast_spend(history_df, "2026-06"),
                "household_id",
                "forecast",
            )
        )
        for history_df in (monthly_df, monthly_df.filter("month < '2026-06'"))
    )
    assert with_target == pytest.approx(without_target)


def test_households_are_assigned_to_nearest_centroid(spark, sample_dir):
    query = """
        SELECT household_id, category, sum(spend) FROM result
        WHERE flow = 'expense' AND category IS NOT NULL GROUP BY 1, 2
    """
    spend = run_sql_query(sample_dir, "classify_ledger", query)
    category_totals = Counter()
    for _, category, amount in spend:
        category_totals[category] += amount
    top_categories = sorted(
        category_totals, key=lambda name: (-category_totals[name], name)
    )[:15]
    spend_vectors = defaultdict(lambda: np.zeros(16))
    for household_id, category, amount in spend:
        spend_vectors[household_id][
            top_categories.index(category) if category in top_categories else 15
        ] += float(amount)

    result = learning.household_segments(spark, sample_dir).collect()
    assert sorted(row.household_id for row in result) == sorted(spend_vectors)
    profiles = np.array(
        [spend_vectors[row.household_id] / float(row.total_spend) for row in result]
    )
    labels = np.array([row.segment for row in result])
    assert set(labels) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(1, 6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert [row.distance for row in result] == pytest.approx(
        distances[range(len(result)), labels - 1]
    )
    assert np.mean(distances.argmin(axis=1) == labels - 1) >= 0.95


def test_equal_profiles_share_a_segment(spark):
    amounts = {1: ("0.10", "0.20"), 2: ("0.70", "1.40"), 3: ("5", "5")}
    rows = [
        txn("2026-01-01", f"-{amount}", category, category, household_id=household_id)
        for household_id, pair in amounts.items()
        for category, amount in zip("AB", pair)
    ]
    segments_df = segments.segment_households(
        Books.from_ledger(make_ledger(spark, *rows), make_default_rules(spark))
    )
    assignments = dict(collect_rows(segments_df, "household_id", "segment"))
    assert assignments[1] == assignments[2] and {assignments[1], assignments[3]} == {
        1,
        2,
    }


def test_no_empty_segments_when_kmeans_finds_one_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        KMeansModel, "transform", lambda _, df: df.withColumn("cluster", F.lit(0))
    )
    rows = [
        txn("2026-01-01", -1, "A", "A", household_id=household_id)
        for household_id in range(1, 5)
    ]
    rows += [
        txn("2026-01-01", -household_id, "B", "B", household_id=household_id)
        for household_id in range(1, 5)
    ]
    books = Books.from_ledger(make_ledger(spark, *rows), make_default_rules(spark))
    assignments = collect_rows(
        segments.segment_households(books, segments=3), "segment"
    )
    assert sorted(assignments) == [(1,), (1,), (2,), (3,)]


def test_recovers_held_out_income_rules(spark, sample_dir):
    ledger_df = inputs.ledger(spark, sample_dir)
    rules = inputs.rules(spark, sample_dir, inputs.DEFAULT_POLICY)
    is_held_out = F.col("household_id") % 3 == 0
    payers_df = (
        Books.from_ledger(ledger_df, rules)
        .inflows.filter(
            is_held_out & (F.col("flow") == "income") & F.col("rule_label").isNotNull()
        )
        .filter(F.col("category") != "Transfer")
        .groupBy("household_id", "merchant")
        .agg(
            F.count_distinct("month").alias("months"),
            F.mode("rule_label").alias("label"),
        )
        .filter("months >= 6")
    )
    true_labels = {row[:2]: row.label for row in payers_df.collect()}
    training_rules = replace(
        rules, income_rules=rules.income_rules.filter(~is_held_out)
    )
    proposals = income_rules.discover_income_rules(
        Books.from_ledger(ledger_df, training_rules)
    ).collect()
    recovered = [
        row
        for row in proposals
        if (row.household_id, row.merchant_exact) in true_labels
    ]
    assert len(recovered) >= 0.8 * len(true_labels) > 0
    scored = [row for row in recovered if row.confidence is not None]
    label_matches = [
        row.source_label.split()[0]
        == true_labels[row.household_id, row.merchant_exact].split()[0]
        for row in scored
    ]
    assert fmean(label_matches) >= 0.8
    low_value_proposals = [row for row in proposals if row.total < 20 * row.deposits]
    assert low_value_proposals and not any(
        row.source_label.startswith("Paycheck") for row in low_value_proposals
    )


def test_proposed_statement_substring_uniquely_identifies_payer(spark):
    def make_monthly_deposits(merchant, statement, household_id=1, months=(1, 2, 3)):
        fields = {"household_id": household_id, "original_statement": statement}
        return [
            txn(f"2026-{month:02}-01", 900, merchant, None, **fields)
            for month in months
        ]

    rows = make_monthly_deposits("Mill", "WAGE 4711") + make_monthly_deposits(
        "Works", "WAGE 947110"
    )
    rows += make_monthly_deposits(
        "Aunt", None, months=(1, 6, 12)
    ) + make_monthly_deposits(None, "CASH")
    rows += [
        row
        for household_id in (2, 3, 4)
        for row in make_monthly_deposits(f"Firm {household_id}", "WAGE", household_id)
    ]
    existing_rules = [
        {
            "rule_id": household_id,
            "household_id": household_id,
            "merchant_contains": "Firm",
            "source_label": "Pay",
        }
        for household_id in (2, 3, 4)
    ]
    books = Books.from_ledger(
        make_ledger(spark, *rows),
        make_default_rules(spark, income_rules=existing_rules),
    )
    proposals_df = income_rules.discover_income_rules(books)
    assert sorted(
        collect_rows(
            proposals_df, "merchant_exact", "statement_contains", "source_label"
        )
    ) == [
        ("Mill", None, "Pay"),
        ("Works", ["947110"], "Pay"),
    ]
