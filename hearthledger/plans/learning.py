"""Machine learning queries over the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.models import categories, forecast, income_rules, segments
from hearthledger.plans import inputs
from hearthledger.plans.inputs import DEFAULT_POLICY
from hearthledger.policy import Policy
from hearthledger.sources.workspace import new_scratch_path


def category_prediction(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Predict categories for outflows that are uncategorised or from last quarter onwards."""
    output = output or new_scratch_path(spark, "category-model")
    ledger = inputs.ledger(spark, data_dir)
    return categories.train_and_score(ledger, policy.previous_quarter_start, output)


def spend_forecast(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Backtest each household's spend forecast against actuals for the last completed month."""
    output = output or new_scratch_path(spark, "forecast")
    monthly = inputs.load_monthly_summary(spark, data_dir, policy)
    return forecast.backtest_forecast(monthly, policy.previous_month, output)


def household_segments(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Cluster households into five segments by spending profile."""
    return segments.segment_households(inputs.books(spark, data_dir, policy))


def income_rule_discovery(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Suggest income rules for recurring deposits that match no existing rule."""
    return income_rules.discover_income_rules(inputs.books(spark, data_dir, policy))
