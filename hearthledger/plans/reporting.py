"""Metrics, rankings and trend queries for household reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.operators import cashflow, listings, rankings, spending, trends
from hearthledger.plans import inputs
from hearthledger.plans.inputs import DEFAULT_POLICY
from hearthledger.policy import Policy


def monthly_summary(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return spend, income and incoming transfers per household and month."""
    return inputs.load_monthly_summary(spark, data_dir, policy)


def cashflow_kpis(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute totals, monthly averages and savings rate over completed months."""
    monthly_df = inputs.load_monthly_summary(spark, data_dir, policy)
    return cashflow.compute_headline_metrics(
        monthly_df, inputs.households(spark, data_dir), policy
    )


def monthly_overview(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare monthly income, spend and net cash flow with the household's averages."""
    return cashflow.build_monthly_overview(
        inputs.load_monthly_summary(spark, data_dir, policy), policy
    )


def month_coverage(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the selectable months, the default month and any calendar gaps."""
    return cashflow.compute_month_coverage(
        inputs.load_monthly_summary(spark, data_dir, policy)
    )


def running_cashflow(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute year-to-date totals, cumulative savings and a three-month moving average of spend."""
    return cashflow.running_cashflow(
        inputs.load_monthly_summary(spark, data_dir, policy)
    )


def deficit_streaks(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find consecutive months in which a household's spend exceeded its income."""
    return cashflow.deficit_streaks(
        inputs.load_monthly_summary(spark, data_dir, policy), policy
    )


def category_totals(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each household's top spending categories, net of refunds."""
    return rankings.category_totals(inputs.books(spark, data_dir, policy))


def category_rank(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank all spending categories by amount and by name."""
    return rankings.rank_categories(inputs.books(spark, data_dir, policy))


def income_by_source(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank each household's income sources by total income."""
    return rankings.income_by_source(inputs.books(spark, data_dir, policy))


def month_top_categories(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the top spending categories for each month."""
    return rankings.rank_monthly_categories(inputs.books(spark, data_dir, policy))


def month_income_sources(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank income sources within each month."""
    return rankings.rank_monthly_income_sources(inputs.books(spark, data_dir, policy))


def top_merchants(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the top merchants per month and overall, with spend relative to the largest."""
    return rankings.top_merchants(inputs.books(spark, data_dir, policy))


def category_by_month(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute monthly net spend for each top category."""
    return trends.category_by_month(inputs.books(spark, data_dir, policy))


def income_by_month(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate income by source and month."""
    return trends.income_by_month(inputs.books(spark, data_dir, policy))


def category_trend(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build spending trend lines and flag those shown by default."""
    return trends.build_category_trend(inputs.books(spark, data_dir, policy))


def income_trend(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build income trend lines with their averages and flag those shown by default."""
    return trends.build_income_trend(inputs.books(spark, data_dir, policy))


def expense_list(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List each household's expenses, followed by its refunds."""
    return listings.expense_list(inputs.books(spark, data_dir, policy))


def income_list(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List each household's transactions classified as income, with their sources."""
    return listings.income_list(inputs.books(spark, data_dir, policy))


def refund_netting(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute gross spend, refunds and net spend per category and month."""
    return spending.compute_net_spend(inputs.books(spark, data_dir, policy))


def unlisted_spend(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the monthly spend excluded from the category charts."""
    return spending.compute_unlisted_spend(inputs.books(spark, data_dir, policy))


def spend_rollup(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Roll up net spend per month, per year and overall, in total and by category and account."""
    return spending.spend_rollup(inputs.books(spark, data_dir, policy))


def year_over_year(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare category spend in this year's completed months with the same months last year."""
    return spending.year_over_year(inputs.books(spark, data_dir, policy))
