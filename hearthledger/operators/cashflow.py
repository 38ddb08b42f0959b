"""Monthly cash flow and derived metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.functions.money import TOTAL_TYPE, as_total, safe_divide, total
from hearthledger.functions.months import month_index
from hearthledger.operators.books import Books, has_flow
from hearthledger.operators.classify import INCOME, REPORTED_FLOWS, TRANSFER_IN
from hearthledger.policy import Policy

MONTHLY_METRICS = ("expenses", "income", "transfers")


def monthly_summary(books: Books) -> DataFrame:
    """Aggregate net spend, income and incoming transfers for each month that has any of them."""
    return (
        books.cells.filter(has_flow(*REPORTED_FLOWS))
        .groupBy(*books.by, "month")
        .agg(
            total("spend").alias("expenses"),
            total("amount", has_flow(INCOME)).alias("income"),
            total("amount", has_flow(TRANSFER_IN)).alias("transfers"),
        )
    )


def savings_rate(income: Column, spend: Column) -> Column:
    """Return the percentage of income not spent, or zero if income is not positive."""
    return F.when(income > 0, safe_divide((income - spend) * 100, income)).otherwise(
        0.0
    )


def _is_completed_month(policy: Policy) -> Column:
    return F.col("month") != policy.current_month


def _net_cashflow() -> Column:
    return as_total(F.col("income") - F.col("expenses"))


def compute_headline_metrics(
    monthly: DataFrame, households: DataFrame, policy: Policy
) -> DataFrame:
    """Compute totals, monthly averages and savings rate per household over completed months.

    The current month is excluded because a partial month would lower the averages.
    """
    totals = (
        monthly.filter(_is_completed_month(policy))
        .groupBy("household_id")
        .agg(
            F.count("*").alias("months"),
            total("income").alias("income"),
            total("expenses").alias("expenses"),
        )
    )
    month_count = F.coalesce("months", F.lit(0))
    income = as_total(F.col("income"))
    spend = as_total(F.col("expenses"))
    divisor = F.greatest(month_count, F.lit(1))
    return households.join(totals, "household_id", "left").select(
        "household_id",
        month_count.alias("months"),
        income.alias("total_income"),
        spend.alias("total_spend"),
        _net_cashflow().alias("net"),
        safe_divide(income, divisor).alias("avg_income"),
        safe_divide(spend, divisor).alias("avg_spend"),
        safe_divide(_net_cashflow(), divisor).alias("avg_net"),
        savings_rate(income, spend).alias("savings_rate"),
    )


def build_monthly_overview(monthly: DataFrame, policy: Policy) -> DataFrame:
    """Return monthly income, spend and net cash flow, with averages over completed months."""
    household_window = Window.partitionBy("household_id")
    is_completed = _is_completed_month(policy)
    divisor = F.greatest(F.count_if(is_completed).over(household_window), F.lit(1))

    def average(metric: str) -> Column:
        return safe_divide(
            as_total(F.sum(F.when(is_completed, F.col(metric))).over(household_window)),
            divisor,
        )

    return monthly.select(
        "household_id",
        "month",
        "income",
        "expenses",
        _net_cashflow().alias("net"),
        (_net_cashflow() >= 0).alias("surplus"),
        is_completed.alias("completed"),
        average("income").alias("avg_income"),
        average("expenses").alias("avg_spend"),
    )


def compute_month_coverage(monthly: DataFrame) -> DataFrame:
    """List the selectable months and the gap before each, marking the latest as the default."""
    month_window = Window.partitionBy("household_id").orderBy("month")
    gap = month_index("month") - F.lag(month_index("month")).over(month_window) - 1
    return monthly.select(
        "household_id",
        "month",
        F.row_number().over(month_window).cast("bigint").alias("position"),
        F.lead("month").over(month_window).isNull().alias("is_default"),
        F.coalesce(gap, F.lit(0)).cast("bigint").alias("gap_before"),
    )


def running_cashflow(monthly: DataFrame) -> DataFrame:
    """Compute year-to-date totals, cumulative savings and short-term spend trends.

    Window frames span calendar months rather than rows, so missing months never extend a frame.
    """
    monthly = monthly.withColumn("number", month_index("month"))
    month_window = Window.partitionBy("household_id").orderBy("number")
    ytd_window = Window.partitionBy("household_id", F.substring("month", 1, 4)).orderBy(
        "number"
    )
    rolling_3m = month_window.rangeBetween(-2, 0)
    prev_month_spend = F.max("expenses").over(month_window.rangeBetween(-1, -1))
    return monthly.select(
        "household_id",
        "month",
        _net_cashflow().alias("net"),
        as_total(F.sum("income").over(ytd_window)).alias("ytd_income"),
        as_total(F.sum("expenses").over(ytd_window)).alias("ytd_spend"),
        as_total(F.sum(_net_cashflow()).over(month_window)).alias("cumulative_net"),
        safe_divide(
            F.sum("expenses").over(rolling_3m), F.count("*").over(rolling_3m)
        ).alias("avg_spend_3m"),
        (F.col("expenses") - prev_month_spend).cast(TOTAL_TYPE).alias("spend_change"),
    )


def deficit_streaks(monthly: DataFrame, policy: Policy) -> DataFrame:
    """Find runs of consecutive completed months in which a household's spend exceeded its income."""
    month_window = Window.partitionBy("household_id").orderBy("month")
    return (
        monthly.filter(_is_completed_month(policy) & (_net_cashflow() < 0))
        .withColumn("streak", month_index("month") - F.row_number().over(month_window))
        .groupBy("household_id", "streak")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").alias("months"),
            as_total(-F.sum(_net_cashflow())).alias("shortfall"),
            F.min_by("month", F.struct(_net_cashflow(), "month")).alias("worst_month"),
        )
        .drop("streak")
    )
