"""Breakdowns and comparisons of net spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.functions.money import as_total, safe_divide, total
from hearthledger.functions.months import month_index
from hearthledger.operators.books import Books, has_flow, count_transactions
from hearthledger.operators.classify import EXPENSE, REFUND, REPORTED_FLOWS, SPEND_FLOWS
from hearthledger.operators.rankings import ALL_MONTHS
from hearthledger.operators.skew import rank_within_groups


def compute_net_spend(books: Books) -> DataFrame:
    """Aggregate gross spend, refunds and net spend by category and month.

    Refunds count in the month they occur, not the month of the original purchase.
    """
    return books.category_cells.groupBy(*books.by, "month", "category").agg(
        total("spend", has_flow(EXPENSE)).alias("gross"),
        total("amount", has_flow(REFUND)).alias("refunds"),
        count_transactions(has_flow(REFUND)).alias("refund_count"),
        total("spend").alias("net"),
    )


def compute_unlisted_spend(books: Books) -> DataFrame:
    """Split each month's spend into top-category, other and uncategorised totals."""
    is_uncategorised = F.col("category").isNull()
    window = Window.partitionBy(*books.by).orderBy(
        is_uncategorised, F.desc("overall"), "category"
    )
    is_top_category = F.col("rank") <= books.policy.top_categories
    return (
        books.cells.filter(has_flow(*SPEND_FLOWS))
        .withColumn(
            "overall", F.sum("spend").over(Window.partitionBy(*books.by, "category"))
        )
        .withColumn("rank", F.when(~is_uncategorised, F.dense_rank().over(window)))
        .groupBy(*books.by, "month")
        .agg(
            total("spend", is_top_category).alias("top_spend"),
            total("spend", ~is_top_category).alias("other_spend"),
            total("spend", is_uncategorised).alias("uncategorised_spend"),
            count_transactions(is_uncategorised).alias("uncategorised_rows"),
        )
    )


def spend_rollup(books: Books) -> DataFrame:
    """Roll up net spend, transaction counts and distinct merchants by month, year and overall.

    Each period has a total and breakdowns by category and account. Distinct counts are not
    additive across months, so a merchant counts towards a year or the overall period only in the
    first month it appears in that period. Every metric can then be summed from the monthly rows.
    """
    return books.by_part(_build_spend_rollup)


def _build_spend_rollup(books: Books) -> DataFrame:
    keys = [*books.by, "breakdown", "name"]
    breakdowns = F.map_from_arrays(
        F.lit(["total", "category", "account"]),
        F.array(F.lit(""), F.coalesce("category", F.lit("")), "account_name"),
    )
    year = F.substring("month", 1, 4)
    has_merchant = F.col("merchant").isNotNull()
    sums = [total("spend").alias("spend"), F.sum("txn_count").alias("txn_count")]
    prev_month = F.col("last_month")
    merchant_window = Window.partitionBy(*keys, "merchant").orderBy("month")
    spend = books.spend.withColumn("txn_count", F.lit(1))
    if not books.layout.is_gathered:
        spend = spend.groupBy(
            *books.by, "merchant", "month", "category", "account_name"
        ).agg(*sums)
        spend = spend.repartition(*books.by, "merchant")
    monthly_totals = (
        spend.select("*", F.explode(breakdowns).alias("breakdown", "name"))
        .withColumn("last_month", F.lag("month").over(merchant_window))
        .groupBy(*keys, "month")
        .agg(
            *sums,
            F.count_if(has_merchant & ~prev_month.eqNullSafe(F.col("month"))).alias(
                "in_month"
            ),
            F.count_if(has_merchant & ~prev_month.substr(1, 4).eqNullSafe(year)).alias(
                "new_in_year"
            ),
            F.count_if(has_merchant & prev_month.isNull()).alias("new_overall"),
        )
    )
    merchants_by_period = F.map_from_arrays(
        F.array("month", year, F.lit(ALL_MONTHS)),
        F.array("in_month", "new_in_year", "new_overall"),
    )
    return (
        monthly_totals.select(
            "*", F.explode(merchants_by_period).alias("period", "merchants")
        )
        .groupBy(*books.by, "period", "breakdown", "name")
        .agg(
            total("spend").alias("net_spend"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("merchants").alias("merchants"),
        )
    )


def year_over_year(books: Books) -> DataFrame:
    """Compare category spend in this year's completed months with the same months last year."""
    today = books.policy.today
    years = {f"spend_{year}": str(year) for year in (today.year - 1, today.year)}
    prior, current = (F.col(name) for name in years)
    year = F.substring("month", 1, 4)
    month = F.substring("month", 6, 2).cast("int")
    comparison = (
        books.category_cells.filter(year.isin(*years.values()) & (month < today.month))
        .groupBy(*books.by, "category")
        .agg(
            *(
                total("spend", year == year_str).alias(name)
                for name, year_str in years.items()
            )
        )
        .withColumn("change", as_total(current - prior))
        .withColumn(
            "change_pct", F.when(prior > 0, safe_divide(F.col("change") * 100, prior))
        )
    )
    return rank_within_groups(comparison, books.by, [F.desc("change"), "category"])


def category_spikes(
    books: Books,
    lookback: int = 6,
    min_months: int = 3,
    factor: int = 2,
    min_excess: int = 100,
) -> DataFrame:
    """Find months in which a category's spend is far above its trailing mean.

    The mean covers the preceding ``lookback`` calendar months, skipping those without household
    data and counting zero where only the category has none. A spike is more than ``factor`` times
    that mean and at least ``min_excess`` above it. Both checks compare sums to avoid rounding.
    """
    index = F.col("number")
    month_count = F.col("base_months")
    base_total = F.col("base_total")
    spend_category = F.when(has_flow(*SPEND_FLOWS), F.col("category")).alias("category")
    window = (
        Window.partitionBy(*books.by, "category")
        .orderBy(index)
        .rangeBetween(-lookback, -1)
    )
    baseline_months = F.filter(
        "calendar", lambda month: month.between(index - lookback, index - 1)
    )
    scaled = F.col("total") * month_count
    return (
        books.cells.filter(has_flow(*REPORTED_FLOWS))
        .groupBy(*books.by, spend_category, "month")
        .agg(total("spend").alias("total"))
        .withColumn("number", month_index("month"))
        .withColumn(
            "calendar", F.collect_set(index).over(Window.partitionBy(*books.by))
        )
        .filter(F.col("category").isNotNull())
        .withColumn("base_months", F.size(baseline_months))
        .withColumn("base_total", as_total(F.sum("total").over(window)))
        .filter(month_count >= min_months)
        .filter(
            (scaled > base_total * factor)
            & (scaled >= base_total + month_count * min_excess)
        )
        .select(
            *books.by,
            "category",
            "month",
            "total",
            safe_divide(base_total, month_count).alias("baseline"),
            month_count.cast("bigint").alias("base_months"),
        )
    )
