"""Rank categories, income sources and merchants. Ties are broken by name, ascending."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.functions.money import total, rounded_percent, round_to_dollars
from hearthledger.operators.books import Books, has_flow
from hearthledger.operators.classify import INCOME
from hearthledger.operators.skew import rank_within_groups

ALL_MONTHS = "all"


def _get_category_values(books: Books) -> DataFrame:
    return books.category_cells.withColumnsRenamed(
        {"category": "name", "spend": "value"}
    )


def _get_income_source_values(books: Books) -> DataFrame:
    income = books.cells.filter(has_flow(INCOME))
    return income.withColumnsRenamed({"income_source": "name", "amount": "value"})


def _rank_by_total(
    df: DataFrame, keys: tuple[str, ...], limit: int | None = None
) -> DataFrame:
    totals = df.groupBy(*keys, "name").agg(
        total("value").alias("total"), F.sum("txn_count").alias("txn_count")
    )
    return rank_within_groups(totals, keys, [F.desc("total"), "name"], limit).select(
        *keys, "name", "rank", "total", "txn_count"
    )


def _round_totals(ranking: DataFrame) -> DataFrame:
    return ranking.withColumn("whole_total", round_to_dollars(F.col("total"))).drop(
        "total", "txn_count"
    )


def category_totals(books: Books) -> DataFrame:
    """Return each household's top categories by net spend, without an "other" bucket."""
    return _rank_by_total(
        _get_category_values(books), books.by, books.policy.top_categories
    )


def rank_categories(books: Books) -> DataFrame:
    """Rank all spending categories by total for chart colours and by name for the filter."""
    ranked = _rank_by_total(_get_category_values(books), books.by)
    return rank_within_groups(ranked, books.by, ["name"], name="option_no").select(
        *books.by, "name", "total", "rank", "option_no"
    )


def income_by_source(books: Books) -> DataFrame:
    """Rank all of each household's income sources by total amount."""
    return _rank_by_total(_get_income_source_values(books), books.by)


def rank_monthly_categories(books: Books) -> DataFrame:
    """Rank each month's top categories by exact total, then round to dollars."""
    keys = (*books.by, "month")
    return _round_totals(
        _rank_by_total(_get_category_values(books), keys, books.policy.top_categories)
    )


def rank_monthly_income_sources(books: Books) -> DataFrame:
    """Rank each month's income sources by exact total, then round to dollars."""
    return _round_totals(
        _rank_by_total(_get_income_source_values(books), (*books.by, "month"))
    )


def top_merchants(books: Books) -> DataFrame:
    """Return each household's top merchants per month and overall.

    Each total is also given as a percentage of the period's largest total.
    """
    return books.by_part(_rank_top_merchants)


def _rank_top_merchants(books: Books) -> DataFrame:
    keys = [*books.by, "period"]
    totals = (
        books.spend.filter(F.col("merchant").isNotNull())
        .withColumn("period", F.explode(F.array("month", F.lit(ALL_MONTHS))))
        .groupBy(*keys, "merchant")
        .agg(total("spend").alias("total"))
    )
    max_total = F.max("total").over(Window.partitionBy(*keys))
    return (
        rank_within_groups(
            totals, keys, [F.desc("total"), "merchant"], books.policy.top_merchants
        )
        .withColumn("base", F.when(max_total != 0, max_total).otherwise(1))
        .select(
            *keys,
            "merchant",
            "rank",
            "total",
            round_to_dollars(F.col("total")).alias("whole_total"),
            rounded_percent(F.col("total"), F.col("base")).alias("pct_of_leader"),
        )
    )
