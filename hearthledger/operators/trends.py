"""Monthly time series for spending categories and income sources.

Each series is one row with a month-to-total map, whose size is bounded by the number of calendar
months. Missing months are zero-filled in the map, which avoids joining names to months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.functions.money import as_total, safe_divide, total
from hearthledger.operators.books import Books, has_flow
from hearthledger.operators.classify import REPORTED_FLOWS, SPEND_FLOWS
from hearthledger.operators.skew import rank_within_groups


def _spend_category() -> Column:
    return F.when(has_flow(*SPEND_FLOWS), F.col("category"))


def _build_series(
    books: Books,
    name_col: Column,
    value_col: str,
    every_month: bool,
    limit: int | None = None,
) -> DataFrame:
    """Build one ranked row per non-null ``name_col`` value, with a zero-filled ``by_month`` map.

    The map covers the months in which any series has data or, if ``every_month`` is set, all
    months in the monthly summary.
    """
    has_name = F.col("name").isNotNull()
    month_axis = F.collect_set(F.when(has_name | F.lit(every_month), F.col("month")))
    totals = (
        books.cells.filter(has_flow(*REPORTED_FLOWS))
        .groupBy(*books.by, name_col.alias("name"), "month")
        .agg(total(value_col).alias("total"), F.sum("txn_count").alias("txn_count"))
        .withColumn("axis", month_axis.over(Window.partitionBy(*books.by)))
        .filter(has_name)
        .groupBy(*books.by, "name")
        .agg(
            total("total").alias("total"),
            F.sum("txn_count").alias("txn_count"),
            F.count("*").alias("active_months"),
            F.sort_array(F.any_value("axis")).alias("axis"),
            F.map_from_entries(F.collect_list(F.struct("month", "total"))).alias(
                "observed"
            ),
        )
    )
    zero_filled = F.transform(
        "axis", lambda month: as_total(F.try_element_at("observed", month))
    )
    return (
        rank_within_groups(totals, books.by, [F.desc("total"), "name"], limit)
        .withColumn("by_month", F.map_from_arrays("axis", zero_filled))
        .drop("axis")
    )


def build_category_series(books: Books, every_month: bool = False) -> DataFrame:
    """Build monthly spend series for each household's top categories."""
    return _build_series(
        books, _spend_category(), "spend", every_month, books.policy.top_categories
    )


def build_income_series(books: Books, every_month: bool = False) -> DataFrame:
    """Build a monthly series for each household and income source."""
    return _build_series(books, F.col("income_source"), "amount", every_month)


def _explode_series(series: DataFrame, books: Books, *columns: Column) -> DataFrame:
    series = series.select(*books.by, "name", "by_month", *columns)
    extras = series.columns[len(books.by) + 2 :]
    return series.select(
        *books.by, "name", F.explode("by_month").alias("month", "total"), *extras
    )


def category_by_month(books: Books) -> DataFrame:
    """Return net spend per top category for each month with categorised spend."""
    return _explode_series(build_category_series(books), books)


def income_by_month(books: Books) -> DataFrame:
    """Return income per source for each month with income."""
    return _explode_series(build_income_series(books), books)


def build_category_trend(books: Books) -> DataFrame:
    """Build trend lines for the top categories over all months, flagging those shown by default."""
    return _explode_series(
        build_category_series(books, every_month=True),
        books,
        F.col("rank").alias("series_rank"),
        (F.col("rank") <= books.policy.shown_categories).alias("shown"),
    )


def build_income_trend(books: Books) -> DataFrame:
    """Build a trend line for each income source, with its mean over the months with payments."""
    policy = books.policy
    is_eligible = ~F.col("name").isin(*policy.hidden_sources)
    eligible_rank = F.count_if(is_eligible).over(
        Window.partitionBy(*books.by).orderBy("rank")
    )
    is_pinned = F.col("name").isin(*policy.pinned_sources)
    return _explode_series(
        build_income_series(books, every_month=True),
        books,
        safe_divide(F.col("total"), F.col("active_months")).alias("active_avg"),
        F.col("rank").alias("series_rank"),
        (is_pinned | (is_eligible & (eligible_rank <= policy.shown_sources))).alias(
            "shown"
        ),
    )
