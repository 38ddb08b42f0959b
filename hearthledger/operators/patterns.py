"""Detect recurring patterns and outliers in a household's transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.functions.money import AMOUNT_TYPE, as_total, safe_divide, total
from hearthledger.functions.months import day_of
from hearthledger.operators.books import Books
from hearthledger.operators.skew import lookup, with_lower_median

# Minimum and maximum gap in days (inclusive) for each cadence.
CADENCES = {"weekly": (6, 8), "fortnightly": (13, 15), "monthly": (27, 34)}


def _aggregate_daily(df: DataFrame, keys: list[str], value_column: str) -> DataFrame:
    """Sum per group and day, adding days elapsed (``gap``) and change in total (``step``)."""
    window = Window.partitionBy(*keys).orderBy("day")
    return (
        df.groupBy(*keys, day_of("txn_ts").alias("day"))
        .agg(total(value_column).alias("total"))
        .withColumns(
            {
                "gap": F.datediff("day", F.lag("day").over(window)),
                "step": F.col("total") - F.lag("total").over(window),
            }
        )
    )


def recurring_charges(
    books: Books, min_charges: int = 4, min_match_percent: int = 75
) -> DataFrame:
    """Find subscriptions and regular bills: merchants whose charge gaps mostly match one cadence.

    A charge is one day's total spend at the merchant. A series stays ``active`` after its last
    charge for twice the cadence's maximum gap.
    """
    keys = [*books.by, "merchant"]

    def match_cadence(name: str, min_gap: int, max_gap: int) -> Column:
        match_count = F.count_if(F.col("gap").between(min_gap, max_gap))
        cadence = F.struct(
            F.lit(name).alias("cadence"), F.lit(2 * max_gap).alias("grace")
        )
        return F.when(match_count * 100 >= F.count("gap") * min_match_percent, cadence)

    return (
        _aggregate_daily(
            books.expenses.filter(F.col("merchant").isNotNull()), keys, "spend"
        )
        .groupBy(*keys)
        .agg(
            F.coalesce(
                *(match_cadence(name, *bounds) for name, bounds in CADENCES.items())
            ).alias("band"),
            F.count("*").alias("charges"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.max_by("total", "day").alias("last_amount"),
            as_total(F.max_by("step", "day")).alias("price_change"),
        )
        .filter((F.col("charges") >= min_charges) & F.col("band").isNotNull())
        .select(
            *keys,
            "band.cadence",
            "charges",
            "first_date",
            "last_date",
            "last_amount",
            "price_change",
            (F.date_add("last_date", F.col("band.grace")) >= books.policy.today).alias(
                "active"
            ),
        )
    )


def income_cadence(
    books: Books, min_paydays: int = 3, overdue_factor: float = 1.5
) -> DataFrame:
    """Compute the payment frequency of each income source.

    A source is ``overdue`` after ``overdue_factor`` times its median gap without a payment.
    """
    keys = [*books.by, "income_source"]
    today = F.lit(books.policy.today)
    return (
        _aggregate_daily(books.income, keys, "amount")
        .filter(F.col("day") <= today)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("paydays"),
            F.median("gap").alias("median_gap"),
            F.max("day").alias("last_date"),
            F.max_by("total", "day").alias("last_amount"),
            F.datediff(today, F.max("day")).cast("bigint").alias("days_since"),
        )
        .filter(F.col("paydays") >= min_paydays)
        .withColumn(
            "overdue", F.col("days_since") > F.col("median_gap") * overdue_factor
        )
    )


def unusual_charges(
    books: Books, min_rows: int = 20, mad_threshold: int = 10
) -> DataFrame:
    """Find outlier purchases per household and category using the median absolute deviation (MAD).

    An outlier is more than ``mad_threshold`` MADs above the median. Both medians are exact. For
    households in the distributed layout, they are computed from a histogram of amounts.
    """
    keys = [*books.by, "category"]
    spend = F.col("spend")
    median = F.col("typical")
    mad = F.col("spread")

    def find_outliers(histogram: DataFrame) -> DataFrame:
        deviations = (
            with_lower_median(histogram, keys, "spend", "typical")
            .filter(F.col("group_size") >= min_rows)
            .withColumn("deviation", F.abs(spend - median).cast(AMOUNT_TYPE))
        )
        stats = with_lower_median(deviations, keys, "deviation", "spread")
        return stats.filter((mad > 0) & (spend > median + mad * mad_threshold))

    def score_outliers(subset: Books) -> DataFrame:
        columns = [*keys, "spend", "typical", "spread"]
        if subset.layout.is_gathered:
            purchases = subset.expenses.filter(F.col("category").isNotNull())
            outliers = find_outliers(purchases.withColumn("occurrences", F.lit(1)))
        else:
            purchases = subset.stored.expenses.filter(F.col("category").isNotNull())
            histogram = purchases.groupBy(*keys, "spend").agg(
                F.count("*").alias("occurrences")
            )
            outlier_amounts = find_outliers(histogram).select(*columns)
            outliers = lookup(purchases, outlier_amounts, [*keys, "spend"], "inner")
        return outliers.select(
            "row_seq", *columns, safe_divide(spend - median, mad).alias("score")
        )

    return books.by_part(score_outliers)
