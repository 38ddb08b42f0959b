"""Approximate aggregations across all households, using bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.money import AMOUNT_TYPE, to_cents
from hearthledger.functions.months import month_of
from hearthledger.operators.books import Books
from hearthledger.operators.rankings import ALL_MONTHS

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_SKETCH_GROUPS = 256


def build_reach_sketches(ledger: DataFrame, precision: int = 14) -> DataFrame:
    """Build one HyperLogLog sketch of paying households per merchant and month.

    At the default precision, a sketch uses at most 16 KiB and has a standard error of 0.8%.
    """
    has_required_fields = F.col("merchant").isNotNull() & F.col("txn_ts").isNotNull()
    return (
        ledger.filter((F.col("amount") < 0) & has_required_fields)
        .groupBy("merchant", month_of("txn_ts").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("household_id", precision).alias("households"),
        )
    )


def estimate_merchant_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each merchant's distinct household count per year and overall.

    To cover a different date range, filter ``sketches`` by month first.
    """
    periods = F.array(F.substring_index("month", "-", 1), F.lit(ALL_MONTHS))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("merchant", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("households")).alias(
                "household_estimate"
            ),
        )
    )


def estimate_spend_quantiles(books: Books, sketch_size: int = 4096) -> DataFrame:
    """Estimate purchase amount quantiles per category and month from KLL sketches of integer cents.

    Every estimate is an observed amount. At the default sketch size, the rank error is under 0.1%.
    """
    estimates = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit(list(QUANTILES.values()))
    )
    quantile_columns = {
        name: (estimates[index].cast("decimal(18,0)") / 100).cast(AMOUNT_TYPE)
        for index, name in enumerate(QUANTILES)
    }
    return (
        books.expenses.filter(F.col("category").isNotNull())
        .groupBy("category", "month")
        .agg(
            F.count("*").alias("txn_count"),
            F.min("spend").alias("smallest"),
            F.max("spend").alias("largest"),
            F.kll_sketch_agg_bigint(to_cents(F.col("spend")), sketch_size).alias(
                "sketch"
            ),
        )
        .withColumns(quantile_columns)
        .drop("sketch")
    )


def find_frequent_merchants(
    ledger: DataFrame, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find all merchants that appear in at least a ``min_support`` fraction of outflows.

    No merchant below ``min_support - tolerance`` is returned. Frequent-items sketches are merged in
    two stages, so no single task receives the long tail of merchants or one sketch per input task.
    """
    # The count error is at most 3.5 / num_counters of all rows, which is under half the tolerance.
    num_counters = math.ceil(8 / tolerance)
    top_k = math.ceil(1 / (min_support - tolerance))
    outflows = ledger.filter((F.col("amount") < 0) & F.col("merchant").isNotNull())
    partial_sketches = outflows.groupBy(F.spark_partition_id() % _SKETCH_GROUPS).agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(merchant, {num_counters})").alias("sketch"),
    )
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    return (
        merged_sketch.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_rows"
        )
        .toDF("merchant", "row_estimate", "total_rows")
        .filter(
            F.col("row_estimate") >= F.col("total_rows") * (min_support - tolerance / 2)
        )
    )
