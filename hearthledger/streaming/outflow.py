"""Aggregate each account's outflow over sliding four-week windows that start on Mondays.

There is no watermark, so late-arriving rows are always counted. Each pass upserts only the
affected windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.functions.money import AMOUNT_TYPE, TOTAL_TYPE, total
from hearthledger.functions.months import day_of
from hearthledger.streaming.ledger import LEDGER, append_first_arrivals
from hearthledger.streaming.passes import (
    StateTransaction,
    JobState,
    Table,
    process_stream,
)

WINDOW_WEEKS = 4

WINDOWS = Table(
    "windows",
    "household_id bigint, account_name string, window_start date, txn_count bigint,"
    f" outflow {TOTAL_TYPE}, largest {AMOUNT_TYPE}",
    keys=("household_id", "account_name", "window_start"),
)
TABLES = (LEDGER, WINDOWS)


def run(feed: DataFrame, folder: str, every: str | None = None) -> None:
    """Deduplicate outflows, regardless of arrival order, and update the window totals."""
    outflows_df = feed.filter(F.col("amount") < 0).dropna(
        subset=["txn_ts", "account_name"]
    )
    process_stream(outflows_df, folder, _update, every)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the totals for every window with an outflow, including incomplete windows."""
    return JobState(spark, folder).read(WINDOWS)


def _update(rows: DataFrame, step: StateTransaction) -> None:
    txn_date = day_of("txn_ts")
    outflow = -F.col("amount")
    week_start = F.date_sub(txn_date, F.weekday(txn_date))
    window_cols = {
        "window_start": week_start,
        "txn_count": F.lit(1),
        "outflow": outflow,
        "largest": outflow,
    }
    weekly_df = _aggregate_windows(
        append_first_arrivals(rows, step).withColumns(window_cols)
    )
    window_starts = F.array(
        *(F.date_sub("window_start", 7 * week) for week in range(WINDOW_WEEKS))
    )
    delta_df = weekly_df.withColumn("window_start", F.explode(window_starts))
    step.write(WINDOWS, _aggregate_windows(step.with_earlier(WINDOWS, delta_df)))


def _aggregate_windows(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*WINDOWS.keys).agg(
        F.sum("txn_count").alias("txn_count"),
        total("outflow").alias("outflow"),
        F.max("largest").alias("largest"),
    )
