"""Incrementally update the monthly cash-flow table from the bank feed.

New transactions are labelled and added to their household's sums per month, category and flow.
Refunds are resolved on those aggregates, so the first outflow in a category corrects every earlier
month without rescanning historical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.functions.money import TOTAL_TYPE, total
from hearthledger.functions.months import in_years
from hearthledger.operators import classify
from hearthledger.operators.books import Books
from hearthledger.operators.cashflow import monthly_summary
from hearthledger.operators.layout import Layout, apply_by_layout, union_all
from hearthledger.sources.rules import Rules
from hearthledger.streaming.ledger import LEDGER, append_by_layout
from hearthledger.streaming.passes import (
    StateTransaction,
    JobState,
    Table,
    process_stream,
)

SUMS = Table(
    "sums",
    "household_id bigint, month string, category string, flow string, income_source string,"
    f" refundable boolean, amount {TOTAL_TYPE}, row_seq bigint",
    keys=("household_id", "month", "category", "flow", "income_source", "refundable"),
)
MONTHS = Table(
    "months",
    f"household_id bigint, month string, expenses {TOTAL_TYPE}, income {TOTAL_TYPE}, transfers {TOTAL_TYPE}",
    keys=("household_id", "month"),
)
TABLES = (LEDGER, SUMS, MONTHS)


def run(feed: DataFrame, rules: Rules, folder: str, every: str | None = None) -> None:
    """On each pass, upsert the months whose totals changed, regardless of their age."""

    def compute_sums(df: DataFrame, layout: Layout) -> DataFrame:
        return _aggregate_sums(
            classify.label(classify.filter_in_scope(df, rules, layout), rules.policy)
        )

    def build_summary(sums_df: DataFrame, layout: Layout) -> DataFrame:
        return monthly_summary(Books(sums_df, rules.policy, layout=layout))

    def process_batch(batch_df: DataFrame, step: StateTransaction) -> None:
        delta_dfs = [
            compute_sums(df, layout)
            for layout, df in append_by_layout(batch_df, step).items()
        ]
        changed_df = step.write(
            SUMS,
            union_all(_aggregate_sums(step.with_earlier(SUMS, df)) for df in delta_dfs),
        )
        households_df = changed_df.select("household_id")
        join_key = F.struct(*SUMS.keys).alias("key")
        unchanged_df = step.before.read(SUMS, like=households_df).select("*", join_key)
        unchanged_df = unchanged_df.join(
            changed_df.select(join_key), "key", "left_anti"
        ).drop("key")
        monthly_df = apply_by_layout(
            changed_df.unionByName(unchanged_df), build_summary
        )
        existing_df = step.before.read(MONTHS, like=households_df)
        step.write(
            MONTHS, monthly_df.join(existing_df, existing_df.columns, "left_anti")
        )

    is_relevant = in_years("txn_ts", rules.policy.years) & (F.col("amount") != 0)
    process_stream(feed.filter(is_relevant), folder, process_batch, every)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly summary of all rows processed so far."""
    return JobState(spark, folder).read(MONTHS)


def _aggregate_sums(labelled: DataFrame) -> DataFrame:
    agg_exprs = total("amount").alias("amount"), F.min("row_seq").alias("row_seq")
    return labelled.groupBy(*SUMS.keys).agg(*agg_exprs)
