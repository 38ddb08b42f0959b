"""Deduplicate the bank feed and append it to the stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.functions.months import month_of
from hearthledger.operators.dedup import aggregate_by_transaction
from hearthledger.operators.layout import (
    Layout,
    apply_by_layout,
    plan_layouts,
    union_all,
)
from hearthledger.sources.tables import COLUMNS, schema_of
from hearthledger.streaming.passes import (
    StateTransaction,
    JobState,
    Table,
    process_stream,
)

LEDGER = Table("ledger", f"{schema_of('ledger_rows')}, month string", by_month=True)
TABLES = (LEDGER,)


def run(feed: DataFrame, folder: str, every: str | None = None) -> None:
    """Store each transaction's first arrival, unclassified, as later rows can change its flow."""
    process_stream(feed, folder, append_first_arrivals, every)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored ledger."""
    return JobState(spark, folder).read(LEDGER).select(*COLUMNS["ledger_rows"])


def append_first_arrivals(rows: DataFrame, step: StateTransaction) -> DataFrame:
    """Append and return the row with the lowest ``row_seq`` for each new transaction.

    Duplicates are dropped however late they arrive. Only month partitions in ``rows`` are scanned.
    """
    new_df = apply_by_layout(
        _union_with_existing(rows, step), lambda df, _: _get_new_transactions(df)
    )
    return step.write(LEDGER, new_df, rebalance=False)


def append_by_layout(
    rows: DataFrame, step: StateTransaction
) -> dict[Layout, DataFrame]:
    """Append like :func:`append_first_arrivals`, and return the new rows keyed by layout.

    Intended for jobs that process each household's full rows downstream. Co-located rows are
    materialised and read back, which costs less I/O than a second shuffle.
    """
    rows = _union_with_existing(rows, step)
    colocated_layout, *other_layouts = plan_layouts(rows)
    colocated_df = _get_new_transactions(
        colocated_layout.materialise(colocated_layout.arrange(rows), "arrivals")
    )
    distributed_dfs = [
        _get_new_transactions(layout.arrange(rows)) for layout in other_layouts
    ]
    written_df = step.write(
        LEDGER, union_all([colocated_df, *distributed_dfs]), rebalance=False
    )
    return {
        colocated_layout: colocated_df,
        **{layout: layout.arrange(written_df) for layout in other_layouts},
    }


def _union_with_existing(rows: DataFrame, step: StateTransaction) -> DataFrame:
    existing_df = step.before.read(
        LEDGER, like=rows.select(month_of("txn_ts").alias("month"))
    )
    existing_df = existing_df.drop("month").withColumn("known", F.lit(True))
    return rows.unionByName(existing_df, allowMissingColumns=True)


def _get_new_transactions(rows: DataFrame) -> DataFrame:
    first_arrival = F.min(F.struct("row_seq", "category", "received_at")).alias("first")
    return (
        aggregate_by_transaction(rows, first_arrival, F.bool_or("known").alias("known"))
        .filter(F.col("known").isNull())
        .select("*", "first.*", month_of("txn_ts").alias("month"))
        .drop("first", "known")
    )
