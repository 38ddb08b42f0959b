"""Alert once when a category's monthly outflow first exceeds a multiple of the previous month's.

The triggering row depends on feed order. Households that fit in one task are aggregated there.
Larger households are aggregated per ``row_seq`` block, and each block's running sums are offset by
the totals of earlier blocks and micro-batches. This distributes a skewed category across as many
tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthledger.functions.money import TOTAL_TYPE, as_total, total
from hearthledger.functions.months import day_of, month_of
from hearthledger.operators.layout import (
    DISTRIBUTED_LAYOUT,
    Layout,
    plan_layouts,
    union_all,
)
from hearthledger.operators.skew import lookup, sequence_block
from hearthledger.streaming.ledger import LEDGER, append_first_arrivals
from hearthledger.streaming.passes import (
    StateTransaction,
    JobState,
    Table,
    process_stream,
)

OVERSPEND_FACTOR = 2
MIN_OUTFLOW = 100

_GROUP_KEY = ("household_id", "category", "month")
_METRIC_COLUMNS = ("outflow", "previous_outflow")
_GROUP_KEY_SCHEMA = "household_id bigint, category string, month string"
_METRIC_SCHEMA = f"outflow {TOTAL_TYPE}, previous_outflow {TOTAL_TYPE}"

SUMS = Table("sums", f"{_GROUP_KEY_SCHEMA}, {_METRIC_SCHEMA}", keys=_GROUP_KEY)
ALERTS = Table("alerts", f"{_GROUP_KEY_SCHEMA}, row_seq bigint, {_METRIC_SCHEMA}")
TABLES = (LEDGER, SUMS, ALERTS)


def run(feed_df: DataFrame, folder: str, every: str | None = None) -> None:
    """Run the alert stream. ``row_seq`` must increase across batches; alerts are never updated."""
    process_stream(
        feed_df.filter((F.col("amount") < 0) & F.col("txn_ts").isNotNull()),
        folder,
        _update,
        every,
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts, each with its triggering ``row_seq`` and both running sums at that row."""
    return JobState(spark, folder).read(ALERTS)


def build_monthly_contributions(outflows_df: DataFrame) -> DataFrame:
    """Explode each row into its month's ``outflow`` and the next month's ``previous_outflow``."""
    spend = -F.col("amount")
    txn_date = day_of("txn_ts")
    return outflows_df.withColumn("lag", F.explode(F.lit([0, 1]))).select(
        "household_id",
        "category",
        month_of(F.add_months(txn_date, "lag")).alias("month"),
        "row_seq",
        sequence_block().alias("block"),
        F.when(F.col("lag") == 0, spend).alias("outflow"),
        F.when(F.col("lag") == 1, spend).alias("previous_outflow"),
    )


def compute_running_sums(
    parts: DataFrame, prior_totals_df: DataFrame, layout: Layout = DISTRIBUTED_LAYOUT
) -> DataFrame:
    """Compute both running sums at each outflow, starting from ``prior_totals_df``.

    The distributed layout prunes blocks that cannot trigger an alert.
    """
    prior_totals_df = layout.arrange(prior_totals_df)
    if layout.is_gathered:
        running_window = Window.partitionBy(*_GROUP_KEY).orderBy("row_seq")
        return (
            parts.withColumn("is_own", F.col("outflow").isNotNull())
            .unionByName(prior_totals_df, allowMissingColumns=True)
            .withColumns(
                {
                    name: as_total(F.sum(name).over(running_window))
                    for name in _METRIC_COLUMNS
                }
            )
            .filter("is_own")
            .select(*_GROUP_KEY, "row_seq", *_METRIC_COLUMNS)
        )
    block_totals_df = _sum_outflows(parts, "block").unionByName(
        prior_totals_df, allowMissingColumns=True
    )
    preceding_window = (
        Window.partitionBy(*_GROUP_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offset = F.struct(
        *(
            as_total(F.sum(name).over(preceding_window)).alias(name)
            for name in _METRIC_COLUMNS
        )
    )
    outflow_upper_bound = F.col("start.outflow") + F.col("outflow")
    block_offsets_df = (
        block_totals_df.withColumn("start", block_offset)
        .filter(
            _exceeds_threshold(outflow_upper_bound, F.col("start.previous_outflow"))
        )
        .select(*_GROUP_KEY, "block", "start")
    )
    running_window = Window.partitionBy(*_GROUP_KEY, "block").orderBy("row_seq")
    running_sums = {
        name: F.col("start")[name] + as_total(F.sum(name).over(running_window))
        for name in _METRIC_COLUMNS
    }
    return (
        lookup(parts, block_offsets_df, [*_GROUP_KEY, "block"], "inner")
        .withColumns({"is_own": F.col("outflow").isNotNull(), **running_sums})
        .filter("is_own")
        .select(*_GROUP_KEY, "row_seq", *_METRIC_COLUMNS)
    )


def _update(rows: DataFrame, step: StateTransaction) -> None:
    outflows_df = append_first_arrivals(rows, step).dropna(subset=["category"])
    outflows_df = outflows_df.select(
        "household_id", "category", "txn_ts", "row_seq", "amount"
    )
    contributions = {
        layout: build_monthly_contributions(
            layout.materialise(layout.arrange(outflows_df), "outflows")
        )
        for layout in plan_layouts(outflows_df)
    }
    totals_df = union_all(
        _sum_outflows(step.with_earlier(SUMS, _sum_outflows(df)))
        for df in contributions.values()
    )
    prior_totals_df = step.before.read(
        SUMS, like=step.write(SUMS, totals_df).select(*_GROUP_KEY)
    )
    outflow, previous_outflow = map(F.col, _METRIC_COLUMNS)
    new_alerts_df = union_all(
        compute_running_sums(df, prior_totals_df, layout)
        .filter((previous_outflow > 0) & _exceeds_threshold(outflow, previous_outflow))
        .groupBy(*_GROUP_KEY)
        .agg(F.min(F.struct("row_seq", *_METRIC_COLUMNS)).alias("first"))
        for layout, df in contributions.items()
    ).join(step.before.read(ALERTS), list(_GROUP_KEY), "left_anti")
    step.write(ALERTS, new_alerts_df.select(*_GROUP_KEY, "first.*"))


def _exceeds_threshold(outflow: Column, previous_outflow: Column) -> Column:
    return (outflow >= MIN_OUTFLOW) & (outflow > OVERSPEND_FACTOR * previous_outflow)


def _sum_outflows(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy(*_GROUP_KEY, *keys).agg(
        *(total(name).alias(name) for name in _METRIC_COLUMNS)
    )
