"""Detect feed outages per household, such as those caused by an expired bank session.

Every household has one open gap, starting at its latest delivery. The next delivery closes the gap,
which is kept as an outage if it exceeds the threshold. Open gaps are measured against the latest
delivery across the whole feed, so no timers are needed and replays are deterministic.

An outage always spans more than a day, so deliveries are aggregated daily. This bounds each
household's activity state to one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthledger.functions.months import day_of, to_epoch_micros
from hearthledger.operators.layout import apply_by_layout
from hearthledger.streaming.passes import (
    StateTransaction,
    JobState,
    Table,
    process_stream,
)

# Durations are in microseconds.
MICROS_PER_HOUR = 3_600_000_000
OUTAGE_THRESHOLD_MICROS = 168 * MICROS_PER_HOUR

DAILY_ACTIVITY = Table(
    "days",
    "household_id bigint, day date, first_at timestamp_ntz, first_rows bigint,"
    " last_at timestamp_ntz",
    keys=("household_id", "day"),
)
OUTAGES = Table(
    "silences",
    "household_id bigint, silences"
    " array<struct<silent_since:timestamp_ntz, resumed_at:timestamp_ntz, backlog_rows:bigint>>",
    keys=("household_id",),
)
TABLES = (DAILY_ACTIVITY, OUTAGES)


def run(feed: DataFrame, folder: str, every: str | None = None) -> None:
    """Monitor the feed for outages. Deliveries may span batches and be read out of order."""
    process_stream(feed.select("household_id", "received_at"), folder, _update, every)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return all outages. Ongoing outages have a null ``resumed_at``."""
    gaps_df = (
        JobState(spark, folder)
        .read(OUTAGES)
        .select("household_id", F.inline("silences"))
    )
    max_received_at = gaps_df.select(F.max("silent_since")).scalar()
    duration = _outage_duration(F.coalesce("resumed_at", max_received_at))
    return gaps_df.filter(duration > OUTAGE_THRESHOLD_MICROS).select(
        "household_id",
        "silent_since",
        "resumed_at",
        F.call_function("div", duration, F.lit(MICROS_PER_HOUR)).alias("silent_hours"),
        "backlog_rows",
    )


def _update(rows: DataFrame, step: StateTransaction) -> None:
    received_at = F.col("received_at")
    activity_cols = {
        "day": day_of("received_at"),
        "first_at": received_at,
        "first_rows": F.lit(1),
        "last_at": received_at,
    }
    aggregated_df = apply_by_layout(
        rows,
        lambda df, _: _aggregate_daily(
            step.with_earlier(
                DAILY_ACTIVITY, _aggregate_daily(df.withColumns(activity_cols))
            )
        ),
    )
    changed_df = step.write(DAILY_ACTIVITY, aggregated_df)
    existing_df = step.before.read(
        DAILY_ACTIVITY, like=changed_df.select("household_id")
    )
    days = changed_df.unionByName(
        existing_df.join(changed_df, list(DAILY_ACTIVITY.keys), "left_anti")
    )
    step.write(OUTAGES, apply_by_layout(days, lambda df, _: _detect_outages(df)))


def _detect_outages(days: DataFrame) -> DataFrame:
    household_window = Window.partitionBy("household_id").orderBy("day")
    gap_cols = {
        "silent_since": F.col("last_at"),
        "resumed_at": F.lead("first_at").over(household_window),
        "backlog_rows": F.lead("first_rows", default=0).over(household_window),
    }
    resumed_at = F.col("resumed_at")
    return (
        days.withColumns(gap_cols)
        .filter(
            resumed_at.isNull()
            | (_outage_duration(resumed_at) > OUTAGE_THRESHOLD_MICROS)
        )
        .groupBy("household_id")
        .agg(F.sort_array(F.collect_list(F.struct(*gap_cols))).alias("silences"))
    )


def _aggregate_daily(deliveries_df: DataFrame) -> DataFrame:
    last_at = F.max("last_at").alias("last_at")
    first_rows = F.min_by("rows", "first_at").alias("first_rows")
    return (
        deliveries_df.groupBy(*DAILY_ACTIVITY.keys, "first_at")
        .agg(F.sum("first_rows").alias("rows"), last_at)
        .groupBy(*DAILY_ACTIVITY.keys)
        .agg(F.min("first_at").alias("first_at"), first_rows, last_at)
    )


def _outage_duration(end_ts: Column) -> Column:
    return to_epoch_micros(end_ts) - to_epoch_micros(F.col("silent_since"))
