"""Queries that replay a stored table through the streaming jobs until all input is processed.

``batch_bytes`` limits the micro-batch size, and therefore the work repeated after a restart. It
does not affect the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.plans import inputs
from hearthledger.plans.inputs import DEFAULT_POLICY
from hearthledger.policy import Policy
from hearthledger.sources.workspace import new_scratch_path
from hearthledger.streaming import (
    alerts,
    feeds,
    ledger,
    monthly,
    outages,
    outflow,
    refresh,
)


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Deduplicate the streamed feed and return the resulting ledger."""
    output = output or new_scratch_path(spark, "ledger-stream")
    ledger.run(feeds.replay_table(spark, data_dir, batch_bytes=batch_bytes), output)
    return ledger.read(spark, output)


def stream_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Incrementally update the monthly cash-flow table from the feed and return it."""
    output = output or new_scratch_path(spark, "monthly-stream")
    feed = feeds.replay_table(spark, data_dir, batch_bytes=batch_bytes)
    monthly.run(feed, inputs.rules(spark, data_dir, policy), output)
    return monthly.read(spark, output)


def stream_rolling_outflow(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Aggregate each account's outflow over four-week sliding windows."""
    output = output or new_scratch_path(spark, "outflow-stream")
    outflow.run(feeds.replay_table(spark, data_dir, batch_bytes=batch_bytes), output)
    return outflow.read(spark, output)


def stream_feed_outages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Detect feed outages and report the backlog on recovery."""
    output = output or new_scratch_path(spark, "outage-stream")
    outages.run(feeds.replay_table(spark, data_dir, batch_bytes=batch_bytes), output)
    return outages.read(spark, output)


def stream_overspend_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Emit alerts when a category's monthly outflow exceeds twice the previous month's."""
    output = output or new_scratch_path(spark, "alert-stream")
    alerts.run(feeds.replay_table(spark, data_dir, batch_bytes=batch_bytes), output)
    return alerts.read(spark, output)


def stream_refresh(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Refresh from all streamed export files and return each household's published months."""
    output = output or new_scratch_path(spark, "site")
    export_stream = feeds.replay_table(spark, data_dir, "export_files", batch_bytes)
    refresh.run(export_stream, inputs.rules(spark, data_dir, policy), output)
    return refresh.read_published_months(spark, output)
