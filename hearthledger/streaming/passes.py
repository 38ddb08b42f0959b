"""Stateful stream processing backed by versioned tables.

A stream appends incoming rows to a staging table (the *inbox*) exactly once through Spark's file
sink. An incremental *pass* then applies the pending micro-batches to the job's state tables using
batch joins, aggregates and windows. The tables and the processed batch IDs are committed atomically,
so a failure at any point neither loses a row nor applies one twice. Unlike a state store, a pass can
sort rows, spill to disk and split a hot key, and its memory use does not depend on the batch size.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.sources.filesystem import read_text, write_text
from hearthledger.sources.store import VersionedStore
from hearthledger.sources.workspace import temporary_scratch

# The inbox and the ledger each store the whole feed, which justifies a higher compression ratio
# than the default codec offers.
_CODEC = "zstd"


@dataclass(frozen=True)
class Table:
    """A state table to which each pass appends its new or changed rows.

    Attributes:
        name: The table's directory name.
        schema: The schema as a DDL string.
        keys: The upsert key columns. Without keys, the table is append-only.
        by_month: Whether to partition by ``month``, so that a pass can prune partitions.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    by_month: bool = False


class JobState:
    """A job's state tables as of the last committed pass."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.store = VersionedStore(spark, folder)
        progress = {"batches": [], "since": 0}
        for version in self.store.versions_of("progress")[-1:]:
            progress = json.loads(
                read_text(spark, self.store.path("progress", version))
            )
        self.batches: list[int] = progress["batches"]
        self.since: int = progress["since"]

    def read(self, table: Table, like: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``like`` on all of its columns."""
        versions = [version for version in self.store.versions if version >= self.since]
        empty_df = self.spark.createDataFrame([], table.schema).limit(0)
        if not versions:
            return empty_df
        df = self.store.history(
            table.name, self.spark.read.schema(table.schema), versions
        )
        if like is not None:
            df = _filter_by_keys(df, like.distinct(), table.by_month)
        if table.keys and len(versions) > 1:
            latest = F.max_by(F.struct(*empty_df.columns), "version").alias("latest")
            df = df.groupBy(*table.keys).agg(latest).select("latest.*")
        return df.select(*empty_df.columns)

    def record(self, version: int, batch_ids: Sequence[int], since: int) -> None:
        """Record the processed batch IDs and the first version to read in an uncommitted version."""
        progress = json.dumps({"batches": [*self.batches, *batch_ids], "since": since})
        write_text(self.spark, self.store.path("progress", version), progress)


@dataclass(frozen=True)
class StateTransaction:
    """An uncommitted version of a job's state tables."""

    before: JobState
    version: int

    def write(self, table: Table, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Write this pass's rows to ``table`` and return a DataFrame over the written files.

        Disable ``rebalance`` to skip the shuffle by month when partitions are already well sized.
        """
        path = self.before.store.path(table.name, self.version)
        schema = self.before.spark.createDataFrame([], table.schema).schema
        df = df.select(*(F.col(field.name).cast(field.dataType) for field in schema))
        if table.by_month:
            df = df.hint("rebalance", "month") if rebalance else df
            df.write.partitionBy("month").parquet(path, compression=_CODEC)
        else:
            df.write.parquet(path, compression=_CODEC)
        return self.before.spark.read.schema(table.schema).parquet(path)

    def with_earlier(self, table: Table, delta_df: DataFrame) -> DataFrame:
        """Union ``delta_df`` with the existing rows that match its keys, for re-aggregation."""
        return delta_df.unionByName(
            self.before.read(table, delta_df.select(*table.keys))
        )


def process_stream(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, StateTransaction], None],
    every: str | None = None,
) -> None:
    """Ingest ``stream_df`` and call ``process_batch`` with each pass's pending rows.

    By default, ingest all available files in any order, apply them in a single pass, and return.
    If ``every`` is a trigger interval, such as "5 minutes", keep running and start a pass after
    each micro-batch.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A micro-batch's timestamp is stored in the checkpoint, so a replayed batch keeps its ID.
    tagged_df = stream_df.withColumn("batch", F.unix_millis(F.current_timestamp()))
    writer = (
        tagged_df.writeStream.format("parquet").partitionBy("batch").trigger(**trigger)
    )
    writer = writer.option("compression", _CODEC)
    inbox_reader = stream_df.sparkSession.read.schema(tagged_df.schema)
    with _disable_write_sort(stream_df.sparkSession):
        query = writer.start(
            f"{folder}/inbox", checkpointLocation=f"{folder}/checkpoint"
        )
        try:
            last_applied_ts = None
            while not query.awaitTermination(1):
                progress = query.lastProgress
                if every and progress and progress["timestamp"] != last_applied_ts:
                    last_applied_ts = progress["timestamp"]
                    _apply_pending(
                        inbox_reader.parquet(f"{folder}/inbox"), folder, process_batch
                    )
        finally:
            query.stop()
    _apply_pending(inbox_reader.parquet(f"{folder}/inbox"), folder, process_batch)


def compact(spark: SparkSession, folder: str, tables: Sequence[Table]) -> None:
    """Compact all of a job's tables into one version. Earlier versions are no longer read."""
    state = JobState(spark, folder)
    with state.store.new_version() as version:
        for table in tables:
            StateTransaction(state, version).write(table, state.read(table))
        state.record(version, [], since=version)


@contextmanager
def _disable_write_sort(spark: SparkSession) -> Iterator[None]:
    """Skip the redundant pre-write sort on ``batch``, which is constant within a micro-batch.

    Spark sorts by the partition column unless concurrent output file writers are enabled.
    """
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = int(spark.conf.get(conf_key))
    spark.conf.set(conf_key, max(original_value, 2))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def _apply_pending(
    inbox_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, StateTransaction], None],
) -> None:
    state = JobState(inbox_df.sparkSession, folder)
    staged_batches = {
        int(re.findall(r"/batch=(\d+)/", path)[-1]) for path in inbox_df.inputFiles()
    }
    pending_batches = sorted(staged_batches - set(state.batches))
    if pending_batches or not state.store.versions:
        with temporary_scratch(state.spark), state.store.new_version() as version:
            process_batch(
                inbox_df.filter(F.col("batch").isin(pending_batches)).drop("batch"),
                StateTransaction(state, version),
            )
            state.record(version, pending_batches, state.since)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, by_month: bool) -> DataFrame:
    if by_month:
        months = [month for (month,) in keys_df.select("month").distinct().collect()]
        matches_null_month = F.col("month").isNull() & (None in months)
        df = df.filter(F.col("month").isin(months) | matches_null_month)
    join_key = F.struct(*keys_df.columns).alias("_key")
    return df.withColumn("_key", join_key).join(
        keys_df.select(join_key), "_key", "left_semi"
    )
