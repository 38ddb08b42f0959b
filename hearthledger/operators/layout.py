"""Partition by household so that all per-household operations share one shuffle.

Most households are small. Once a household's rows are co-located (*gathered*) in one partition, all
aggregations, windows and lookups keyed by it run locally. The partition count scales with the row
count. The few households too large for one task stay *distributed* and are shuffled by finer keys.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthledger.operators.skew import lookup
from hearthledger.sources.workspace import materialise, materialise_buckets

_PARTITION_KEY = "household_id"
_ROW_BYTES = 256
_MIN_ROWS_PER_TASK = 10_000


@dataclass(frozen=True, eq=False)
class Layout:
    """Partitioning strategy for a set of households.

    Attributes:
        partitions: Number of partitions for co-located households; None if they are distributed.
        covers: Predicate on ``household_id`` that selects these households; None selects all.
    """

    partitions: int | None = None
    covers: Column | None = None

    @property
    def is_gathered(self) -> bool:
        """Whether each household fits in one task and is co-located in one partition."""
        return self.partitions is not None

    def own(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this layout's households."""
        return df if self.covers is None else df.filter(self.covers)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this layout's households and apply its partitioning."""
        df = self.own(df)
        return (
            df.repartition(self.partitions, _PARTITION_KEY) if self.is_gathered else df
        )

    def materialise(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialise ``rows`` to storage, preserving the partitioning."""
        if self.is_gathered:
            return materialise_buckets(rows, label, self.partitions, _PARTITION_KEY)
        return materialise(rows, label)

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Inner join on keys that include the household, without reshuffling co-located rows.

        A regular join would shuffle them by all join keys, so a union and window are used instead.
        """
        if not self.is_gathered:
            return lookup(rows, self.own(lookup_df), keys, "inner")
        payload = F.struct(*lookup_df.drop(*keys).columns).alias("_entry")
        payload_df = self.arrange(
            lookup_df.dropna(subset=list(keys)).select(*keys, payload)
        )
        return (
            payload_df.unionByName(rows, allowMissingColumns=True)
            .withColumn(
                "_entries", F.collect_list("_entry").over(Window.partitionBy(*keys))
            )
            .filter(F.col("_entry").isNull())
            .select(*rows.columns, F.inline("_entries"))
        )


DISTRIBUTED_LAYOUT = Layout()


def rows_per_task(spark: SparkSession) -> int:
    """Estimate how many transactions fit in the session's advisory partition size."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", advisory_size.lower()).groups()
    return max(1, int(number) * 1024 ** "bkmgtp".index(unit or "b") // _ROW_BYTES)


def plan_layouts(rows: DataFrame) -> list[Layout]:
    """Return a co-located layout, plus a distributed one if any household exceeds one task.

    Scans one column. Only the hashed keys of oversized households are collected to the driver.
    """
    max_rows = rows_per_task(rows.sparkSession)
    key_hash = F.xxhash64(_PARTITION_KEY)
    skewed_key = F.when(F.col("count") > max_rows, key_hash)
    row_counts = dict(
        rows.groupBy(_PARTITION_KEY)
        .count()
        .groupBy(skewed_key)
        .agg(F.sum("count"))
        .collect()
    )
    colocated_count = row_counts.pop(None, 0)
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        colocated_count // _MIN_ROWS_PER_TASK,
    )
    num_partitions = max(2, parallelism, ceil(colocated_count / max_rows))
    if not row_counts:
        return [Layout(num_partitions)]
    is_skewed = key_hash.isin(*row_counts)
    return [Layout(num_partitions, ~is_skewed), Layout(None, is_skewed)]


def apply_by_layout(
    rows: DataFrame, step: Callable[[DataFrame, Layout], DataFrame]
) -> DataFrame:
    """Apply a per-household transformation to each layout's rows and union the results."""
    return union_all(
        step(layout.arrange(rows), layout) for layout in plan_layouts(rows)
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, parts)
