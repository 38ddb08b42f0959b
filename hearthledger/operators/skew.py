"""Join, ranking and window helpers that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.sources.workspace import materialise

BROADCAST_ROWS = 500_000

_SEQUENCE_BLOCK_BITS = 22


def lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join potentially skewed facts to a lookup table that grows with the data.

    No join strategy is forced: Spark broadcasts the table if it is small enough, and otherwise
    adaptive query execution (AQE) splits skewed partitions. AQE requires both sides to come
    directly from a shuffle, which is not the case for a side just aggregated by the join keys.
    Adding their hash as an extra join key gives each side its own shuffle.
    """
    facts, table = (df.withColumn("_route", F.xxhash64(*keys)) for df in (facts, table))
    return facts.join(table, ["_route", *keys], how).drop("_route")


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter rows with a broadcast semi-join on the hashed keys of ``keys_df``.

    Only hashes are broadcast, so the key count bounds the broadcast size. If there are too many
    keys, all rows are returned, since a shuffle would cancel out the savings. Use this only as an
    optimisation, to drop rows that downstream steps would ignore anyway.
    """
    key_hash = F.xxhash64(*keys_df.columns).alias("_hash")
    hashes = keys_df.select(key_hash).distinct()
    if hashes.count() > BROADCAST_ROWS:
        return rows
    return (
        rows.select("*", key_hash)
        .join(F.broadcast(hashes), "_hash", "left_semi")
        .drop("_hash")
    )


def find_skewed_keys(rows: DataFrame, key: str, limit: int) -> DataFrame | None:
    """Return the key values with more than ``limit`` rows, or None if there are none."""
    skewed_keys = rows.groupBy(key).count().filter(F.col("count") > limit).select(key)
    return None if skewed_keys.isEmpty() else skewed_keys


def split_by_keys(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that match a key in ``keys_df`` and those that do not."""
    keys = keys_df.columns
    return lookup(rows, keys_df, keys, "left_semi"), lookup(
        rows, keys_df, keys, "left_anti"
    )


def rank_within_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int | None = None,
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based row number per group, optionally keeping only the top ``limit`` rows.

    With a limit, Spark truncates each group before the shuffle, so groups can be any size. Without
    one, each group must fit in a single task; use :func:`with_position` for larger groups.
    """
    rows = rows.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    if limit is not None:
        rows = rows.filter(F.col(name) <= limit)
    return rows.withColumn(name, F.col(name).cast("bigint"))


def sequence_block() -> Column:
    """Bucket the unique ``row_seq`` into ordered blocks of up to about four million rows."""
    return F.shiftright("row_seq", _SEQUENCE_BLOCK_BITS)


def with_position(
    rows: DataFrame,
    keys: Sequence[str],
    leading_order: Sequence[Column] = (),
    rows_per_slice: int = 250_000,
) -> DataFrame:
    """Add a 1-based ``position`` per group, ordered by ``leading_order`` and then ``row_seq``.

    A first pass counts the rows in each sequence block. Blocks that start within a group's first
    ``rows_per_slice`` rows share a window partition; each later block is numbered separately,
    offset by the preceding row count. Only large groups need offsets, so the offset table stays
    small, and no window partition exceeds one slice plus one block. Key and sort columns must not
    be null.
    """
    order = [*leading_order, sequence_block()]
    blocks = {f"_block{level}": column for level, column in enumerate(order)}
    rows = rows.withColumns(blocks)
    window = (
        Window.partitionBy(*keys)
        .orderBy(*blocks)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        rows.groupBy(*keys, *blocks)
        .count()
        .select(*keys, *blocks, F.sum("count").over(window).alias("_offset"))
        .filter(F.col("_offset") >= rows_per_slice)
    )
    # Materialise the offsets, or Spark estimates them at the input's size and shuffles both sides.
    offsets = materialise(offsets, "offsets")
    row_num = F.row_number().over(
        Window.partitionBy(*keys, "_offset").orderBy(*blocks, "row_seq")
    )
    return (
        lookup(rows, offsets, [*keys, *blocks])
        .withColumn("position", F.coalesce("_offset", F.lit(0)) + row_num)
        .drop("_offset", *blocks)
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: str,
    value: str,
    name: str,
) -> DataFrame:
    """Add a running total of ``value`` per group, sorted by the unique ``order`` column.

    Partial sums are computed within each ``block``, which must increase monotonically with
    ``order``. Only the block totals are shuffled to a single task per group.
    """
    rows = rows.withColumn("_block", block)
    offset = F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_block")) - F.col(
        "_sum"
    )
    block_totals = rows.groupBy(*keys, "_block").agg(F.sum(value).alias("_sum"))
    offsets = block_totals.select(*keys, "_block", offset.alias("_offset"))
    partial_sum = F.sum(value).over(Window.partitionBy(*keys, "_block").orderBy(order))
    joined = lookup(rows, offsets, [*keys, "_block"], "inner")
    return joined.withColumn(name, F.col("_offset") + partial_sum).drop(
        "_block", "_offset"
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[Column],
    order: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the previous row's ``value``, sorted by an ``order`` that is unique within each group.

    Rows with equal ``blocks`` must be contiguous in that order. The lag is computed within each
    block first. Only each block's first and last rows are then shuffled to a single task per
    group, to compute the lag across block boundaries.
    """
    rows = rows.withColumn("_group", F.xxhash64(*keys))
    block_window = Window.partitionBy("_group", *keys, *blocks).orderBy(*order)
    is_interior = F.lag(F.lit(True)).over(block_window) & F.lead(F.lit(True)).over(
        block_window
    )
    rows = rows.withColumns(
        {
            "_first": F.row_number().over(block_window) == 1,
            "_before": F.lag(value).over(block_window),
            "_salt": F.when(is_interior, F.xxhash64(*order)),
        }
    )
    edge_window = Window.partitionBy("_group", *keys, "_salt").orderBy(*order)
    previous = F.when(F.col("_first"), F.lag(value).over(edge_window)).otherwise(
        F.col("_before")
    )
    return rows.withColumn(name, previous).drop("_group", "_first", "_before", "_salt")


def with_lower_median(
    histogram: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add each group's exact lower median to a histogram.

    The histogram holds ``occurrences`` per value, so each group has one row per distinct value
    regardless of the underlying row count. Also adds ``group_size`` and ``below``, the cumulative
    count of smaller values.
    """
    window = Window.partitionBy(*keys).orderBy(value)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    histogram = histogram.withColumns(
        {
            "group_size": F.sum("occurrences").over(group_window),
            "below": F.sum("occurrences").over(cumulative_window)
            - F.col("occurrences"),
        }
    )
    in_lower_half = F.col("below") * 2 < F.col("group_size")
    return histogram.withColumn(
        name, F.max(F.when(in_lower_half, F.col(value))).over(group_window)
    )
