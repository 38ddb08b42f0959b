"""Deduplication of re-imported transactions.

Banks do not provide transaction IDs, so transactions are identified by a natural key. The key
excludes the category because it often changes between imports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUSEHOLD_KEYS = ("household_id",)
IDENTITY_COLUMNS = (
    "txn_ts",
    "merchant",
    "amount",
    "account_name",
    "original_statement",
)
TRANSACTION_KEY = (*HOUSEHOLD_KEYS, *IDENTITY_COLUMNS)
TRANSACTION_COLUMNS = (
    "household_id",
    "txn_ts",
    "merchant",
    "category",
    "account_name",
    "original_statement",
    "amount",
)


def aggregate_by_transaction(
    df: DataFrame, *aggregates: Column, by: Sequence[str] = HOUSEHOLD_KEYS
) -> DataFrame:
    """Aggregate rows by transaction key, combining duplicates map-side before any shuffle."""
    # Putting a hash before the identity columns lets the aggregate's sort skip most string
    # comparisons. The household key comes first so the rules join can reuse the sort order.
    grouped = df.groupBy(
        *by, F.hash(*IDENTITY_COLUMNS).alias("_hash"), *IDENTITY_COLUMNS
    )
    return grouped.agg(*aggregates).drop("_hash")


def first_import_agg(condition: Column | None = None) -> Column:
    """Aggregate to the ``row_seq`` and ``category`` of the earliest row matching ``condition``."""
    import_record = F.struct("row_seq", "category")
    return F.min(
        import_record if condition is None else F.when(condition, import_record)
    )


def deduplicate_transactions(
    df: DataFrame, by: Sequence[str] = HOUSEHOLD_KEYS
) -> DataFrame:
    """Deduplicate transactions, keeping the first import of each."""
    first_imports = aggregate_by_transaction(
        df, first_import_agg().alias("first"), by=by
    )
    return first_imports.select(*by, *IDENTITY_COLUMNS, "first.*")


def deduplicate_with_stats(ledger: DataFrame) -> DataFrame:
    """Keep each transaction's first import, adding an import count and a category conflict flag."""
    categorised_count = F.count("category")
    has_conflict = (categorised_count > 0) & (
        (categorised_count < F.count("*")) | (F.min("category") != F.max("category"))
    )
    transaction_stats = aggregate_by_transaction(
        ledger,
        first_import_agg().alias("first"),
        F.count("*").alias("copies"),
        has_conflict.alias("category_conflict"),
    )
    return transaction_stats.select("*", "first.*").select(
        "row_seq", *TRANSACTION_COLUMNS, "copies", "category_conflict"
    )
