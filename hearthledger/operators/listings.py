"""Complete, numbered lists of each household's spend and income."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from hearthledger.functions.months import day_of
from hearthledger.operators.books import Books, has_flow
from hearthledger.operators.classify import REFUND
from hearthledger.operators.skew import rank_within_groups, with_position


def expense_list(books: Books) -> DataFrame:
    """List all expenses in feed order, followed by all refunds as negative spend."""
    return books.by_part(
        lambda part: _with_listing_position(part.spend, part, has_flow(REFUND))
    ).select(
        "row_seq",
        *books.by,
        "position",
        day_of("txn_ts").alias("txn_date"),
        "merchant",
        "category",
        "account_name",
        "spend",
        "month",
    )


def _with_listing_position(
    df: DataFrame, books: Books, *leading_sort_keys: Column
) -> DataFrame:
    if books.layout.is_gathered:
        return rank_within_groups(
            df, books.by, [*leading_sort_keys, "row_seq"], name="position"
        )
    return with_position(df, books.by, leading_sort_keys)


def income_list(books: Books) -> DataFrame:
    """List all transactions classified as income in feed order, with their income source."""
    return _with_listing_position(books.income, books).select(
        "row_seq",
        *books.by,
        "position",
        day_of("txn_ts").alias("txn_date"),
        "income_source",
        "amount",
        "account_name",
        "month",
    )
