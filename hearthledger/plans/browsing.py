"""Queries that serve logged search and drill-down requests from report pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.operators import search
from hearthledger.operators.books import Books
from hearthledger.plans import inputs
from hearthledger.plans.inputs import DEFAULT_POLICY
from hearthledger.policy import Policy


def _load_books_and_requests(
    spark: SparkSession, data_dir: str, policy: Policy, kind: str
) -> tuple[Books, DataFrame]:
    """Load the classified ledger and the requests of the given ``kind``."""
    requests = inputs.read_requests(spark, data_dir).filter(
        F.col("request_kind") == kind
    )
    return inputs.books(spark, data_dir, policy), requests


def transaction_search(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the first page of filtered and sorted spend for each search request."""
    return search.get_spend_pages(
        *_load_books_and_requests(spark, data_dir, policy, "search")
    )


def category_drilldown(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the first page of spend across all months for each category request."""
    return search.get_spend_pages(
        *_load_books_and_requests(spark, data_dir, policy, "category")
    )


def merchant_drilldown(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the first page of spend for each merchant request, matching names by substring."""
    return search.get_spend_pages(
        *_load_books_and_requests(spark, data_dir, policy, "merchant")
    )


def income_source_drilldown(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all payments for each income source request, newest first."""
    return search.get_income_listings(
        *_load_books_and_requests(spark, data_dir, policy, "income_source")
    )


def income_month_drilldown(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all payments for each monthly income request, newest first."""
    return search.get_income_listings(
        *_load_books_and_requests(spark, data_dir, policy, "income_month")
    )


def selection_totals(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the row count and total amount for each request, before pagination."""
    books = inputs.books(spark, data_dir, policy)
    requests = inputs.read_requests(spark, data_dir)
    return search.selection_totals(books, requests)
