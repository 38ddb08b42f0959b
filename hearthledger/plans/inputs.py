"""Input loaders shared by the predefined queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthledger.operators.books import Books
from hearthledger.operators.cashflow import monthly_summary
from hearthledger.policy import Policy
from hearthledger.sources.rules import Rules
from hearthledger.sources.tables import read_table

# Default to a fixed as-of date so that query results are reproducible.
DEFAULT_POLICY = Policy(today=date(2026, 7, 15))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bank feed."""
    return read_table(spark, data_dir, "ledger_rows")


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of files in the household export directories."""
    return read_table(spark, data_dir, "export_files")


def households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the household settings."""
    return read_table(spark, data_dir, "households")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of search and drill-down requests."""
    return read_table(spark, data_dir, "view_requests")


def rules(spark: SparkSession, data_dir: str, policy: Policy) -> Rules:
    """Load the household rules."""
    return Rules.from_tables(spark, data_dir, policy)


def books(spark: SparkSession, data_dir: str, policy: Policy) -> Books:
    """Load and classify the bank feed."""
    return Books.from_ledger(ledger(spark, data_dir), rules(spark, data_dir, policy))


def load_monthly_summary(
    spark: SparkSession, data_dir: str, policy: Policy
) -> DataFrame:
    """Load the bank feed and compute its monthly summary."""
    return monthly_summary(books(spark, data_dir, policy))
