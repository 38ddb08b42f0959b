"""Input table schemas and readers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthledger.sources.filesystem import modified_at

COLUMNS = {
    "ledger_rows": {
        "row_seq": "bigint",
        "household_id": "bigint",
        "txn_ts": "timestamp_ntz",
        "merchant": "string",
        "category": "string",
        "account_name": "string",
        "original_statement": "string",
        "amount": "decimal(18,2)",
        "received_at": "timestamp_ntz",
    },
    "export_files": {
        "export_id": "bigint",
        "household_id": "bigint",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "households": {
        "household_id": "bigint",
        "tracked_accounts": "array<string>",
        "card_keywords": "array<string>",
        "transfer_merchants": "array<string>",
        "transfer_keywords": "array<string>",
    },
    "category_overrides": {
        "override_id": "bigint",
        "household_id": "bigint",
        "merchants": "array<string>",
        "from_category": "string",
        "to_category": "string",
    },
    "income_rules": {
        "rule_id": "bigint",
        "household_id": "bigint",
        "statement_contains": "array<string>",
        "merchant_contains": "string",
        "merchant_exact": "string",
        "source_label": "string",
    },
    "view_requests": {
        "request_id": "bigint",
        "household_id": "bigint",
        "request_kind": "string",
        "clicked_name": "string",
        "chosen_month": "string",
        "chosen_category": "string",
        "search_text": "string",
        "sort_column": "string",
        "sort_ascending": "boolean",
    },
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def schema_of(table: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMNS[table].items()
    )


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source_name: str
) -> None:
    """Fail fast if ``df`` is missing any required columns."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{source_name} lacks the columns: {', '.join(missing_columns)}"
        )


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path in ``data_dir``; it may be a single Parquet file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from a data folder."""
    return read_with_schema(spark, table_path(data_dir, table), table)


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet data and cast it to the declared schema of an input table."""
    df = spark.read.schema(
        _read_stored_schema(spark, path, modified_at(spark, path))
    ).parquet(path)
    require_columns(df, COLUMNS[table], table)
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in COLUMNS[table].items()
        )
    )


@lru_cache(maxsize=64)
def _read_stored_schema(
    spark: SparkSession, path: str, _modified_at: int
) -> StructType:
    """Return a table's stored schema, cached because schema inference triggers a Spark job.

    Reading with the declared schema instead would silently fill a missing column with nulls.
    """
    return spark.read.parquet(path).schema
