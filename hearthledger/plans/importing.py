"""Queries that validate, load and compare household CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.jobs import ingest
from hearthledger.operators import export_history, exports
from hearthledger.operators.dedup import TRANSACTION_COLUMNS
from hearthledger.plans import inputs
from hearthledger.plans.inputs import DEFAULT_POLICY
from hearthledger.policy import Policy
from hearthledger.sources.workspace import new_scratch_path


def latest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest transaction export in each household's directory."""
    return exports.summarise_export_folders(inputs.export_files(spark, data_dir))


def export_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each export and quarantine those that cannot be loaded."""
    output = output or new_scratch_path(spark, "validation")
    validation = ingest.validate(inputs.export_files(spark, data_dir), output)
    return validation.drop("file_name", "modified_at")


def export_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all valid exports into a single typed table."""
    output = output or new_scratch_path(spark, "loaded")
    return ingest.load(inputs.export_files(spark, data_dir), output).select(
        "export_id",
        "row_no",
        "household_id",
        "txn_ts",
        "month",
        "merchant",
        "category",
        "account_name",
        "original_statement",
        "amount",
    )


def merge_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each household's overlapping exports into one ledger, preferring the latest file."""
    output = output or new_scratch_path(spark, "merged")
    merged = ingest.merge(inputs.export_files(spark, data_dir), output)
    return merged.select("export_id", "row_no", *TRANSACTION_COLUMNS, "exports_seen")


def export_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new exports into a stored ledger and report the inserts and updates per export."""
    output = output or new_scratch_path(spark, "upserted")
    return ingest.upsert(inputs.export_files(spark, data_dir), output)


def category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of transaction category changes across successive exports."""
    records = exports.parse_and_materialise(inputs.export_files(spark, data_dir))
    transactions = exports.get_valid_transactions(
        records, exports.validate_exports(records)
    )
    return export_history.build_category_history(
        export_history.build_observations(transactions)
    )


def export_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months where the latest valid export is missing transactions from earlier exports."""
    records = exports.parse_and_materialise(inputs.export_files(spark, data_dir))
    validation = exports.validate_exports(records)
    observations = export_history.build_observations(
        exports.get_valid_transactions(records, validation)
    )
    return export_history.export_gaps(observations, validation)


def snapshot_diff(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the listing entries added or removed by each household's latest valid export."""
    files = inputs.export_files(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    records = exports.parse_and_materialise(files)
    return export_history.snapshot_diff(
        records, exports.validate_exports(records), rules
    )
