"""Incrementally refresh the published documents from a stream of export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.jobs.ingest import log_rejected
from hearthledger.jobs.site import Site
from hearthledger.operators import exports
from hearthledger.operators.books import Books
from hearthledger.operators.documents import build_documents
from hearthledger.sources.rules import Rules
from hearthledger.streaming.passes import StateTransaction, process_stream


def run(
    landing_df: DataFrame, rules: Rules, folder: str, every: str | None = None
) -> None:
    """Rebuild the documents of households whose latest valid export has just arrived.

    Files may arrive out of order or more than once. Invalid or superseded exports are only recorded
    in the ``receipts`` table, which is committed atomically with the new documents.
    """
    spark = landing_df.sparkSession

    def publish_documents(files_df: DataFrame, step: StateTransaction) -> None:
        site = Site(spark, folder)
        files_df = files_df.dropDuplicates(["export_id"])
        processed_df = (
            read_processed_exports(spark, folder)
            if site.store.versions_of("receipts")
            else None
        )
        if processed_df is not None:
            files_df = files_df.join(processed_df, "export_id", "left_anti")
        records_df = exports.parse_and_materialise(files_df)
        validation_df = site.store.write(
            "receipts", step.version, exports.validate_exports(records_df)
        )
        log_rejected(validation_df)
        all_exports_df = (
            validation_df
            if processed_df is None
            else validation_df.unionByName(processed_df)
        )
        latest_df = exports.filter_by_exports(
            exports.get_latest_exports(exports.filter_valid_exports(all_exports_df)),
            validation_df,
        )
        books = Books.from_ledger(
            exports.filter_by_exports(exports.transactions(records_df), latest_df),
            rules,
        )
        site.write(build_documents(books.for_many_reports(), latest_df), step.version)

    process_stream(
        landing_df.filter(exports.is_export()), folder, publish_documents, every
    )


def read_processed_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return every processed export with its validation status."""
    store = Site(spark, folder).store
    return store.history("receipts", versions=store.versions_of("receipts")).drop(
        "version"
    )


def read_published_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly dataset of every published document, with its source export ID."""
    source_exports_df = exports.get_latest_exports(
        exports.filter_valid_exports(read_processed_exports(spark, folder))
    )
    return (
        Site(spark, folder)
        .documents()
        .join(source_exports_df.select("household_id", "export_id"), "household_id")
        .select("household_id", "export_id", F.inline("monthly"))
        .select("household_id", "month", "export_id", "expenses", "income", "transfers")
    )
