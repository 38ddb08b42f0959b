"""Jobs that ingest landed exports into tables. An invalid file never blocks the others."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthledger.functions.months import month_of
from hearthledger.operators import export_history, exports
from hearthledger.operators.export_history import OBSERVATION_COLUMNS
from hearthledger.operators.exports import EXPORT_ORDER, FILE_COLUMNS, STATUS_OK
from hearthledger.operators.skew import lookup, rank_within_groups
from hearthledger.sources.export_folders import with_text
from hearthledger.sources.store import VersionedStore

log = logging.getLogger(__name__)

UPSERT_ACTIONS = ("inserted", "updated", "unchanged")


def log_rejected(validation_results: DataFrame) -> None:
    """Log how many exports were rejected for each reason."""
    rejected = validation_results.filter(F.col("status") != STATUS_OK).groupBy("status")
    counts = rejected.agg(
        F.count("*").alias("files"), F.min("export_id").alias("example")
    )
    for row in counts.collect():
        log.warning(
            "skipped %d export(s), such as %d: %s", row.files, row.example, row.status
        )


def validate_and_record(
    store: VersionedStore, version: int, records: DataFrame
) -> DataFrame:
    """Validate parsed exports, write the results to an open version, and log the rejections."""
    validation_results = store.write(
        "verdicts", version, exports.validate_exports(records)
    )
    log_rejected(validation_results)
    return validation_results


def filter_unprocessed_files(files: DataFrame, store: VersionedStore) -> DataFrame:
    """Return the files that have no validation result in the store yet."""
    if not store.versions:
        return files
    return files.join(
        store.history("verdicts").select("export_id"), "export_id", "left_anti"
    )


def validate(files: DataFrame, folder: str) -> DataFrame:
    """Store a validation result for every export, and copy rejected exports to ``quarantine``."""
    store = VersionedStore(files.sparkSession, folder)
    with store.new_version() as version:
        validation_results = validate_and_record(
            store, version, exports.parse_exports(files)
        )
        rejected = validation_results.filter(F.col("status") != STATUS_OK).select(
            "export_id", "status"
        )
        store.write("quarantine", version, with_text(files.join(rejected, "export_id")))
    return validation_results


def load(files: DataFrame, folder: str) -> DataFrame:
    """Append the typed rows of valid exports that are not loaded yet, and return the full table.

    Columns that reports do not use are kept as strings in the ``extra_columns`` map.
    """
    store = VersionedStore(files.sparkSession, folder)
    records = exports.parse_and_materialise(
        filter_unprocessed_files(files, store), keep_extra_columns=True
    )
    with store.new_version() as version:
        transactions = exports.get_valid_transactions(
            records, validate_and_record(store, version, records)
        )
        transactions = transactions.withColumnRenamed("row_seq", "row_no").withColumn(
            "month", month_of("txn_ts")
        )
        store.write("transactions", version, transactions)
    return store.history("transactions").drop("version")


def merge(files: DataFrame, folder: str) -> DataFrame:
    """Merge all valid exports, overwrite the ledger in ``folder`` with the result, and return it."""
    store = VersionedStore(files.sparkSession, folder)
    records = exports.parse_and_materialise(files)
    with store.new_version() as version:
        transactions = exports.get_valid_transactions(
            records, validate_and_record(store, version, records)
        )
        return store.write(
            "ledger",
            version,
            export_history.merge_observations(
                export_history.build_observations(transactions)
            ),
        )


def upsert(files: DataFrame, folder: str) -> DataFrame:
    """Upsert new exports into the ledger in ``folder``; return counts for all files applied so far.

    New transactions are inserted, existing ones take the newer category, and none are deleted.
    Every observation of a transaction is stored and is replayed when its household has a new export,
    so files may arrive in any order, across any number of runs, and never need to be resubmitted.
    A run commits its rows and its log atomically, so an interrupted run applies nothing.
    """
    store = VersionedStore(files.sparkSession, folder)
    records = exports.parse_and_materialise(filter_unprocessed_files(files, store))
    with store.new_version() as version:
        new_exports = applied_exports = exports.filter_valid_exports(
            validate_and_record(store, version, records)
        )
        observations = export_history.build_observations(
            exports.get_valid_transactions(records, new_exports)
        )
        observations = store.write("sightings", version, observations)
        if store.versions:
            affected_households = new_exports.select("household_id").distinct()

            def read_affected_history(dataset: str) -> DataFrame:
                history = store.history(dataset).drop("version")
                return lookup(
                    history, affected_households, ["household_id"], "left_semi"
                )

            observations = observations.unionByName(read_affected_history("sightings"))
            applied_exports = new_exports.unionByName(
                exports.filter_valid_exports(read_affected_history("verdicts"))
            )
        latest_observations = export_history.merge_observations(observations).select(
            *OBSERVATION_COLUMNS
        )
        store.write(
            "ledger",
            version,
            exports.filter_by_exports(latest_observations, new_exports),
        )
        store.write(
            "log",
            version,
            _build_upsert_log(
                export_history.with_change_type(observations), applied_exports
            ),
        )
    log_entries = rank_within_groups(
        store.history("log"), ["export_id"], [F.desc("version")], limit=1
    )
    return log_entries.select(
        "export_id", "household_id", *UPSERT_ACTIONS, "repeats", "stored_rows"
    )


def read_upserted_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest row of each transaction in the ledger maintained by :func:`upsert`."""
    return export_history.merge_observations(
        VersionedStore(spark, folder).history("ledger")
    ).select(*OBSERVATION_COLUMNS)


def _build_upsert_log(changes: DataFrame, applied_exports: DataFrame) -> DataFrame:
    """Count the rows per upsert action for each applied file, including files with no records."""
    cumulative_window = Window.partitionBy("household_id").orderBy(*EXPORT_ORDER)
    return (
        changes.unionByName(
            applied_exports.select(*FILE_COLUMNS), allowMissingColumns=True
        )
        .groupBy(*FILE_COLUMNS)
        .agg(
            *(
                F.count_if(F.col("effect") == action).alias(action)
                for action in UPSERT_ACTIONS
            ),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeats"),
        )
        .withColumn("stored_rows", F.sum("inserted").over(cumulative_window))
    )
