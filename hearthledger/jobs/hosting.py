"""Publish each household's document to ``<household id>/data.json`` in a web server's folder.

Every published version is retained in the folder's ``_history``. A run first commits its new
versions there and then replaces each served file atomically. If it is interrupted between the two
steps, the next run replaces the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthledger.jobs.ingest import validate_and_record, filter_unprocessed_files
from hearthledger.operators import documents, exports
from hearthledger.operators.books import Books
from hearthledger.operators.documents import TOTAL_COLUMNS
from hearthledger.operators.exports import EXPORT_ORDER, FILE_COLUMNS
from hearthledger.operators.skew import lookup
from hearthledger.sources.filesystem import to_qualified_uri, write_text
from hearthledger.sources.rules import Rules
from hearthledger.sources.store import VersionedStore
from hearthledger.sources.task_files import read_files, replace_files


def publish(files: DataFrame, rules: Rules, folder: str) -> None:
    """Build a document from every new valid export, oldest first, and publish those that changed.

    Invalid exports are skipped, as are those that arrive after a newer export was processed. The
    files of households without a new version are left unchanged.
    """
    history_store = _get_history_store(files.sparkSession, folder)
    records = exports.parse_and_materialise(
        filter_unprocessed_files(files, history_store)
    )
    with history_store.new_version() as version:
        pending_exports = _drop_stale_exports(
            exports.filter_valid_exports(
                validate_and_record(history_store, version, records)
            ),
            history_store,
        )
        transactions = exports.filter_by_exports(
            exports.transactions(records), pending_exports
        )
        books = Books.from_ledger(
            transactions, rules, ("household_id", "export_id")
        ).for_many_reports()
        serialized_docs = documents.serialize_documents(
            documents.build_documents(books, pending_exports)
        )
        serialized_docs = books.cell_layout.materialise(
            serialized_docs.drop(*documents.DATASET_TYPES), "documents"
        )
        builds = pending_exports.select(*FILE_COLUMNS).join(
            serialized_docs.select("export_id", "digest"), "export_id"
        )
        changed_docs = books.cell_layout.join(
            serialized_docs, _version_changed_builds(builds, history_store), books.by
        )
        history_store.write("versions", version, changed_docs)
    _sync_served_files(history_store, folder)


def write_documents(serialized_docs: DataFrame, folder: str) -> None:
    """Write the ``text`` of each household's document to its path, overwriting any existing file."""
    files = serialized_docs.withColumn("file_name", _document_path())
    replace_files(files, to_qualified_uri(files.sparkSession, folder))


def versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each version's ``text``, totals, validity period and, if it is current, ``path``."""
    stored_versions = _get_history_store(spark, folder).history("versions")
    join_keys = ["household_id", "version_no"]
    next_versions = stored_versions.select(
        "household_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("published_at").alias("replaced_at"),
    )
    path = F.when(F.col("replaced_at").isNull(), _document_path()).alias("path")
    return stored_versions.join(next_versions, join_keys, "left").select(
        *join_keys,
        "export_id",
        "published_at",
        "replaced_at",
        path,
        *TOTAL_COLUMNS,
        "text",
    )


def read_served_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return :func:`versions` without ``text``, computing current totals from the served files."""
    all_versions = versions(spark, folder).drop("text")
    location_columns = {
        "folder": F.lit(to_qualified_uri(spark, folder)),
        "file_name": F.col("path"),
    }
    served = read_files(
        all_versions.dropna(subset=["path"]).withColumns(location_columns), "text"
    )
    parsed = F.from_json("text", documents.SCHEMA, {"mode": "FAILFAST"}).dropFields(
        "household_id"
    )
    served = served.select("*", F.inline(F.array(parsed))).withColumns(
        documents.build_total_expressions()
    )
    return all_versions.filter(F.col("path").isNull()).unionByName(
        served.select(*all_versions.columns)
    )


def _get_history_store(spark: SparkSession, folder: str) -> VersionedStore:
    return VersionedStore(spark, f"{folder}/_history")


def _document_path() -> Column:
    return F.concat(F.col("household_id").cast("string"), F.lit("/data.json"))


def _drop_stale_exports(
    valid_exports: DataFrame, history_store: VersionedStore
) -> DataFrame:
    if not history_store.versions:
        return valid_exports
    sort_key = F.struct(*EXPORT_ORDER)
    processed_exports = exports.filter_valid_exports(history_store.history("verdicts"))
    high_watermarks = processed_exports.groupBy("household_id").agg(
        F.max(sort_key).alias("reached")
    )
    joined = lookup(valid_exports, high_watermarks, ["household_id"])
    return joined.filter(F.col("reached").isNull() | (sort_key > F.col("reached")))


def _version_changed_builds(
    builds: DataFrame, history_store: VersionedStore
) -> DataFrame:
    """Assign version numbers to builds whose ``digest`` differs from the prior build or version."""
    builds = builds.withColumn(
        "last", F.lit(None).cast("struct<version_no:bigint, digest:string>")
    )
    if history_store.versions:
        latest_version = F.max(F.struct("version_no", "digest")).alias("last")
        current_versions = (
            history_store.history("versions")
            .groupBy("household_id")
            .agg(latest_version)
        )
        builds = lookup(builds.drop("last"), current_versions, ["household_id"])
    household_window = Window.partitionBy("household_id").orderBy(*EXPORT_ORDER)
    version_no = F.coalesce("last.version_no", F.lit(0)) + F.row_number().over(
        household_window
    )
    return (
        builds.withColumn(
            "previous",
            F.coalesce(F.lag("digest").over(household_window), "last.digest"),
        )
        .filter(~F.col("digest").eqNullSafe(F.col("previous")))
        .withColumns({"version_no": version_no, "published_at": F.col("modified_at")})
        .select("household_id", "export_id", "version_no", "published_at")
    )


def _sync_served_files(history_store: VersionedStore, folder: str) -> None:
    last_synced_version = max(history_store.versions_of("served"), default=0)
    pending = history_store.history(
        "versions",
        versions=[v for v in history_store.versions if v > last_synced_version],
    )
    # Find the latest versions by version number alone, so that no task has to sort the texts.
    latest_versions = pending.groupBy("household_id").agg(
        F.max("version_no").alias("version_no")
    )
    write_documents(
        pending.join(
            latest_versions.hint("shuffle_hash"), latest_versions.columns, "left_semi"
        ),
        folder,
    )
    write_text(
        history_store.spark,
        history_store.path("served", history_store.versions[-1]),
        "",
    )
