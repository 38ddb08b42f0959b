"""Versioned storage for the published report documents.

Documents are stored as JSON Lines, one per household. A run writes only the documents it replaces,
plus an index mapping each household to the version that holds its current document. The index also
stores each document's digest, so change detection never reads the published documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from hearthledger.functions.money import TOTAL_TYPE
from hearthledger.operators.documents import (
    DATASET_TYPES,
    JSON_OPTIONS,
    SCHEMA,
    TOTAL_COLUMNS,
    serialize_documents,
)
from hearthledger.sources.store import VersionedStore

_INDEX_SCHEMA = (
    "household_id bigint, first_version int, document_version int, digest string,"
    f" spend_rows bigint, total_spend {TOTAL_TYPE}, total_income {TOTAL_TYPE}"
)


class Site:
    """An output folder of report documents."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.store = VersionedStore(spark, folder)

    def index(self) -> DataFrame:
        """Return each household that has a document, with the version that holds it."""
        index = self.store.latest("index", self.spark.read.schema(_INDEX_SCHEMA))
        return index.select("household_id", "document_version")

    def write(
        self,
        documents: DataFrame,
        version: int,
        households_to_rewrite: DataFrame | None = None,
    ) -> DataFrame:
        """Write the new and changed ``documents`` to an open version.

        Documents of ``households_to_rewrite`` are written even if they are unchanged. Returns the
        new index, which also has each document's ``first_version``, ``digest`` and totals.
        """
        previous_index = self.spark.createDataFrame([], _INDEX_SCHEMA).limit(0)
        if self.store.versions:
            previous_index = self.store.latest(
                "index", self.spark.read.schema(_INDEX_SCHEMA)
            )
        reusable_entries = (
            previous_index
            if households_to_rewrite is None
            else previous_index.join(households_to_rewrite, "household_id", "left_anti")
        )
        hashed_docs = serialize_documents(documents).drop("text").persist()
        try:
            changed_docs = hashed_docs.join(
                reusable_entries, ["household_id", "digest"], "left_anti"
            )
            writer = changed_docs.select("household_id", *DATASET_TYPES).write.options(
                **JSON_OPTIONS
            )
            writer.json(self.store.path("documents", version))
            new_entries = changed_docs.drop(*DATASET_TYPES).withColumns(
                dict.fromkeys(["document_version", "first_version"], F.lit(version))
            )
            latest_entry = F.max(
                F.struct("document_version", "digest", *TOTAL_COLUMNS)
            ).alias("newest")
            index = (
                new_entries.unionByName(previous_index)
                .groupBy("household_id")
                .agg(F.min("first_version").alias("first_version"), latest_entry)
                .select("household_id", "first_version", "newest.*")
            )
            return self.store.write("index", version, index)
        finally:
            hashed_docs.unpersist()

    def _live_versions(self) -> list[int]:
        """Return the versions that still hold a current document (at most one per past run)."""
        if len(self.store.versions) <= 1:
            return self.store.versions
        live_versions = self.index().select("document_version").distinct()
        return [version for (version,) in live_versions.collect()]

    def superseded(self) -> list[str]:
        """Return the folders that can be expired because all their documents have been replaced."""
        stale_versions = set(self.store.versions[:-1]) - set(self._live_versions())
        return [
            self.store.path("documents", version) for version in sorted(stale_versions)
        ]

    def _stored(self, reader: DataFrameReader) -> DataFrame:
        live_versions = self._live_versions() or self.store.versions[-1:]
        stored_docs = self.store.history("documents", reader, live_versions)
        return stored_docs.withColumnRenamed("version", "document_version")

    def _current(self, stored_docs: DataFrame) -> DataFrame:
        current_docs = stored_docs.join(
            self.index(), ["household_id", "document_version"], "left_semi"
        )
        return current_docs.drop("document_version")

    def documents(self) -> DataFrame:
        """Read the current documents with their nested schema, skipping corrupt records."""
        reader = self.spark.read.format("json").schema(
            f"{SCHEMA}, _corrupt_record string"
        )
        valid_docs = self._stored(reader).filter(F.col("_corrupt_record").isNull())
        return self._current(valid_docs.drop("_corrupt_record").dropna())

    def unreadable(self) -> DataFrame:
        """Return the households whose current document is corrupt or missing."""
        return self.index().join(self.documents(), "household_id", "left_anti")
