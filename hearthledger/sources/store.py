"""Versioned output folders with atomic commits.

A run writes its datasets to ``<root>/<dataset>/version=<n>`` and then adds a commit marker to
``<root>/_log``. Readers only see committed versions, so a failed or interrupted run leaves the
previous output intact. No data is renamed, overwritten or deleted. Markers are numbered, and runs
that start from the same snapshot race to create the same marker, so only one of them can commit.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from hearthledger.sources.filesystem import try_claim_folder, list_names, glob_paths
from hearthledger.sources.workspace import write_parquet


class ConcurrentRunError(RuntimeError):
    """Raised when another run has committed to the store during the current run."""


class VersionedStore:
    """A versioned output folder, read from a snapshot taken at construction time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.versions = self._numbers("*.commit/*.version")

    def _numbers(self, pattern: str) -> list[int]:
        markers = glob_paths(self.spark, f"{self.root}/_log", pattern)
        return [int(PurePosixPath(marker).stem) for marker in markers]

    def _claim(self, entry_number: int, entry_type: str, marker_name: str) -> bool:
        return try_claim_folder(
            self.spark,
            f"{self.root}/_log/{entry_number:010d}.{entry_type}",
            marker_name,
        )

    def versions_of(self, dataset: str) -> list[int]:
        """Return the committed versions that contain the dataset."""
        names = set(list_names(self.spark, f"{self.root}/{dataset}"))
        return [version for version in self.versions if f"version={version}" in names]

    def path(self, dataset: str, version: int) -> str:
        """Return the folder path for a dataset version."""
        return f"{self.root}/{dataset}/version={version}"

    @contextmanager
    def new_version(self) -> Iterator[int]:
        """Reserve a version number, and commit it if the block exits without an error."""
        version = max(self._numbers("*.start"), default=0) + 1
        while not self._claim(version, "start", uuid.uuid4().hex):
            version += 1
        yield version
        self._commit(version)

    def _commit(self, version: int) -> None:
        if not self._claim(len(self.versions) + 1, "commit", f"{version}.version"):
            raise ConcurrentRunError(
                f"{self.root} changed during this run; run it again"
            )
        self.versions = [*self.versions, version]

    def write(self, dataset: str, version: int, df: DataFrame) -> DataFrame:
        """Write a Parquet dataset to an uncommitted version and read it back."""
        return write_parquet(df, self.path(dataset, version))

    def latest(self, dataset: str, reader: DataFrameReader | None = None) -> DataFrame:
        """Read the latest committed version of a dataset that each run fully refreshes."""
        return self.history(dataset, reader, self.versions[-1:]).drop("version")

    def history(
        self,
        dataset: str,
        reader: DataFrameReader | None = None,
        versions: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read an append-only dataset across versions, including each row's ``version``."""
        if not self.versions:
            raise FileNotFoundError(f"nothing has been committed to {self.root}")
        paths = [self.path(dataset, version) for version in versions or self.versions]
        reader = reader or self.spark.read.format("parquet")
        df = reader.option("basePath", f"{self.root}/{dataset}").load(paths)
        # The version column is inferred from file paths; a partitioned dataset may have no files.
        return df if "version" in df.columns else df.withColumn("version", F.lit(0))
