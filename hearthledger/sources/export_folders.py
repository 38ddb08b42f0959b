"""Read export folders as an alternative to the ``export_files`` table.

Spark's built-in file sources skip empty files and names that begin with an underscore. These must
be included: if the latest export is empty, the build must fail rather than fall back to an older
one. Tasks therefore list and read the folders directly: one task lists the root, and the household
folders are then processed in parallel.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.session import shuffle_partitions
from hearthledger.sources.filesystem import to_qualified_uri, require_path
from hearthledger.sources.task_files import read_files
from hearthledger.sources.workspace import materialise

log = logging.getLogger(__name__)

_LISTING_SCHEMA = (
    "household_id bigint, folder string, file_name string, modified_at timestamp_ntz"
)


def read_export_folders(
    spark: SparkSession, root: str, household_id: int | None = None
) -> DataFrame:
    """List files with :func:`list_export_folders`, raising an error if none are found."""
    listing_df = list_export_folders(spark, root, household_id)
    if listing_df.isEmpty():
        location_hint = (
            "subfolders named by household id in " if household_id is None else ""
        )
        raise FileNotFoundError(f"there are no files in {location_hint}{root}")
    return listing_df


def list_export_folders(
    spark: SparkSession, root: str, household_id: int | None = None
) -> DataFrame:
    """List files under ``<root>/<household id>``, or under ``root`` if ``household_id`` is given.

    The listing is materialised once and has a ``folder`` column instead of ``csv_text``, so jobs
    read only the files they need, via :func:`with_text`. A file's ``export_id`` is stable until the
    file is modified. Subfolders whose names are not household IDs are skipped with a warning.
    """
    require_path(spark, root)
    root = to_qualified_uri(spark, root)
    if household_id is None:
        folders_df = _list_household_folders(spark, root)
    else:
        folders_df = spark.range(1).select(
            F.lit(household_id).cast("bigint").alias("household_id"),
            F.lit(root).alias("folder"),
        )
    listing_df = materialise(
        folders_df.mapInArrow(_list_files, _LISTING_SCHEMA), "export-listing"
    )
    return listing_df.withColumn(
        "export_id", F.xxhash64("household_id", "file_name", "modified_at")
    )


def with_text(files_df: DataFrame) -> DataFrame:
    """Add a ``csv_text`` column if absent; it is null for files that are not valid UTF-8."""
    return (
        files_df if "csv_text" in files_df.columns else read_files(files_df, "csv_text")
    )


def _list_household_folders(spark: SparkSession, root: str) -> DataFrame:
    def list_root(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(root)
        entries = filesystem.get_file_info(fs.FileSelector(path))
        names = [
            entry.base_name for entry in entries if entry.type == fs.FileType.Directory
        ]
        yield pa.record_batch({"name": pa.array(names, pa.string())})

    names_df = materialise(
        spark.range(1).coalesce(1).mapInArrow(list_root, "name string"), "folders"
    )
    household_id = F.when(
        F.col("name").rlike(r"^-?[0-9]+\z"), F.col("name").try_cast("bigint")
    )
    skipped_count, example = (
        names_df.filter(household_id.isNull())
        .select(F.count("*"), F.min("name"))
        .first()
    )
    if skipped_count:
        log.warning(
            "skipped %d folder(s), such as %s: not named by a household id",
            skipped_count,
            example,
        )
    return (
        names_df.filter(household_id.isNotNull())
        .select(
            household_id.alias("household_id"),
            F.concat(F.lit(f"{root}/"), "name").alias("folder"),
        )
        .repartition(shuffle_partitions(spark), "folder")
    )


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for household in batch.to_pylist():
            filesystem, path = fs.FileSystem.from_uri(household["folder"])
            files = [
                {
                    **household,
                    "file_name": entry.path.removeprefix(f"{path}/"),
                    "modified_at": entry.mtime.replace(tzinfo=None),
                }
                for entry in filesystem.get_file_info(
                    fs.FileSelector(path, recursive=True)
                )
                if entry.is_file
            ]
            if files:
                yield pa.RecordBatch.from_pylist(files)
