"""File system helpers that use the session's Hadoop configuration."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    filesystem, hadoop_path = resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, using the default file system if the path has no scheme."""
    filesystem, hadoop_path = resolve_path(spark, str(path))
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def try_claim_folder(spark: SparkSession, path: str, marker_name: str) -> bool:
    """Try to create the folder ``path`` with a marker file; only one concurrent caller succeeds.

    The folder is staged and then renamed, so it never exists without the successful caller's
    marker. A later rename either fails or creates a nested folder, which is ignored. Safety depends
    on the storage's rename: atomic on HDFS and local disks, but a copy on some object stores.
    """
    filesystem, target_path = resolve_path(spark, path)
    staging_path = f"{path}-{uuid.uuid4().hex}"
    filesystem.create(
        resolve_path(spark, f"{staging_path}/{marker_name}")[1], False
    ).close()
    renamed = filesystem.rename(resolve_path(spark, staging_path)[1], target_path)
    return renamed and marker_name in list_names(spark, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, hadoop_path = resolve_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    filesystem, hadoop_path = resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def require_path(spark: SparkSession, path: str) -> None:
    """Fail fast if a file or folder does not exist."""
    filesystem, hadoop_path = resolve_path(spark, str(path))
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")


def modified_at(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or folder, in epoch milliseconds."""
    require_path(spark, path)
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).getModificationTime()
