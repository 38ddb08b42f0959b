"""Direct file I/O on executors, for cases that Spark's data sources do not support."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from hearthledger.session import shuffle_partitions


def read_files(files_df: DataFrame, output_column: str) -> DataFrame:
    """Read each ``file_name`` under its ``folder`` URI into a text column; null if not UTF-8."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, file in enumerate(
                batch.select(["folder", "file_name"]).to_pylist()
            ):
                filesystem, folder = fs.FileSystem.from_uri(file["folder"])
                with filesystem.open_input_file(
                    f"{folder}/{file['file_name']}"
                ) as source:
                    text = _decode_utf8(source.read())
                yield batch.slice(row_index, 1).append_column(
                    output_column, pa.array([text], pa.string())
                )

    # Set the partition count explicitly, or AQE would coalesce the small listing into a few tasks.
    repartitioned_df = files_df.repartition(
        shuffle_partitions(files_df.sparkSession), "folder", "file_name"
    )
    return repartitioned_df.mapInArrow(
        read_partition, f"{files_df.schema.toDDL()}, {output_column} string"
    )


def replace_files(files_df: DataFrame, folder_uri: str) -> None:
    """Write each row's ``text`` to its ``file_name`` under ``folder_uri``.

    Each file is written to a staging path and then moved into place, so readers see either the old
    or the new contents, and task retries are idempotent.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = fs.FileSystem.from_uri(folder_uri)
        for batch in batches:
            for name, text in zip(batch["file_name"].to_pylist(), batch["text"]):
                parent = posixpath.dirname(f"{folder}/{name}")
                staging_path = f"{parent}/.draft-{uuid.uuid4().hex}"
                filesystem.create_dir(parent)
                with filesystem.open_output_stream(staging_path) as target:
                    target.write(text.as_buffer())
                filesystem.move(staging_path, f"{folder}/{name}")
            yield batch.select(["file_name"])

    written_df = files_df.select("file_name", "text").mapInArrow(
        write_partition, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()


def _decode_utf8(content: bytes) -> str | None:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return None
