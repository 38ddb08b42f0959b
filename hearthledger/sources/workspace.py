"""Materialise intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hearthledger.sources.filesystem import resolve_path

_temporary_parent: ContextVar[str | None] = ContextVar("temporary_parent", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, a session on one machine gets a temporary folder for the life of the
    process. A cluster is refused, since its executors would each see a different one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="hearthledger-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    parent = _temporary_parent.get()
    if parent is None:
        parent = f"{get_shared_folder(spark)}/hearthledger-{spark.sparkContext.applicationId}"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Store intermediate results in a dedicated scratch folder and delete it on exit.

    DataFrames created in this context are unusable after it exits. Results written outside such a
    context are not cleaned up.
    """
    scratch_dir = f"{get_shared_folder(spark)}/hearthledger-{uuid.uuid4().hex}"
    filesystem, hadoop_path = resolve_path(spark, scratch_dir)
    filesystem.mkdirs(hadoop_path)
    token = _temporary_parent.set(scratch_dir)
    try:
        yield
    finally:
        _temporary_parent.reset(token)
        filesystem.delete(hadoop_path, True)


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Evaluate ``df`` once by writing it to scratch storage and reading it back.

    Unlike a checkpoint, a Parquet copy avoids a second evaluation, supports downstream column
    pruning and gives the planner accurate size statistics.
    """
    return write_parquet(df, new_scratch_path(df.sparkSession, prefix))


def materialise_buckets(
    df: DataFrame, prefix: str, num_buckets: int, bucket_key: str
) -> DataFrame:
    """Like :func:`materialise`, but bucketed so that grouping by ``bucket_key`` avoids a shuffle.

    Bucketing requires a table. The table is external, so its files remain after it is dropped.
    """
    spark = df.sparkSession
    table_name = f"hearthledger_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(num_buckets, bucket_key)
    writer.saveAsTable(table_name, path=new_scratch_path(spark, prefix))
    try:
        return spark.table(table_name).select(*df.columns)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
