"""Helpers for reading a corpus and managing a job's intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.operators.skew import rank_within_groups
from hearthledger.sources.tables import require_columns, table_path
from hearthledger.sources.workspace import (
    new_scratch_path,
    temporary_scratch,
    write_parquet,
)

_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch of texts is held in several copies, both off-heap and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a data folder."""
    return spark.read.parquet(table_path(data_dir, table))


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold deterministically by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key``, and keep the row whose content sorts last for each key.

    Only the key column is scanned to find duplicates, and only rows with duplicate keys are sorted.
    """
    require_columns(df, [key, content_column], "the table")
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    if duplicate_keys.isEmpty():
        return df
    keyed_rows = df.select(key, F.struct("*").alias("row"))
    sort_order = [F.col("row")[content_column].desc(), F.to_json("row").desc()]
    deduplicated = rank_within_groups(
        keyed_rows.join(duplicate_keys, key, "left_semi"), [key], sort_order, limit=1
    )
    return (
        keyed_rows.join(duplicate_keys, key, "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def prepare_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per ``doc_id``, with a non-null, valid UTF-8 ``text`` and ``extra_columns``."""
    require_columns(docs, ["doc_id", "text", *extra_columns], "the corpus")
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return deduplicate_by_key(docs.select("doc_id", "text", *extra_columns)).select(
        F.col("doc_id").cast("bigint"), text.alias("text"), *extra_columns
    )


@contextmanager
def workbench(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Run a multi-step job with low memory usage, and disk usage bounded by its largest step.

    Each step's shuffle files are deleted as soon as its table is written, and those intermediate
    tables are deleted on exit. Yields a function that saves a result so it outlives the context.
    """
    results_path = new_scratch_path(spark, purpose)
    result_ids = count()
    original_conf = {key: spark.conf.get(key) for key in _SPARK_CONF}
    for key, value in _SPARK_CONF.items():
        spark.conf.set(key, value)
    try:
        with temporary_scratch(spark):
            yield lambda result: write_parquet(
                result, f"{results_path}/{next(result_ids)}"
            )
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
