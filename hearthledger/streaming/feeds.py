"""Streaming readers for landing folders and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.sources.filesystem import escape_glob
from hearthledger.sources.tables import read_table, schema_of, table_path

# By default Spark skips files more than a week older than the latest, which can drop backfill files.
_MAX_FILE_AGE = "3650000d"


def read_feed(
    spark: SparkSession,
    folder: str,
    table: str = "ledger_rows",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the files that land in ``folder``, regardless of age, using the schema of ``table``.

    Each micro-batch reads all new files, up to ``batch_bytes`` if set.
    """
    reader = spark.readStream.schema(schema_of(table)).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(str(folder))


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "ledger_rows",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Validate a stored table's columns, then stream it in place for a backfill."""
    read_table(spark, data_dir, table)
    # A streaming source path must be a folder or glob pattern, but the table may be a single file.
    path = escape_glob(table_path(data_dir, table))
    return read_feed(spark, f"{path[:-1]}[{path[-1]}]", table, batch_bytes)
