"""Read a single large CSV export into ledger rows in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.functions.csv_text import HEADERS, MISSING_MARKERS, REQUIRED_HEADERS
from hearthledger.functions.values import parse_amount, parse_timestamp
from hearthledger.sources.tables import require_columns

_RECORDS_PER_TASK = 1 << 33


def read_csv_ledger(
    spark: SparkSession,
    path: str,
    household_id: int,
    multi_line: bool = False,
    strict_dates: bool = True,
) -> DataFrame:
    """Read a file of any size with Spark's CSV source; ``row_seq`` preserves file order.

    A record with a value beyond the header's last column fails the job, as its fields have shifted.

    Args:
        spark: The Spark session.
        path: Path to a single CSV file with a header.
        household_id: The household that the rows belong to.
        multi_line: Allow line breaks in quoted fields. This forces one task to read the whole file.
        strict_dates: Fail on unparseable dates instead of treating them as null.
    """
    reader = spark.read.options(header=True, escape='"', multiLine=multi_line)
    header_df = reader.csv(str(path))
    if len(header_df.inputFiles()) != 1:
        raise ValueError(
            f"{path} must be one file: several could differ in their columns"
        )
    require_columns(header_df, REQUIRED_HEADERS, str(path))
    raw_df = reader.schema(f"{header_df.schema.toDDL()}, _surplus string").csv(
        str(path)
    )

    def get_nullable_field(header: str) -> Column:
        value = (
            raw_df[header] if header in raw_df.columns else F.lit(None).cast("string")
        )
        return F.when(~value.isin(*MISSING_MARKERS), value)

    # Each task reads one file block, which has fewer records than bytes, so row_seq is unique.
    index_in_block = F.monotonically_increasing_id() % _RECORDS_PER_TASK
    text_df = raw_df.select(
        (F.col("_metadata.file_block_start") + index_in_block).alias("row_seq"),
        F.lit(household_id).cast("bigint").alias("household_id"),
        *(
            get_nullable_field(header).alias(column)
            for column, header in HEADERS.items()
        ),
        "_surplus",
    )
    extra_fields_error = F.raise_error(
        F.concat(F.lit("more fields than the header: "), "_surplus")
    )
    text_df = text_df.filter(
        F.when(F.col("_surplus").isNull(), True).otherwise(extra_fields_error)
    )
    date_text = F.col("date_text")
    txn_ts = parse_timestamp(date_text)
    if strict_dates:
        date_error = F.raise_error(F.concat(F.lit("unreadable date: "), date_text))
        txn_ts = F.coalesce(txn_ts, F.when(date_text.isNotNull(), date_error))
    typed_df = text_df.withColumns(
        {"txn_ts": txn_ts, "amount": parse_amount(F.col("amount_text"))}
    )
    return typed_df.drop("date_text", "amount_text", "_surplus")
