"""Discover, parse and validate the CSV exports in household folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions import csv_text
from hearthledger.functions.csv_text import HEADERS, REQUIRED_HEADERS
from hearthledger.functions.values import parse_amount, parse_timestamp
from hearthledger.operators.dedup import IDENTITY_COLUMNS
from hearthledger.operators.skew import lookup, rank_within_groups
from hearthledger.sources.export_folders import with_text
from hearthledger.sources.workspace import materialise

STATUS_OK = "ok"

# Exports are ordered from oldest to newest by these columns.
EXPORT_ORDER = ("modified_at", "file_name", "export_id")
FILE_COLUMNS = ("export_id", "household_id", "file_name", "modified_at")

_STRUCTURAL_ERRORS = ("not_utf8", "empty", "malformed", "missing_column")
_VALIDATION_FLAGS = (*_STRUCTURAL_ERRORS, "has_statement", "bad_date", "bad_amount")
_RECORDS_PER_CHUNK = 1024


def is_export() -> Column:
    """Return whether a file is a transactions export, based only on its name."""
    name = F.col("file_name")
    is_visible = ~name.contains("/") & ~name.startswith(".")
    return name.endswith(".csv") & is_visible & F.lower(name).contains("transaction")


def summarise_export_folders(files_df: DataFrame) -> DataFrame:
    """Return each folder's latest export, if any, with counts of exports and ignored files."""
    return (
        files_df.groupBy("household_id")
        .agg(
            F.max(F.when(is_export(), F.struct(*EXPORT_ORDER))).alias("newest"),
            F.count_if(is_export()).alias("exports"),
            F.count_if(~is_export()).alias("ignored_files"),
        )
        .select(
            "household_id",
            "newest.export_id",
            "newest.file_name",
            "newest.modified_at",
            "exports",
            "ignored_files",
        )
    )


def get_latest_exports(exports_df: DataFrame, limit: int = 1) -> DataFrame:
    """Return each household's latest ``limit`` exports, ranked by ``age`` (1 is the latest)."""
    newest_first = [F.desc(column) for column in EXPORT_ORDER]
    return rank_within_groups(exports_df, ["household_id"], newest_first, limit, "age")


def filter_by_exports(df: DataFrame, exports_df: DataFrame) -> DataFrame:
    """Keep the files or records whose ``export_id`` appears in ``exports_df``."""
    return lookup(df, exports_df.select("export_id"), ["export_id"], "left_semi")


def parse_exports(files_df: DataFrame, keep_extra_columns: bool = False) -> DataFrame:
    """Parse exports into typed records, numbered from 1, with validation flags.

    Each file also yields its header as record 0, so files with no data are retained. Records are
    repartitioned in chunks so that a very large export is parsed by many tasks.
    """

    def parse_field_at(index: Column) -> Column:
        return csv_text.parse_field(F.get("fields", index))

    values = F.struct(
        *(parse_field_at(F.col("places")[column]).alias(column) for column in HEADERS)
    )
    extra_values = F.transform_values(
        "extra_places", lambda _, index: parse_field_at(index)
    )
    # Emit values through a generator to block predicate pushdown. A filter pushed further down
    # would split the record again for every date format attempted.
    return (
        _split_records(with_text(files_df.filter(is_export())))
        .repartition("export_id", F.floor(F.col("row_no") / _RECORDS_PER_CHUNK))
        .withColumn("fields", csv_text.split_fields(F.col("record")))
        .select("*", F.inline(F.array(values)))
        .withColumn("txn_ts", parse_timestamp(F.col("date_text")))
        .withColumn("amount", parse_amount(F.col("amount_text")))
        .select(
            *FILE_COLUMNS,
            F.coalesce("row_no", F.lit(0)).cast("bigint").alias("row_no"),
            *IDENTITY_COLUMNS,
            "category",
            *([extra_values.alias("extra_columns")] if keep_extra_columns else []),
            "not_utf8",
            F.col("width").isNull().alias("empty"),
            (F.col("cut_off") | (F.array_size("fields") > F.col("width"))).alias(
                "malformed"
            ),
            "missing_column",
            (F.col("places.original_statement") >= 0).alias("has_statement"),
            (F.col("date_text").isNotNull() & F.col("txn_ts").isNull()).alias(
                "bad_date"
            ),
            (F.col("amount_text").isNotNull() & F.col("amount").isNull()).alias(
                "bad_amount"
            ),
        )
    )


def _split_records(files_df: DataFrame) -> DataFrame:
    """Split files into raw records, each with the column indices from its file's header."""

    def get_column_index(header_name: Column | str) -> Column:
        return (F.array_position("header", header_name) - 1).cast("int")

    missing_headers = F.array_except(F.lit(list(REQUIRED_HEADERS)), "header")
    extra_headers = F.array_except("header", F.lit(list(HEADERS.values())))
    file_metadata = {
        "not_utf8": F.col("csv_text").isNull(),
        "width": F.array_size("header"),
        "places": F.struct(
            *(
                get_column_index(header).alias(column)
                for column, header in HEADERS.items()
            )
        ),
        "extra_places": F.map_from_arrays(
            extra_headers, F.transform(extra_headers, get_column_index)
        ),
        "missing_column": F.array_size(missing_headers) > 0,
        "cut_off": csv_text.has_unclosed_quote(F.try_element_at("records", F.lit(-1))),
    }
    return (
        files_df.withColumn("records", csv_text.split_records(F.col("csv_text")))
        .withColumn("titles", csv_text.split_fields(F.get("records", 0)))
        .withColumn("header", F.transform("titles", csv_text.field_text))
        .withColumns(file_metadata)
        .select(
            *FILE_COLUMNS,
            *file_metadata,
            F.posexplode_outer("records").alias("row_no", "record"),
        )
    )


def parse_and_materialise(
    files_df: DataFrame, keep_extra_columns: bool = False
) -> DataFrame:
    """Materialise :func:`parse_exports` output for jobs that validate and then reuse records."""
    return materialise(parse_exports(files_df, keep_extra_columns), "export-records")


def validate_exports(records_df: DataFrame) -> DataFrame:
    """Return each parsed export's ``status`` and, if it has no structural errors, its counts.

    An unparseable date fails the file, since the row would be silently excluded from every month.
    An unparseable amount is only counted.
    """
    is_data = F.col("row_no") > 0
    structural_error = F.coalesce(
        *(F.when(F.bool_or(flag), flag) for flag in _STRUCTURAL_ERRORS)
    )
    metrics = {
        "records": F.count_if(is_data),
        "bad_dates": F.count_if(is_data & F.col("bad_date")),
        "bad_amounts": F.count_if(is_data & F.col("bad_amount")),
        "has_statement": F.bool_or("has_statement"),
    }
    status = F.coalesce(
        structural_error,
        F.when(metrics["bad_dates"] > 0, "bad_date").otherwise(STATUS_OK),
    )
    return records_df.groupBy(*FILE_COLUMNS).agg(
        status.alias("status"),
        *(
            F.when(structural_error.isNull(), metric).alias(name)
            for name, metric in metrics.items()
        ),
    )


def filter_valid_exports(validation_df: DataFrame) -> DataFrame:
    """Keep the exports that passed validation."""
    return validation_df.filter(F.col("status") == STATUS_OK)


def transactions(records_df: DataFrame) -> DataFrame:
    """Convert parsed data records to ledger rows; ``row_seq`` is the record number in its file."""
    data_df = records_df.filter(F.col("row_no") > 0)
    return data_df.drop(*_VALIDATION_FLAGS).withColumnRenamed("row_no", "row_seq")


def get_valid_transactions(
    records_df: DataFrame, validation_df: DataFrame
) -> DataFrame:
    """Return the ledger rows from exports that passed validation."""
    return filter_by_exports(
        transactions(records_df), filter_valid_exports(validation_df)
    )
