"""Merge and compare a household's overlapping exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthledger.functions.money import total
from hearthledger.functions.months import day_of, month_of
from hearthledger.operators import exports
from hearthledger.operators.books import Books, has_flow
from hearthledger.operators.classify import INCOME, SPEND_FLOWS
from hearthledger.operators.dedup import (
    TRANSACTION_COLUMNS,
    TRANSACTION_KEY,
    first_import_agg,
    aggregate_by_transaction,
)
from hearthledger.operators.exports import EXPORT_ORDER, FILE_COLUMNS
from hearthledger.operators.skew import lookup, rank_within_groups
from hearthledger.sources.rules import Rules

OBSERVATION_COLUMNS = (*EXPORT_ORDER, "row_no", *TRANSACTION_COLUMNS)


def build_observations(df: DataFrame) -> DataFrame:
    """Deduplicate transactions per export, keeping the first record and a count of ``copies``."""
    aggregated_df = aggregate_by_transaction(
        df,
        first_import_agg().alias("first"),
        F.count("*").alias("copies"),
        by=FILE_COLUMNS,
    )
    return aggregated_df.withColumns(
        {"row_no": F.col("first.row_seq"), "category": F.col("first.category")}
    ).select(*OBSERVATION_COLUMNS, "copies")


def merge_observations(observations_df: DataFrame) -> DataFrame:
    """Return the latest observation of each transaction, even if newer exports omit it."""
    merged_df = aggregate_by_transaction(
        observations_df,
        F.max(F.struct(*EXPORT_ORDER, "row_no", "category")).alias("newest"),
        F.count("*").alias("exports_seen"),
    )
    return merged_df.select("*", "newest.*").select(
        *OBSERVATION_COLUMNS, "exports_seen"
    )


def _history_window() -> WindowSpec:
    """Return a window over a transaction's observations (at most one per export), oldest first."""
    return Window.partitionBy("_hash", *TRANSACTION_KEY).orderBy(*EXPORT_ORDER)


def _with_change_type(observations_df: DataFrame) -> DataFrame:
    change_type = (
        F.when(F.col("previous_export_id").isNull(), "inserted")
        .when(F.col("category").eqNullSafe(F.col("old_category")), "unchanged")
        .otherwise("updated")
    )
    return (
        observations_df.withColumn("_hash", F.xxhash64(*TRANSACTION_KEY))
        .withColumns(
            {
                "previous_export_id": F.lag("export_id").over(_history_window()),
                "old_category": F.lag("category").over(_history_window()),
            }
        )
        .withColumn("effect", change_type)
    )


def with_change_type(observations_df: DataFrame) -> DataFrame:
    """Add each observation's change type as ``effect``: inserted, updated or unchanged."""
    return _with_change_type(observations_df).select(*observations_df.columns, "effect")


def build_category_history(observations_df: DataFrame) -> DataFrame:
    """Return the category changes between consecutive observations of each transaction."""
    return (
        _with_change_type(observations_df)
        .filter(F.col("effect") == "updated")
        .select(
            "export_id",
            "row_no",
            "household_id",
            F.col("modified_at").alias("changed_at"),
            "previous_export_id",
            "old_category",
            F.col("category").alias("new_category"),
            F.row_number().over(_history_window()).cast("bigint").alias("change_no"),
        )
    )


def export_gaps(observations_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Find months where a household's latest valid export omits previously exported transactions.

    A document is built from one export, so an export covering only recent weeks drops whole months
    from the report. Those months have ``kept`` equal to 0. The bank statement column is optional
    and distinguishes transactions across files only when both files include it.
    """
    valid_exports_df = exports.filter_valid_exports(validation_df)
    latest_exports_df = exports.get_latest_exports(valid_exports_df).select(
        "household_id", F.struct("export_id", "has_statement").alias("newest")
    )
    files_df = lookup(valid_exports_df, latest_exports_df, ["household_id"])
    files_df = files_df.select("export_id", "has_statement", "newest")
    retained_count = F.col("kept")
    missing_with_statement_count = F.col("told_apart")
    dropped_count = (
        F.when(retained_count == 0, F.greatest(missing_with_statement_count, F.lit(1)))
        .when(F.col("newest.has_statement"), missing_with_statement_count)
        .otherwise(0)
    )
    return (
        aggregate_by_transaction(
            lookup(
                observations_df.dropna(subset=["txn_ts"]),
                files_df,
                ["export_id"],
                "inner",
            ),
            F.bool_or(F.col("export_id") == F.col("newest.export_id")).alias(
                "in_newest"
            ),
            F.bool_or("has_statement").alias("has_statement"),
            by=("household_id", "newest"),
        )
        .groupBy(
            "household_id", "newest", "txn_ts", "merchant", "amount", "account_name"
        )
        .agg(
            F.count_if("in_newest").alias("kept"),
            F.count_if(~F.col("in_newest") & F.col("has_statement")).alias(
                "told_apart"
            ),
        )
        .withColumns(
            {"dropped": dropped_count, "lost": dropped_count * F.col("amount")}
        )
        .groupBy("household_id", month_of("txn_ts").alias("month"), "newest.export_id")
        .agg(
            F.sum("kept").alias("kept"),
            F.sum("dropped").alias("dropped"),
            (-total("lost", F.col("amount") < 0)).alias("dropped_outflow"),
            total("lost", F.col("amount") > 0).alias("dropped_inflow"),
        )
        .filter(F.col("dropped") > 0)
    )


def pieced_together(df: DataFrame) -> DataFrame:
    """Build one history per household, taking each day from the latest export that covers it.

    An export covers the date range from its earliest record to its latest, so records removed by a
    newer export are dropped, as are undated records. ``row_seq`` sorts the latest export first.
    """
    df = df.dropna(subset=["txn_ts"]).withColumn("day", day_of("txn_ts"))
    ranges_df = df.groupBy(*FILE_COLUMNS).agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    ranges_df = rank_within_groups(
        ranges_df, ["household_id"], [F.desc(name) for name in EXPORT_ORDER], name="age"
    )
    export_by_day_df = (
        lookup(
            ranges_df,
            df.select("household_id", "day").distinct(),
            ["household_id"],
            "inner",
        )
        .filter(F.col("day").between(F.col("first"), F.col("last")))
        .groupBy("household_id", "day")
        .agg(F.min("age").alias("age"), F.min_by("export_id", "age").alias("export_id"))
    )
    history_df = lookup(
        df, export_by_day_df, ["household_id", "day", "export_id"], "inner"
    )
    return history_df.withColumn(
        "row_seq", F.shiftleft("age", 32) + F.col("row_seq")
    ).drop("age", "day")


def snapshot_diff(
    records_df: DataFrame, validation_df: DataFrame, rules: Rules
) -> DataFrame:
    """Return listing entries added or removed between a household's two latest valid exports.

    Listings are compared as multisets, so a recategorised purchase is one removal and one addition.
    """
    household_window = Window.partitionBy("household_id")
    export_signs_df = (
        exports.get_latest_exports(exports.filter_valid_exports(validation_df), 2)
        .withColumn("oldest", F.max("age").over(household_window))
        .filter(F.col("oldest") == 2)
        .select("export_id", F.when(F.col("age") == 1, 1).otherwise(-1).alias("sign"))
    )
    transactions_df = lookup(
        exports.transactions(records_df), export_signs_df, ["export_id"], "inner"
    )
    classified_df = Books.from_ledger(
        transactions_df, rules, ("household_id", "sign")
    ).rows

    def choose_by_flow(income_value: Column, spend_value: Column) -> Column:
        return F.when(has_flow(INCOME), income_value).otherwise(spend_value)

    count_delta = F.sum("sign")
    return (
        classified_df.filter(has_flow(*SPEND_FLOWS, INCOME))
        .groupBy(
            "household_id",
            choose_by_flow(F.lit("incomeTransactions"), F.lit("transactions")).alias(
                "dataset"
            ),
            day_of("txn_ts").alias("txn_date"),
            choose_by_flow(F.col("income_source"), F.col("merchant")).alias("name"),
            choose_by_flow(F.lit(None), F.col("category")).alias("category"),
            "account_name",
            choose_by_flow(F.col("amount"), F.col("spend")).alias("amount"),
        )
        .agg(
            F.when(count_delta > 0, "added").otherwise("removed").alias("change"),
            F.abs(count_delta).alias("copies"),
        )
        .filter(F.col("copies") > 0)
    )
