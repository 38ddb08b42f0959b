"""Write, read and backfill the classified ledger, which is partitioned by month for reports.

A full build writes every household. A backfill writes only the households whose rules changed,
plus a manifest of them that points readers to the backfilled version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.functions.money import AMOUNT_TYPE
from hearthledger.operators.books import Books, classify_refunds
from hearthledger.operators.layout import apply_by_layout
from hearthledger.operators.rulebook import compute_rule_digests
from hearthledger.operators.skew import lookup
from hearthledger.session import run_concurrently
from hearthledger.sources.rules import Rules
from hearthledger.sources.store import VersionedStore
from hearthledger.sources.workspace import materialise

_STORED_SCHEMA = (
    "row_seq bigint, household_id bigint, txn_ts timestamp_ntz, month string, merchant string,"
    f" category string, account_name string, amount {AMOUNT_TYPE}, flow string, spend {AMOUNT_TYPE},"
    " income_source string, step string"
)
_COLUMNS = [column.split()[0] for column in _STORED_SCHEMA.split(", ")][:-1]
_TRACKED_COLUMNS = {"category": "category", "flow": "flow", "source": "income_source"}


def write(ledger: DataFrame, rules: Rules, folder: str) -> None:
    """Replace the classified ledger in ``folder``."""
    store = VersionedStore(ledger.sparkSession, folder)
    books = Books.from_ledger(ledger, rules)
    with store.new_version() as version:
        run_concurrently(
            store.spark,
            lambda: _write_rows(books, store.path("classified", version)),
            lambda: store.write("rules", version, compute_rule_digests(rules)),
        )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the classified ledger. Filters on ``month`` and ``household_id`` prune most data."""
    store = VersionedStore(spark, folder)
    backfill_versions = store.versions_of("redone")
    base_version = max(set(store.versions) - set(backfill_versions), default=0)
    versions = [version for version in store.versions if version >= base_version]
    df = store.history("classified", spark.read.schema(_STORED_SCHEMA), versions)
    if len(versions) > 1:
        df = lookup(df, store.latest("redone"), ["household_id"])
        df = df.filter(F.col("version") == F.coalesce("redone_in", F.lit(base_version)))
    return _select_final_rows(df)


def backfill(ledger: DataFrame, rules: Rules, folder: str) -> DataFrame:
    """Reclassify the households whose rules have changed since the table was built.

    Writes and returns a change log of the rows that were ``added``, ``removed``, or ``updated``
    in category, flow or income source. A policy change reclassifies every household.
    """
    spark = ledger.sparkSession
    store = VersionedStore(spark, folder)
    before = read(spark, folder)
    with store.new_version() as version:
        digests = store.write("rules", version, compute_rule_digests(rules))
        digest_counts = (
            digests.unionByName(store.latest("rules")).groupBy(*digests.columns).count()
        )
        changed_households = (
            digest_counts.filter(F.col("count") == 1).select("household_id").distinct()
        )
        changed_households = materialise(changed_households, "edited-households")

        def filter_changed_households(df: DataFrame) -> DataFrame:
            return lookup(df, changed_households, ["household_id"], "left_semi")

        books = Books.from_ledger(filter_changed_households(ledger), rules)
        after = _write_rows(books, store.path("classified", version))
        manifest = changed_households.withColumn("redone_in", F.lit(version))
        if store.versions[-1] in store.versions_of("redone"):
            manifest = manifest.union(
                store.latest("redone").join(
                    changed_households, "household_id", "left_anti"
                )
            )
        store.write("redone", version, manifest)
        return store.write(
            "changes",
            version,
            _build_change_log(filter_changed_households(before), after),
        )


def _write_rows(books: Books, path: str) -> DataFrame:
    """Write the classified rows without repartitioning, one file per month and partition."""
    for part in books.parts or (books,):
        if part.layout.is_gathered:
            _append(part.rows.select(*_COLUMNS, F.lit("direct").alias("step")), path)
        else:
            _write_skewed_rows(part, path)
    return _select_final_rows(
        books.labelled.sparkSession.read.schema(_STORED_SCHEMA).parquet(path)
    )


def _write_skewed_rows(books: Books, path: str) -> None:
    """Write all rows in one pass, with a second pass for the few inflows that may be refunds.

    These candidates are staged as ``open``, matched against outflows, then appended as ``settled``.
    """
    step = F.when(F.col("refundable"), "open").otherwise("direct")
    df = classify_refunds(books.labelled, F.lit(False)).select(
        *_COLUMNS, step.alias("step")
    )
    reader = df.sparkSession.read.schema(_STORED_SCHEMA)
    _append(df, path)

    written_df = books.layout.own(reader.parquet(path))
    is_open = F.col("step") == "open"
    inflows = Books(
        written_df.withColumn("refundable", is_open), books.policy, is_stored=True
    ).inflows
    resolved_inflows = inflows.filter(is_open).select(
        *_COLUMNS, F.lit("settled").alias("step")
    )
    _append(resolved_inflows, path)


def _append(df: DataFrame, path: str) -> None:
    df = df.sortWithinPartitions("step", "month", "household_id")
    df.write.mode("append").partitionBy("step", "month").parquet(
        path, compression="zstd"
    )


def _select_final_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("step") != "open").select(*_COLUMNS)


def _build_change_log(before: DataFrame, after: DataFrame) -> DataFrame:
    keys = ["row_seq", "household_id"]
    old_df, new_df = (
        df.select(
            *keys, F.struct("month", "amount", *_TRACKED_COLUMNS.values()).alias(side)
        )
        for df, side in ((before, "old"), (after, "new"))
    )
    agg_exprs = [F.any_value(side, True).alias(side) for side in ("old", "new")]
    combined_df = old_df.unionByName(new_df, allowMissingColumns=True)
    change_type = F.when(F.col("old").isNull(), "added").when(
        F.col("new").isNull(), "removed"
    )
    return (
        apply_by_layout(combined_df, lambda df, _: df.groupBy(*keys).agg(*agg_exprs))
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *keys,
            *(
                F.coalesce("new", "old")[name].alias(name)
                for name in ("month", "amount")
            ),
            change_type.otherwise("updated").alias("change"),
            *(
                F.col(side)[column].alias(f"{side}_{name}")
                for name, column in _TRACKED_COLUMNS.items()
                for side in ("old", "new")
            ),
        )
    )
