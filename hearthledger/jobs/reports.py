"""Jobs that write reports from the bank feed."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.functions.money import TOTAL_TYPE, total
from hearthledger.operators import cashflow, listings, rankings, sketches, trends
from hearthledger.operators.books import Books
from hearthledger.operators.documents import JSON_OPTIONS
from hearthledger.session import run_concurrently
from hearthledger.sources.store import VersionedStore

# Maps each published dataset to its report function and its amount column.
DATASETS = {
    "monthly": (cashflow.monthly_summary, "expenses"),
    "categories": (rankings.category_totals, "total"),
    "catByMonth": (trends.category_by_month, "total"),
    "incomeCategories": (rankings.income_by_source, "total"),
    "incByMonth": (trends.income_by_month, "total"),
    "transactions": (listings.expense_list, "spend"),
    "incomeTransactions": (listings.income_list, "amount"),
}


def publish(books: Books, folder: str, compression: str | None = None) -> None:
    """Atomically replace the seven report datasets in ``folder`` with folders of JSON records.

    Every record repeats its field names, so a ``compression`` such as "gzip" greatly reduces size.
    """
    books = books.for_many_reports()
    spark = books.labelled.sparkSession
    store = VersionedStore(spark, folder)

    def write_dataset(dataset: str, version: int) -> None:
        build_report, _ = DATASETS[dataset]
        writer = build_report(books).write.options(**JSON_OPTIONS)
        writer.json(store.path(dataset, version), compression=compression)

    with store.new_version() as version:
        run_concurrently(
            spark, *(partial(write_dataset, dataset, version) for dataset in DATASETS)
        )


def read_published_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published datasets and return each one's record count and total per household."""
    store = VersionedStore(spark, folder)

    def read_amounts(dataset: str, column: str) -> DataFrame:
        reader = spark.read.format("json").schema(
            f"household_id bigint, {column} {TOTAL_TYPE}"
        )
        records = store.latest(dataset, reader.option("mode", "FAILFAST"))
        return records.toDF("household_id", "amount").withColumn(
            "dataset", F.lit(dataset)
        )

    amount_dfs = (
        read_amounts(dataset, column) for dataset, (_, column) in DATASETS.items()
    )
    return (
        reduce(DataFrame.unionByName, amount_dfs)
        .groupBy("household_id", "dataset")
        .agg(F.count("*").alias("entries"), total("amount").alias("total"))
    )


def write_reach_summaries(ledger: DataFrame, folder: str) -> DataFrame:
    """Replace the monthly merchant summaries in ``folder``, and return them."""
    store = VersionedStore(ledger.sparkSession, folder)
    with store.new_version() as version:
        return store.write(
            "merchant_months", version, sketches.build_reach_sketches(ledger)
        )
