"""Build per-household report documents and the metrics a report page derives from them.

Each document is built from one export file and has no more entries than that file has records. The
file is read as a single value, so a document fits in memory wherever its source did. Reports over
the unbounded bank feed are published as directories of records instead; see ``jobs.reports``.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.money import AMOUNT_TYPE, TOTAL_TYPE, total
from hearthledger.operators import cashflow, trends
from hearthledger.operators.books import Books, has_flow
from hearthledger.operators.classify import INCOME, REFUND, SPEND_FLOWS
from hearthledger.policy import Policy

JSON_OPTIONS = {"ignoreNullFields": "false"}
TOTAL_COLUMNS = ("spend_rows", "total_spend", "total_income")

_RANKING_TYPE = f"array<struct<name:string, total:{TOTAL_TYPE}, count:bigint>>"
_BY_MONTH_TYPE = f"map<string, map<string, {TOTAL_TYPE}>>"

# Types of a document's seven datasets, keyed by published name and listed in output order.
DATASET_TYPES = {
    "monthly": f"array<struct<month:string, expenses:{TOTAL_TYPE}, income:{TOTAL_TYPE}, transfers:{TOTAL_TYPE}>>",
    "categories": _RANKING_TYPE,
    "catByMonth": _BY_MONTH_TYPE,
    "incomeCategories": _RANKING_TYPE,
    "incByMonth": _BY_MONTH_TYPE,
    "transactions": (
        "array<struct<Date:string, Merchant:string, Category:string, Account:string,"
        f" Spend:{AMOUNT_TYPE}, Month:string>>"
    ),
    "incomeTransactions": (
        f"array<struct<Date:string, IncomeSource:string, Amount:{AMOUNT_TYPE}, Account:string,"
        " Month:string>>"
    ),
}
SCHEMA = ", ".join(
    [
        "household_id bigint",
        *(f"{name} {dtype}" for name, dtype in DATASET_TYPES.items()),
    ]
)


def build_documents(books: Books, owners_df: DataFrame) -> DataFrame:
    """Build one nested document per key in ``owners_df``; datasets with no entries are empty.

    The datasets are unioned as separate columns and collected in a single aggregation.
    """

    def select_struct(df: DataFrame, name: str, *fields: Column | str) -> DataFrame:
        return df.select(*books.by, F.struct(*fields).alias(name))

    total_entry = F.struct("name", "total", F.col("txn_count").alias("count")).alias(
        "entry"
    )
    series_fields = (
        "rank",
        "name",
        total_entry,
        F.map_entries("by_month").alias("points"),
    )
    dfs = [
        owners_df.select(*books.by, F.lit(True).alias("wanted")),
        select_struct(
            cashflow.monthly_summary(books),
            "monthly",
            "month",
            *cashflow.MONTHLY_METRICS,
        ),
        select_struct(trends.build_category_series(books), "spent_on", *series_fields),
        select_struct(trends.build_income_series(books), "earned_from", *series_fields),
        books.rows.select(*books.by, *_listing_entries()),
    ]
    array_columns = ("monthly", "spent_on", "earned_from", "spend", "income")
    datasets = (
        F.col("monthly"),
        F.col("spent_on.entry"),
        _series_to_month_map("spent_on"),
        F.col("earned_from.entry"),
        _series_to_month_map("earned_from"),
        F.col("spend.entry"),
        F.col("income.entry"),
    )
    unioned_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return (
        books.cell_layout.arrange(unioned_df)
        .groupBy(*books.by)
        .agg(
            F.bool_or("wanted").alias("wanted"),
            *(F.sort_array(F.collect_list(name)).alias(name) for name in array_columns),
        )
        .filter("wanted")
        .select(
            *books.by,
            *(dataset.alias(name) for name, dataset in zip(DATASET_TYPES, datasets)),
        )
    )


def serialize_documents(documents_df: DataFrame) -> DataFrame:
    """Add each document's JSON ``text``, the SHA-256 ``digest`` of that text, and its totals."""
    json_text = F.to_json(F.struct("household_id", *DATASET_TYPES), JSON_OPTIONS)
    documents_df = documents_df.withColumns(
        {"text": json_text, **build_total_expressions()}
    )
    return documents_df.withColumn("digest", F.sha2("text", 256))


def _series_to_month_map(series_column: str) -> Column:
    month_maps = F.transform(
        f"{series_column}.points", lambda points: F.map_from_entries(points)
    )
    return F.map_from_arrays(f"{series_column}.name", month_maps)


def _listing_entries() -> list[Column]:
    """Return the spend and income listing entries as structs with leading sort keys."""

    def build_entry(condition: Column, **fields: str) -> Column:
        entry = F.struct(
            F.date_format("txn_ts", "yyyy-MM-dd").alias("Date"),
            *(
                F.col(column).alias(output_name)
                for output_name, column in fields.items()
            ),
            F.col("month").alias("Month"),
        )
        return F.when(
            condition, F.struct(has_flow(REFUND), "row_seq", entry.alias("entry"))
        )

    spend = build_entry(
        has_flow(*SPEND_FLOWS),
        Merchant="merchant",
        Category="category",
        Account="account_name",
        Spend="spend",
    )
    income = build_entry(
        has_flow(INCOME),
        IncomeSource="income_source",
        Amount="amount",
        Account="account_name",
    )
    return [spend.alias("spend"), income.alias("income")]


def flatten_documents(documents_df: DataFrame) -> DataFrame:
    """Flatten documents to one numbered row per array element or nested map entry."""
    null_string = F.lit(None).cast("string")

    def build_entry(name: Column, month: Column, amount: Column) -> Column:
        amount = amount.cast(TOTAL_TYPE)
        return F.struct(
            name.alias("name"), month.alias("month"), amount.alias("amount")
        )

    def flatten_ranking(dataset: str) -> Column:
        return F.transform(
            dataset, lambda item: build_entry(item["name"], null_string, item["total"])
        )

    def flatten_month_map(dataset: str) -> Column:
        def flatten_series(series: Column) -> Column:
            name = series["key"]
            points = F.map_entries(series["value"])
            return F.transform(
                points, lambda point: build_entry(name, point["key"], point["value"])
            )

        return F.flatten(F.transform(F.map_entries(dataset), flatten_series))

    def flatten_listing(dataset: str, name_field: str, amount_field: str) -> Column:
        return F.transform(
            dataset,
            lambda item: build_entry(
                item[name_field], item["Month"], item[amount_field]
            ),
        )

    flattened = F.array(
        F.transform(
            "monthly",
            lambda item: build_entry(null_string, item["month"], item["expenses"]),
        ),
        flatten_ranking("categories"),
        flatten_month_map("catByMonth"),
        flatten_ranking("incomeCategories"),
        flatten_month_map("incByMonth"),
        flatten_listing("transactions", "Merchant", "Spend"),
        flatten_listing("incomeTransactions", "IncomeSource", "Amount"),
    )
    entries_by_dataset = F.map_from_arrays(F.lit(list(DATASET_TYPES)), flattened)
    return (
        documents_df.select(
            "household_id", F.explode(entries_by_dataset).alias("dataset", "entries")
        )
        .select(
            "household_id", "dataset", F.posexplode("entries").alias("place", "entry")
        )
        .withColumn("position", (F.col("place") + 1).cast("bigint"))
        .select("household_id", "dataset", "position", "entry.*")
    )


def _sum_amounts(amounts: Column) -> Column:
    return F.aggregate(
        amounts,
        F.lit(0).cast(TOTAL_TYPE),
        lambda acc, amount: (acc + amount).cast(TOTAL_TYPE),
    )


def build_total_expressions() -> dict[str, Column]:
    """Return expressions for the spend listing's row count and the spend and income totals."""
    expressions = (
        F.array_size("transactions").cast("bigint"),
        _sum_amounts(F.col("transactions.Spend")),
        _sum_amounts(F.col("incomeTransactions.Amount")),
    )
    return dict(zip(TOTAL_COLUMNS, expressions))


def compute_document_totals(documents_df: DataFrame) -> DataFrame:
    """Evaluate :func:`build_total_expressions` for each household's document."""
    return documents_df.withColumns(build_total_expressions()).select(
        "household_id", *TOTAL_COLUMNS
    )


def opening_view(documents_df: DataFrame, policy: Policy) -> DataFrame:
    """Compute each page's initial view: summary metrics and the latest month's top entries."""
    completed_months = F.filter(
        "monthly", lambda item: item["month"] != policy.current_month
    )
    summary_columns = {
        "latest_month": F.try_element_at("monthly", F.lit(-1))["month"],
        "total_income": _sum_amounts(completed_months["income"]),
        "total_spend": _sum_amounts(completed_months["expenses"]),
    }
    charts = {
        "top_category": ("transactions", "Category", "Spend"),
        "top_merchant": ("transactions", "Merchant", "Spend"),
        "top_source": ("incomeTransactions", "IncomeSource", "Amount"),
    }

    def build_chart_entries(
        chart: str, dataset: str, name_field: str, amount_field: str
    ) -> Column:
        return F.transform(
            F.filter(dataset, lambda item: item["Month"] == F.col("latest_month")),
            lambda item: F.struct(
                F.lit(chart).alias("chart"),
                item[name_field].alias("name"),
                item[amount_field].alias("amount"),
            ),
        )

    def get_top_name(chart: str) -> Column:
        sort_key = F.struct((-F.col("total")).alias("shortfall"), "name")
        is_candidate = (F.col("chart") == chart) & F.col("name").isNotNull()
        return F.min(F.when(is_candidate, sort_key))["name"]

    chart_entries = F.concat(
        *(build_chart_entries(chart, *fields) for chart, fields in charts.items())
    )
    savings_rate = cashflow.savings_rate(F.col("total_income"), F.col("total_spend"))
    is_category_chart = F.col("chart") == "top_category"
    return (
        documents_df.withColumns(summary_columns)
        .select("household_id", *summary_columns, F.inline_outer(chart_entries))
        .groupBy("household_id", *summary_columns, "chart", "name")
        .agg(total("amount").alias("total"), F.count("chart").alias("rows"))
        .groupBy("household_id", *summary_columns)
        .agg(
            savings_rate.alias("savings_rate"),
            *(get_top_name(chart).alias(chart) for chart in charts),
            F.sum(F.when(is_category_chart, F.col("rows")).otherwise(0)).alias(
                "month_rows"
            ),
            total("total", is_category_chart).alias("month_spend"),
        )
    )
