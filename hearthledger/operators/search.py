"""Batch-process a log of search and drill-down requests from the report page.

Every request is normalised to a *selection*: a household plus optional filters on month, category
or income source, and merchant substring. Selections are deduplicated, so each is evaluated once.

Substrings are first resolved to the merchants that contain them. A selection then becomes a join
key of month, name and merchant, any of which may be a wildcard. Each row is exploded into the
filter combinations its household requested, so cost scales with the number of matches rather than
rows times selections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.money import as_total, total
from hearthledger.functions.months import day_of
from hearthledger.operators.books import Books, has_flow
from hearthledger.operators.classify import INCOME, REFUND, SPEND_FLOWS
from hearthledger.operators.layout import DISTRIBUTED_LAYOUT, Layout
from hearthledger.operators.skew import lookup, rank_within_groups, with_position
from hearthledger.operators.substrings import join_on_substring
from hearthledger.sources.workspace import materialise

SPEND_KINDS = ("search", "category", "merchant")
INCOME_KINDS = ("income_source", "income_month")

_TEXT_SORT_COLUMNS = {
    "Merchant": "merchant",
    "Category": "category",
    "Account": "account_name",
}
_LISTING_KEY = ("household_id", "of_income")
_FILTER_COLUMNS = (*_LISTING_KEY, "only_month", "only_name", "fragment")
_JOIN_KEY = ("month_key", "name_key", "merchant_key")
_INCOME_FIELDS = ("row_seq", "txn_date", "income_source", "amount")
_SORT_FIELDS = ("sort_column", "ascending")


def _null_if_empty(column: str) -> Column:
    return F.nullif(F.col(column), F.lit(""))


def _parse_requests(
    requests: DataFrame, kinds: tuple[str, ...], fields: tuple[str, ...]
) -> DataFrame:
    """Return one row per request of the given kinds, with parsed ``fields`` in ``selection``.

    The page leaves stale values in fields that a request kind does not use; they are dropped here.
    Unset filters are null.
    """
    kind = F.col("request_kind")
    name_filter = (
        F.when(kind == "search", _null_if_empty("chosen_category"))
        .when(kind == "category", _null_if_empty("clicked_name"))
        .when(kind == "income_source", F.col("clicked_name"))
    )
    merchant_substring = F.when(
        kind == "merchant", _null_if_empty("clicked_name")
    ).when(kind.isin("search", "category"), _null_if_empty("search_text"))
    sort_column = F.when(
        F.col("sort_column").isin("Spend", *_TEXT_SORT_COLUMNS), F.col("sort_column")
    ).otherwise("Date")
    # A click on an income source with a null name must match no rows, rather than every source.
    is_valid = (kind != "income_source") | F.col("clicked_name").isNotNull()
    field_exprs = {
        "household_id": F.when(is_valid, F.col("household_id")),
        "of_income": kind.isin(*INCOME_KINDS),
        "only_month": F.when(kind != "category", _null_if_empty("chosen_month")),
        "only_name": name_filter,
        "fragment": F.lower(merchant_substring),
        "sort_column": sort_column,
        "ascending": F.coalesce("sort_ascending", sort_column != "Date"),
    }
    selection = F.struct(*(field_exprs[field].alias(field) for field in fields))
    return (
        requests.filter(kind.isin(*kinds))
        .select(
            "request_id", "household_id", "request_kind", selection.alias("selection")
        )
        .distinct()
    )


def _row_name() -> Column:
    return F.coalesce("income_source", "category")


def _join_selections(
    df: DataFrame,
    parsed_requests: DataFrame,
    merchants: DataFrame | None = None,
    layout: Layout = DISTRIBUTED_LAYOUT,
) -> DataFrame:
    """Join each distinct selection to the rows that match its filters.

    Substrings are matched against ``merchants``. The ``mask`` column is a bitmask of active filters.
    """
    selections = layout.own(
        parsed_requests.select("selection").distinct().select("*", "selection.*")
    )
    filters = [F.col(name) for name in ("only_month", "only_name", "fragment")]
    bits = (
        value.isNotNull().cast("int") * (1 << bit) for bit, value in enumerate(filters)
    )
    selections = selections.withColumn("mask", sum(bits))
    masks = selections.groupBy(*_LISTING_KEY).agg(F.collect_set("mask").alias("masks"))

    def build_join_key(*values: Column) -> list[Column]:
        return [
            F.when(F.getbit("mask", F.lit(bit)) == 1, value)
            .otherwise("")
            .alias(_JOIN_KEY[bit])
            for bit, value in enumerate(values)
        ]

    selection_keys = selections.filter(F.col("fragment").isNull()).withColumn(
        "merchant", F.lit("")
    )
    if merchants is not None:
        names = merchants.select("household_id", "merchant").distinct()
        texts = names.withColumn("text", F.lower("merchant"))
        searches = selections.filter(F.col("fragment").isNotNull())
        merchant_matches = join_on_substring(texts, searches, ["household_id"])
        selection_keys = selection_keys.unionByName(merchant_matches.drop("text"))
    selection_keys = selection_keys.select(
        *_LISTING_KEY,
        "mask",
        "selection",
        *build_join_key(*filters[:2], F.col("merchant")),
    )
    exploded_rows = layout.join(df, masks, _LISTING_KEY).withColumn(
        "mask", F.explode("masks")
    )
    exploded_rows = exploded_rows.select(
        "*", *build_join_key(F.col("month"), _row_name(), F.col("merchant"))
    )
    matches = layout.join(
        exploded_rows, selection_keys, [*_LISTING_KEY, "mask", *_JOIN_KEY]
    )
    return matches.select(*df.columns, "selection")


def _page_order() -> list[Column]:
    """Return sort keys covering every sort option; keys a selection does not use are null."""
    sort_column = F.col("selection.sort_column")
    ascending = F.col("selection.ascending")
    numeric_key = F.when(sort_column == "Spend", F.col("spend")).when(
        sort_column == "Date", F.unix_date("txn_date")
    )
    text_key = F.coalesce(
        *(
            F.when(sort_column == label, F.col(name))
            for label, name in _TEXT_SORT_COLUMNS.items()
        )
    )
    text_key = F.collate(text_key, "UNICODE")
    return [
        F.when(ascending, numeric_key).otherwise(-numeric_key),
        F.when(ascending, text_key).asc_nulls_last(),
        F.when(~ascending, text_key).desc_nulls_last(),
        has_flow(REFUND),
        F.col("row_seq"),
    ]


def get_spend_pages(books: Books, requests: DataFrame) -> DataFrame:
    """Return the first page of filtered, sorted spend for each search or click request.

    A category click covers all months, and a merchant click matches every name that contains the
    clicked one. Text is sorted with Unicode collation. The page limit is applied before the shuffle.
    """
    parsed_requests = _parse_requests(
        requests, SPEND_KINDS, (*_FILTER_COLUMNS, *_SORT_FIELDS)
    )

    def find_matches(subset: Books) -> DataFrame:
        spend = subset.spend.withColumns(
            {"of_income": F.lit(False), "txn_date": day_of("txn_ts")}
        )
        return _join_selections(spend, parsed_requests, subset.labelled, subset.layout)

    matches = books.stored.by_part(find_matches)
    pages = rank_within_groups(
        matches, ["selection"], _page_order(), books.policy.page_size, "position"
    )
    return lookup(
        pages, parsed_requests.select("selection", "request_id"), ["selection"], "inner"
    ).select(
        "request_id",
        "position",
        "row_seq",
        "txn_date",
        "merchant",
        "category",
        "account_name",
        "spend",
    )


def get_income_listings(books: Books, requests: DataFrame) -> DataFrame:
    """Return all payments, newest first, for each click on an income source or a month's income."""
    parsed_requests = _parse_requests(requests, INCOME_KINDS, _FILTER_COLUMNS)
    income = books.income.withColumns(
        {"of_income": F.lit(True), "txn_date": day_of("txn_ts")}
    )
    matches = _join_selections(income, parsed_requests).select(
        "selection", *_INCOME_FIELDS
    )
    matches = materialise(matches, "selected-income")
    ranked = with_position(matches, ["selection"], [-F.unix_date("txn_date")])
    return lookup(
        ranked,
        parsed_requests.select("selection", "request_id"),
        ["selection"],
        "inner",
    ).select("request_id", "position", *_INCOME_FIELDS)


def selection_totals(books: Books, requests: DataFrame) -> DataFrame:
    """Compute the count and sum of all rows matching each request, ignoring pagination."""
    parsed_requests = _parse_requests(
        requests, (*SPEND_KINDS, *INCOME_KINDS), _FILTER_COLUMNS
    )

    def find_matches(subset: Books) -> DataFrame:
        aggregates = subset.settled.filter(has_flow(*SPEND_FLOWS, INCOME)).withColumns(
            {"of_income": has_flow(INCOME), "value": F.coalesce("spend", "amount")}
        )
        return _join_selections(
            aggregates, parsed_requests, subset.labelled, subset.layout
        )

    totals = (
        books.summed_by_merchant()
        .by_part(find_matches)
        .groupBy("selection")
        .agg(F.sum("txn_count").alias("matches"), total("value").alias("total"))
    )
    return lookup(parsed_requests, totals, ["selection"]).select(
        "request_id",
        "household_id",
        "request_kind",
        F.coalesce("matches", F.lit(0)).alias("matches"),
        as_total(F.col("total")).alias("total"),
    )
