"""Audit reports for rule matches and ledger reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.money import as_total, total
from hearthledger.functions.months import in_years
from hearthledger.operators import classify, rulebook
from hearthledger.operators.books import Books, has_flow, count_transactions
from hearthledger.operators.classify import OUTGOING_FLOWS, REFUND
from hearthledger.operators.dedup import first_import_agg, aggregate_by_transaction
from hearthledger.operators.layout import Layout, apply_by_layout
from hearthledger.operators.skew import prefilter_by_keys
from hearthledger.sources.rules import Rules


def find_overridden_rows(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Return rows matched by an override, with their original and final categories."""
    return (
        rulebook.attach_rules(ledger, rules)
        .withColumn("trail", rulebook.applied_overrides())
        .filter(F.array_size("trail") > 0)
        .select(
            "row_seq",
            "household_id",
            F.col("category").alias("old_category"),
            F.element_at("trail", -1)["to_category"].alias("new_category"),
            F.array_size("trail").cast("bigint").alias("hits"),
        )
    )


def find_internal_transfers(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Return outflows that are transfers within the household, with the match reason."""
    reason = rulebook.transfer_reason(rules.policy).alias("reason")
    return (
        rulebook.attach_rules(ledger.filter(F.col("amount") < 0), rules)
        .select("row_seq", "household_id", "amount", reason)
        .filter(F.col("reason").isNotNull())
    )


def get_labelled_inflows(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Return every inflow with its first matching income rule and the number of matches."""
    first_match = F.get("matching", 0)
    return (
        rulebook.attach_rules(ledger.filter(F.col("amount") > 0), rules)
        .withColumn("matching", rulebook.matching_income_rules())
        .select(
            "row_seq",
            "household_id",
            first_match["rule_id"].alias("rule_id"),
            first_match["source_label"].alias("source_label"),
            F.coalesce(F.array_size("matching"), F.lit(0))
            .cast("bigint")
            .alias("rules_matched"),
        )
    )


def _get_distinct_accounts(ledger: DataFrame) -> DataFrame:
    return ledger.select("household_id", "account_name").dropna().distinct()


def _find_unmatched_accounts(ledger: DataFrame, households: DataFrame) -> DataFrame:
    """Return each household's tracked accounts that have no ledger rows."""
    account_name = F.explode(F.array_distinct(F.array_compact("tracked_accounts")))
    tracked = households.select("household_id", account_name.alias("account_name"))
    return tracked.join(
        _get_distinct_accounts(ledger), ["household_id", "account_name"], "left_anti"
    )


def find_missing_accounts(ledger: DataFrame, households: DataFrame) -> DataFrame:
    """Return tracked accounts that have no ledger rows.

    The available account names are included because most missing accounts have been renamed.
    """
    available_accounts = (
        _get_distinct_accounts(ledger)
        .groupBy("household_id")
        .agg(
            F.count("*").alias("available_count"),
            F.array_join(F.sort_array(F.collect_list("account_name")), "; ").alias(
                "available"
            ),
        )
    )
    return (
        _find_unmatched_accounts(ledger, households)
        .join(available_accounts, "household_id", "left")
        .fillna({"available_count": 0, "available": ""})
    )


def override_audit(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Return the row count and amount affected by each override when applied in order.

    Overrides with no matches are omitted.
    """
    merchant_keys = rules.overrides.select(
        "household_id", F.explode("merchants").alias("merchant")
    )
    return (
        classify.deduplicate_in_scope(prefilter_by_keys(ledger, merchant_keys), rules)
        .select("household_id", "amount", F.inline(rulebook.applied_overrides()))
        .groupBy("override_id", "household_id", "from_category", "to_category")
        .agg(F.count("*").alias("rows_hit"), total("amount").alias("amount_hit"))
    )


def audit_income_rules(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Report whether each income rule is active, shadowed by earlier rules, or unused."""
    is_first_match = F.col("place") == 0
    usage = (
        classify.deduplicate_in_scope(ledger.filter(F.col("amount") > 0), rules)
        .select(
            "amount",
            F.posexplode(rulebook.matching_income_rules()["rule_id"]).alias(
                "place", "rule_id"
            ),
        )
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("rows_matched"),
            F.count_if(is_first_match).alias("rows_won"),
            total("amount", is_first_match).alias("amount_won"),
        )
    )
    status = (
        F.when(F.col("rows_won") > 0, "active")
        .when(F.col("rows_matched") > 0, "shadowed")
        .otherwise("unused")
    )
    return rules.income_rules.join(usage, "rule_id", "left").select(
        "rule_id",
        "household_id",
        "source_label",
        F.coalesce("rows_matched", F.lit(0)).alias("rows_matched"),
        F.coalesce("rows_won", F.lit(0)).alias("rows_won"),
        as_total(F.col("amount_won")).alias("amount_won"),
        status.alias("status"),
    )


def transfer_rule_audit(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Return the row count and amount that each transfer list entry excludes from spending.

    An outflow counts towards every entry it matches. Keywords are compared with case-normalised
    text, so a keyword in the wrong case can never match and is flagged as ``wrong_case``.
    """
    matches_by_list = rulebook.transfer_matches(rules.policy)
    join_keys = ["household_id", "list_name", "entry"]

    def explode_entries(
        df: DataFrame, entry_arrays: list[Column], *keep_columns: str
    ) -> DataFrame:
        entries_by_list = F.map_from_arrays(
            F.lit(list(matches_by_list)), F.array(*entry_arrays)
        )
        df = df.select(
            *keep_columns, F.explode(entries_by_list).alias("list_name", "entry")
        )
        return df.withColumn(
            "entry", F.explode(F.array_distinct(F.array_compact("entry")))
        )

    outflows = classify.deduplicate_in_scope(ledger.filter(F.col("amount") < 0), rules)
    outflows = outflows.withColumn("category", rulebook.corrected_category())
    usage = (
        explode_entries(
            outflows, list(matches_by_list.values()), "household_id", "amount"
        )
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("rows_caught"), (-total("amount")).alias("amount_caught")
        )
    )
    entry = F.col("entry")
    list_name = F.col("list_name")
    normalised_entry = F.when(list_name == "card_keywords", F.lower(entry)).when(
        list_name == "transfer_keywords", F.upper(entry)
    )
    status = (
        F.when(F.col("rows_caught") > 0, "active")
        .when(entry != normalised_entry, "wrong_case")
        .otherwise("unused")
    )
    entries = explode_entries(
        rules.households, [F.col(name) for name in matches_by_list], "household_id"
    )
    return entries.join(usage, join_keys, "left").select(
        *join_keys,
        F.coalesce("rows_caught", F.lit(0)).alias("rows_caught"),
        as_total(F.col("amount_caught")).alias("amount_caught"),
        status.alias("status"),
    )


def audit_expense_categories(books: Books) -> DataFrame:
    """Summarise the categories whose inflows are classified as refunds.

    A category is flagged as ``suspect`` if its refunds exceed its outflows, for example when a
    single reversed salary payment causes all wages to be classified as refunds.
    """
    is_outflow = has_flow(*OUTGOING_FLOWS)
    is_refund = has_flow(REFUND)
    return (
        books.cells.filter(F.col("category").isNotNull())
        .groupBy(*books.by, "category")
        .agg(
            count_transactions(is_outflow).alias("outflow_rows"),
            (-total("amount", is_outflow)).alias("outflow_total"),
            F.min(F.when(is_outflow, F.col("first_row_seq"))).alias("first_row_seq"),
            count_transactions(is_refund).alias("refund_rows"),
            total("amount", is_refund).alias("refund_total"),
        )
        .filter(F.col("outflow_rows") > 0)
        .withColumn("suspect", F.col("refund_total") > F.col("outflow_total"))
    )


def money_reconciliation(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Break down all imported rows and amounts by outcome: duplicate, out of scope, or flow type."""
    return apply_by_layout(
        ledger, lambda df, layout: _compute_reconciliation(df, rules, layout)
    )


def _compute_reconciliation(
    ledger: DataFrame, rules: Rules, layout: Layout
) -> DataFrame:
    transactions = aggregate_by_transaction(
        ledger, first_import_agg().alias("first"), F.count("*").alias("copies")
    )
    exclusion_reason = (
        F.when(~rulebook.is_tracked(), "untracked_account")
        .when(in_years("txn_ts", rules.policy.years), None)
        .otherwise("other_year")
    )
    # Emit one row for the first import and one for all duplicates, weighted by their count.
    weighted_entries = F.array(
        F.struct(exclusion_reason.alias("excluded"), F.lit(1).alias("weight")),
        F.struct(
            F.lit("duplicate").alias("excluded"), (F.col("copies") - 1).alias("weight")
        ),
    )
    weighted_rows = (
        rulebook.attach_rules(transactions.select("*", "first.*"), rules, layout)
        .select("*", F.inline(weighted_entries))
        .filter(F.col("weight") > 0)
    )
    # Classify excluded rows in separate groups so they cannot turn included inflows into refunds.
    group_keys = ("household_id", "excluded", "weight")
    cells = Books.from_scoped(weighted_rows, rules.policy, group_keys, layout).cells
    weight = F.col("weight")
    return cells.groupBy(
        "household_id", F.coalesce("excluded", "flow").alias("fate")
    ).agg(
        F.sum(F.col("txn_count") * weight).alias("row_count"),
        F.sum(F.col("null_amounts") * weight).alias("null_amounts"),
        as_total(F.sum(F.col("amount") * weight)).alias("total"),
    )
