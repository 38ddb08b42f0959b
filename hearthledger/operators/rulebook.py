"""Join each household's rules to its transactions and evaluate them per row.

The three rule tables are aggregated into one row per household, so a single join attaches all of a
transaction's rules. Households with more than ``MANY_RULES`` are treated as skewed: their rules are
not aggregated, and only their rows go through extra joins to the rules that can apply to them. The
column expressions below read the attached columns.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.text import contains_any
from hearthledger.operators.layout import DISTRIBUTED_LAYOUT, Layout
from hearthledger.operators.skew import find_skewed_keys, lookup, split_by_keys
from hearthledger.operators.substrings import join_on_substring
from hearthledger.policy import Policy
from hearthledger.sources.rules import Rules

MANY_RULES = 64

_LIST_COLUMNS = (
    "tracked_accounts",
    "card_keywords",
    "transfer_merchants",
    "transfer_keywords",
)
_OVERRIDE_FIELDS = ("override_id", "merchants", "from_category", "to_category")
_INCOME_RULE_FIELDS = (
    "rule_id",
    "source_label",
    "statement_contains",
    "merchant_contains",
    "merchant_exact",
)


def attach_rules(
    rows: DataFrame, rules: Rules, layout: Layout = DISTRIBUTED_LAYOUT
) -> DataFrame:
    """Add the household's list columns and its ordered ``overrides`` and ``income_rules``."""
    household_ids = rules.overrides.select("household_id").union(
        rules.income_rules.select("household_id")
    )
    skewed_keys = find_skewed_keys(household_ids, "household_id", MANY_RULES)
    if skewed_keys is None:
        return _attach_aggregated_rules(rows, rules, layout)
    skewed_overrides, overrides = split_by_keys(rules.overrides, skewed_keys)
    skewed_income_rules, income_rules = split_by_keys(rules.income_rules, skewed_keys)
    skew_markers = skewed_keys.withColumn("crowded_id", F.col("household_id"))
    households = rules.households.join(skew_markers, "household_id", "full")
    rows = _attach_aggregated_rules(
        rows, Rules(households, overrides, income_rules), layout, "crowded_id"
    )

    # The predicate uses both sides of the join and the repartition uses every column. This blocks
    # per-branch predicate pushdown and column pruning, so all branches share one scan of the rows.
    is_skewed = F.col("crowded_id").eqNullSafe(F.col("household_id"))
    skewed_rows = rows.filter(is_skewed).repartition(*rows.columns)
    skewed_rows = _attach_overrides_by_merchant(
        _attach_income_rules_by_text(skewed_rows, skewed_income_rules), skewed_overrides
    )
    return rows.filter(~is_skewed).unionByName(skewed_rows).drop("crowded_id")


def compute_rule_digests(rules: Rules) -> DataFrame:
    """Compute a ``rules_digest`` per household to detect changes to its rules or the policy."""
    policy = F.lit(repr(replace(rules.policy, today=None)))
    entry_hash = F.sha2(
        F.concat(
            policy, F.to_json(F.struct(*_LIST_COLUMNS, "override", "income_rule"))
        ),
        256,
    )
    # Summing the hashes is order-independent and avoids collecting the entries into a list.
    digest = F.sum(F.conv(F.substring(entry_hash, 1, 16), 16, 10).cast("decimal(20,0)"))
    return _entries(rules).groupBy("household_id").agg(digest.alias("rules_digest"))


def _entries(rules: Rules, *extra_columns: str) -> DataFrame:
    entries = rules.households.select("household_id", *_LIST_COLUMNS, *extra_columns)
    for rule_table in (
        rules.overrides.select(
            "household_id", F.struct(*_OVERRIDE_FIELDS).alias("override")
        ),
        rules.income_rules.select(
            "household_id", F.struct(*_INCOME_RULE_FIELDS).alias("income_rule")
        ),
    ):
        entries = entries.unionByName(rule_table, allowMissingColumns=True)
    return entries


def _attach_aggregated_rules(
    rows: DataFrame, rules: Rules, layout: Layout, *extra_columns: str
) -> DataFrame:
    grouped_entries = layout.arrange(_entries(rules, *extra_columns)).groupBy(
        "household_id"
    )
    household_rules = grouped_entries.agg(
        *(
            F.any_value(name, True).alias(name)
            for name in (*_LIST_COLUMNS, *extra_columns)
        ),
        F.sort_array(F.collect_list("override")).alias("overrides"),
        F.sort_array(F.collect_list("income_rule")).alias("income_rules"),
    )
    if layout.is_gathered:
        return rows.join(household_rules.hint("merge"), "household_id", "left")
    return lookup(rows, household_rules, ["household_id"])


def _attach_overrides_by_merchant(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Attach the overrides that list each row's merchant."""
    join_key = F.struct("household_id", "merchant")
    merchant_overrides = (
        overrides.withColumn("merchant", F.explode(F.array_distinct("merchants")))
        .withColumn("merchants", F.array("merchant"))
        .groupBy(join_key.alias("shop"))
        .agg(F.sort_array(F.collect_list(F.struct(*_OVERRIDE_FIELDS))).alias("own"))
    )
    rows = lookup(rows.withColumn("shop", join_key), merchant_overrides, ["shop"])
    return rows.withColumn("overrides", F.coalesce("own", "overrides")).drop(
        "own", "shop"
    )


def _attach_income_rules_by_text(rows: DataFrame, income_rules: DataFrame) -> DataFrame:
    """Attach the income rules with a pattern found in each inflow's merchant or statement."""
    texts = F.when(F.col("amount") > 0, F.array("merchant", "original_statement"))
    rows = rows.withColumn("payment", F.struct("household_id", texts.alias("texts")))
    payments = (
        rows.select("payment")
        .distinct()
        .select("payment", F.struct("payment.household_id").alias("owner"))
        .withColumn("text", F.explode_outer("payment.texts"))
    )
    statement_patterns = F.coalesce("statement_contains", F.array())
    patterns = F.array_union(
        statement_patterns, F.array("merchant_contains", "merchant_exact")
    )
    household_key = F.struct("household_id").alias("owner")
    rule_patterns = income_rules.select(
        *_INCOME_RULE_FIELDS, household_key, F.explode(patterns).alias("fragment")
    )
    # Hint a sort-merge join: Spark underestimates the exploded rules and might broadcast them.
    matched_rules = (
        join_on_substring(payments, rule_patterns.hint("merge"), ["owner"])
        .groupBy("payment")
        .agg(F.sort_array(F.collect_set(F.struct(*_INCOME_RULE_FIELDS))).alias("own"))
    )
    rows = lookup(rows, matched_rules, ["payment"])
    return rows.withColumn("income_rules", F.coalesce("own", "income_rules")).drop(
        "own", "payment"
    )


def is_tracked() -> Column:
    """Return whether the row's account is included in reports; never null."""
    return F.coalesce(
        F.array_contains("tracked_accounts", F.col("account_name")), F.lit(False)
    )


def _may_be_overridden() -> Column:
    return F.array_contains("overrides.from_category", F.col("category"))


def _override_matches(override: Column, category: Column) -> Column:
    merchant_matches = F.array_contains(override["merchants"], F.col("merchant"))
    return (category == override["from_category"]) & merchant_matches


def corrected_category() -> Column:
    """Return the category after applying the overrides in order, each to the previous result."""

    def apply_override(category: Column, rule: Column) -> Column:
        return F.when(_override_matches(rule, category), rule["to_category"]).otherwise(
            category
        )

    corrected = F.aggregate("overrides", F.col("category"), apply_override)
    return F.when(_may_be_overridden(), corrected).otherwise(F.col("category"))


def applied_overrides() -> Column:
    """Return the overrides applied to the row, in order; empty or null if none matched."""

    def append_if_matched(acc: Column, rule: Column) -> Column:
        category = F.coalesce(
            F.try_element_at(acc, F.lit(-1))["to_category"], F.col("category")
        )
        return F.when(
            _override_matches(rule, category), F.array_append(acc, rule)
        ).otherwise(acc)

    return F.when(
        _may_be_overridden(),
        F.aggregate("overrides", F.slice("overrides", 1, 0), append_if_matched),
    )


def transfer_reason(policy: Policy) -> Column:
    """Return the first matching reason to classify an outflow as an internal transfer, or null."""
    category = F.col("category")
    merchant = F.col("merchant")
    is_own_card = contains_any(F.lower(merchant), F.col("card_keywords"))
    is_own_bank = F.array_contains("transfer_merchants", merchant)
    is_own_account = contains_any(
        F.upper("original_statement"), F.col("transfer_keywords")
    )
    is_transfer = category == policy.transfer_category
    return (
        F.when(category.isin(*policy.transfer_categories), "category")
        .when((category == policy.card_payment_category) & is_own_card, "card_payment")
        .when(is_transfer & is_own_bank, "merchant")
        .when(is_transfer & is_own_account, "statement")
    )


def transfer_matches(policy: Policy) -> dict[str, Column]:
    """Return all entries that match the outflow in each of the household's transfer lists."""
    merchant = F.col("merchant")
    merchant_lower = F.lower(merchant)
    statement_upper = F.upper("original_statement")
    matchers = {
        "card_keywords": (
            policy.card_payment_category,
            lambda keyword: merchant_lower.contains(keyword),
        ),
        "transfer_merchants": (policy.transfer_category, lambda name: merchant == name),
        "transfer_keywords": (
            policy.transfer_category,
            lambda keyword: statement_upper.contains(keyword),
        ),
    }
    return {
        name: F.when(F.col("category") == category, F.filter(name, predicate))
        for name, (category, predicate) in matchers.items()
    }


def matching_income_rules() -> Column:
    """Return the income rules with any condition matching the row; the first sets its label."""
    merchant = F.col("merchant")
    return F.filter(
        "income_rules",
        lambda rule: contains_any(
            F.col("original_statement"), rule["statement_contains"]
        )
        | merchant.contains(rule["merchant_contains"])
        | (merchant == rule["merchant_exact"]),
    )
