"""Classification of transactions as expenses, refunds, income or transfers.

All flow types except refunds can be determined from the row and its household's rules. Refunds
depend on the household's other rows, so :func:`label` flags candidates as ``refundable`` and
:class:`~hearthledger.operators.books.Books` assigns their final flow type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.months import in_years, month_of
from hearthledger.operators import rulebook
from hearthledger.operators.dedup import (
    HOUSEHOLD_KEYS,
    IDENTITY_COLUMNS,
    deduplicate_transactions,
)
from hearthledger.operators.layout import DISTRIBUTED_LAYOUT, Layout, apply_by_layout
from hearthledger.policy import Policy
from hearthledger.sources.rules import Rules

EXPENSE = "expense"
REFUND = "refund"
INCOME = "income"
TRANSFER_IN = "transfer_in"
TRANSFER_OUT = "transfer_out"
IGNORED = "ignored"

SPEND_FLOWS = (EXPENSE, REFUND)
OUTGOING_FLOWS = (EXPENSE, TRANSFER_OUT)
REPORTED_FLOWS = (EXPENSE, REFUND, INCOME, TRANSFER_IN)

# Reserved source labels that let a rule mark an inflow as non-income.
TRANSFER_LABEL = "_transfer"
REFUND_LABEL = "_refund"


def filter_in_scope(
    df: DataFrame, rules: Rules, layout: Layout = DISTRIBUTED_LAYOUT
) -> DataFrame:
    """Return rows for tracked accounts in the reporting years, with their rules attached."""
    period_rows = df.filter(in_years("txn_ts", rules.policy.years))
    return rulebook.attach_rules(period_rows, rules, layout).filter(
        rulebook.is_tracked()
    )


def deduplicate_in_scope(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate raw rows and apply :func:`filter_in_scope` in the same shuffle."""
    return apply_by_layout(
        ledger,
        lambda df, layout: filter_in_scope(deduplicate_transactions(df), rules, layout),
    )


def flow_from_source(source: Column) -> Column:
    """Map an inflow's source label to its flow type."""
    non_income_flow = F.when(source == TRANSFER_LABEL, TRANSFER_IN).when(
        source == REFUND_LABEL, REFUND
    )
    return non_income_flow.otherwise(INCOME)


def label(
    scoped: DataFrame, policy: Policy, by: Sequence[str] = HOUSEHOLD_KEYS
) -> DataFrame:
    """Apply category overrides and assign each row a flow type, pending refund classification."""
    amount = F.col("amount")
    category = F.col("category")
    source = F.col("source")
    rule_label = F.get(rulebook.matching_income_rules(), 0)["source_label"]
    transfer_label = F.when(
        category.isin(*policy.income_transfer_categories), TRANSFER_LABEL
    )
    explicit_source = F.coalesce("rule_label", transfer_label)
    flow = (
        F.when((amount < 0) & F.col("stays_within"), TRANSFER_OUT)
        .when(amount < 0, EXPENSE)
        .when(amount.isNull() | (amount == 0), IGNORED)
        .otherwise(flow_from_source(source))
    )
    return (
        scoped.withColumn("rule_label", F.when(amount > 0, rule_label))
        .withColumn("category", rulebook.corrected_category())
        .withColumn("stays_within", rulebook.transfer_reason(policy).isNotNull())
        .withColumn(
            "source",
            F.coalesce(explicit_source, category, F.lit(policy.uncategorised_source)),
        )
        .select(
            *by,
            "row_seq",
            *IDENTITY_COLUMNS,
            "category",
            "rule_label",
            month_of("txn_ts").alias("month"),
            flow.alias("flow"),
            F.when(amount > 0, source).alias("income_source"),
            ((amount > 0) & explicit_source.isNull() & category.isNotNull()).alias(
                "refundable"
            ),
        )
    )
