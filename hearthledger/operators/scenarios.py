"""What-if analysis: compare report results across scenarios.

Both scenarios in a comparison share one scan and one deduplication pass. They are then classified
together, as separate books of the same household.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.money import as_total, total
from hearthledger.functions.months import day_of, in_years, timestamp_ntz_literal
from hearthledger.operators import classify, rulebook
from hearthledger.operators.books import Books, has_flow, count_transactions
from hearthledger.operators.cashflow import MONTHLY_METRICS, monthly_summary
from hearthledger.operators.classify import INCOME, OUTGOING_FLOWS, REFUND, SPEND_FLOWS
from hearthledger.operators.dedup import (
    deduplicate_transactions,
    first_import_agg,
    aggregate_by_transaction,
)
from hearthledger.operators.layout import DISTRIBUTED_LAYOUT, Layout, apply_by_layout
from hearthledger.operators.skew import lookup
from hearthledger.policy import Policy
from hearthledger.sources.rules import Rules
from hearthledger.sources.workspace import materialise


def _build_scenario_books(
    scoped: DataFrame, policy: Policy, layout: Layout = DISTRIBUTED_LAYOUT
) -> Books:
    return Books.from_scoped(scoped, policy, ("household_id", "scenario"), layout)


def restated_months(ledger: DataFrame, rules: Rules, closed_at: datetime) -> DataFrame:
    """Find months before ``closed_at`` whose metrics were changed by late-arriving rows.

    A late row can also restate a different month by reclassifying earlier income as refunds.
    """
    return apply_by_layout(
        ledger, lambda df, layout: _find_restated_months(df, rules, closed_at, layout)
    )


def _find_restated_months(
    ledger: DataFrame, rules: Rules, closed_at: datetime, layout: Layout
) -> DataFrame:
    transactions = aggregate_by_transaction(
        ledger,
        first_import_agg(F.col("received_at") < timestamp_ntz_literal(closed_at)).alias(
            "before"
        ),
        first_import_agg().alias("after"),
    )
    first_imports = F.create_map(F.lit("before"), "before", F.lit("after"), "after")
    scoped = (
        classify.filter_in_scope(transactions, rules, layout)
        .select("*", F.explode(first_imports).alias("scenario", "first"))
        .filter(F.col("first").isNotNull())
        .select("*", "first.*")
    )
    last_closed_month = f"{closed_at - timedelta(microseconds=1):%Y-%m}"
    scenarios = ("before", "after")
    aggregations = {
        f"{metric}_{scenario}": total(metric, F.col("scenario") == scenario)
        for metric in MONTHLY_METRICS
        for scenario in scenarios
    }
    before, after = (
        F.array(*(f"{metric}_{scenario}" for metric in MONTHLY_METRICS))
        for scenario in scenarios
    )
    return (
        monthly_summary(_build_scenario_books(scoped, rules.policy, layout))
        .filter(F.col("month") <= last_closed_month)
        .groupBy("household_id", "month")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .filter(before != after)
    )


def override_impact(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Return the categories whose spend or row count is changed by the household's overrides.

    An override moves spend between categories, and can also change a row's flow.
    """
    overrides_enabled = F.col("scenario")
    scoped = (
        classify.deduplicate_in_scope(ledger, rules)
        .withColumn("scenario", F.explode(F.lit([False, True])))
        .withColumn(
            "overrides",
            F.when(overrides_enabled, F.col("overrides")).otherwise(F.array()),
        )
    )
    return (
        _build_scenario_books(scoped, rules.policy)
        .category_cells.groupBy("household_id", "category")
        .agg(
            total("spend", ~overrides_enabled).alias("spend_without"),
            total("spend", overrides_enabled).alias("spend_with"),
            count_transactions(~overrides_enabled).alias("rows_without"),
            count_transactions(overrides_enabled).alias("rows_with"),
        )
        .withColumn("change", as_total(F.col("spend_with") - F.col("spend_without")))
        .filter((F.col("change") != 0) | (F.col("rows_with") != F.col("rows_without")))
    )


def compute_income_rule_impact(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Summarise the inflows that income rules reclassify between income, refunds and transfers.

    A rule's label determines a row's flow, so only the scenario without rules needs classifying.
    """
    scoped = (
        classify.deduplicate_in_scope(ledger, rules)
        .withColumn(
            "rule",
            F.when(F.col("amount") > 0, F.get(rulebook.matching_income_rules(), 0)),
        )
        .withColumns(
            {
                "rule_id": F.col("rule.rule_id"),
                "flow_with": classify.flow_from_source(F.col("rule.source_label")),
                "income_rules": F.slice("income_rules", 1, 0),
            }
        )
    )
    labelled = classify.label(
        scoped, rules.policy, ("household_id", "rule_id", "flow_with")
    )
    return (
        Books(labelled, rules.policy)
        .cells_by("rule_id", "flow_with")
        .filter(F.col("rule_id").isNotNull() & (F.col("flow") != F.col("flow_with")))
        .groupBy("household_id", F.col("flow").alias("flow_without"), "flow_with")
        .agg(
            F.sum("txn_count").alias("rows_moved"),
            total("amount").alias("amount_moved"),
            F.count_distinct("rule_id").alias("rule_count"),
        )
    )


def untracked_accounts(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Find active, untracked accounts and the spend and income that tracking each would add.

    Accounts affect each other only through refunds: an outflow on one reclassifies another's
    unlabelled inflows in that category as refunds. Each account's category totals are therefore
    joined to the combined totals of all tracked accounts, so no row is classified twice.
    """
    filtered_ledger = ledger.filter(
        in_years("txn_ts", rules.policy.years) & F.col("account_name").isNotNull()
    )
    untracked_account = F.when(~rulebook.is_tracked(), F.col("account_name"))
    transactions = apply_by_layout(
        filtered_ledger,
        lambda df, layout: rulebook.attach_rules(
            deduplicate_transactions(df), rules, layout
        ),
    ).withColumn("untracked", untracked_account)
    is_refund_candidate = F.col("refundable") & ~has_flow(REFUND)
    metrics = F.struct(
        F.bool_or(has_flow(*OUTGOING_FLOWS)).alias("spent"),
        (-total("amount", has_flow(*SPEND_FLOWS))).alias("spend"),
        total("amount", has_flow(INCOME)).alias("income"),
        total("amount", is_refund_candidate).alias("spend_if_turned"),
        total("amount", is_refund_candidate & has_flow(INCOME)).alias(
            "income_if_turned"
        ),
    )
    category_totals = materialise(
        classify.label(transactions, rules.policy, ("household_id", "untracked"))
        .groupBy("household_id", "untracked", "category")
        .agg(
            metrics.alias("own"),
            F.count("*").alias("rows"),
            F.max("txn_ts").alias("txn_ts"),
        ),
        "account-cells",
    )
    join_keys = ["household_id", "category"]
    tracked_totals = category_totals.filter(F.col("untracked").isNull()).select(
        *join_keys, F.col("own").alias("tracked")
    )
    has_tracked_outflow = F.coalesce("tracked.spent", F.lit(False))

    def compute_account_total(metric: str) -> Column:
        reclassified = total(
            f"own.{metric}_if_turned", F.col("own.spent") | has_tracked_outflow
        )
        return as_total(total(f"own.{metric}") - reclassified)

    def compute_net_change(metric: str) -> Column:
        reclassified = total(
            f"tracked.{metric}_if_turned", F.col("own.spent") & ~has_tracked_outflow
        )
        return as_total(compute_account_total(metric) - reclassified)

    return (
        lookup(
            category_totals.filter(F.col("untracked").isNotNull()),
            tracked_totals,
            join_keys,
        )
        .groupBy("household_id", F.col("untracked").alias("account_name"))
        .agg(
            F.sum("rows").alias("txn_count"),
            F.max(day_of("txn_ts")).alias("last_date"),
            compute_account_total("spend").alias("own_spend"),
            compute_net_change("spend").alias("added_spend"),
            compute_net_change("income").alias("added_income"),
        )
    )
