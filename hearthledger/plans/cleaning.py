"""Queries that clean and classify the raw feed and audit each step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.jobs import classified
from hearthledger.operators import audits, dedup, scenarios
from hearthledger.plans import inputs
from hearthledger.plans.inputs import DEFAULT_POLICY
from hearthledger.policy import Policy
from hearthledger.sources.workspace import new_scratch_path


def classify_ledger(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Classify rows as expense, refund, income or transfer and write them partitioned by month."""
    output = output or new_scratch_path(spark, "classified")
    classified.write(
        inputs.ledger(spark, data_dir), inputs.rules(spark, data_dir, policy), output
    )
    return classified.read(spark, output)


def ledger_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions, keeping the first import and flagging category conflicts."""
    return dedup.deduplicate_with_stats(inputs.ledger(spark, data_dir))


def apply_overrides(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the raw rows whose category is corrected by an override."""
    ledger = inputs.ledger(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    return audits.find_overridden_rows(ledger, rules)


def internal_transfers(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find raw outflows that are transfers between a household's own accounts."""
    ledger = inputs.ledger(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    return audits.find_internal_transfers(ledger, rules)


def income_rule_match(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return every raw inflow with its first matching income rule."""
    ledger = inputs.ledger(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    return audits.get_labelled_inflows(ledger, rules)


def missing_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tracked accounts missing from a household's data, and the account names present."""
    households = inputs.households(spark, data_dir)
    return audits.find_missing_accounts(inputs.ledger(spark, data_dir), households)


def override_audit(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report the row count and amount affected by each category override."""
    ledger = inputs.ledger(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    return audits.override_audit(ledger, rules)


def income_rule_audit(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report which income rules are applied, are shadowed or never match."""
    ledger = inputs.ledger(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    return audits.audit_income_rules(ledger, rules)


def transfer_rule_audit(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report which transfer keywords and merchants match outflows and which can never match."""
    ledger = inputs.ledger(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    return audits.transfer_rule_audit(ledger, rules)


def expense_categories(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List the categories whose inflows count as refunds, flagging possible misclassifications."""
    return audits.audit_expense_categories(inputs.books(spark, data_dir, policy))


def money_reconciliation(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reconcile imported row counts and amounts by processing outcome."""
    ledger = inputs.ledger(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    return audits.money_reconciliation(ledger, rules)


def restated_months(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report how rows received since the start of the previous quarter restated earlier months."""
    ledger = inputs.ledger(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    return scenarios.restated_months(ledger, rules, policy.previous_quarter_start)


def override_impact(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the impact of each household's overrides on its spend per category."""
    ledger = inputs.ledger(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    return scenarios.override_impact(ledger, rules)


def income_rule_impact(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the impact of each household's income rules on income, refunds and transfers."""
    ledger = inputs.ledger(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    return scenarios.compute_income_rule_impact(ledger, rules)


def untracked_accounts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report each household's active untracked accounts and the impact of tracking each one."""
    ledger = inputs.ledger(spark, data_dir)
    rules = inputs.rules(spark, data_dir, policy)
    return scenarios.untracked_accounts(ledger, rules)
