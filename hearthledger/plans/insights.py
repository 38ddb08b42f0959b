"""Pattern detection, matching and comparison queries for checking rules and reported totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.jobs import reports
from hearthledger.operators import (
    accounts,
    matching,
    merchants,
    patterns,
    population,
    sketches,
    spending,
)
from hearthledger.plans import inputs
from hearthledger.plans.inputs import DEFAULT_POLICY
from hearthledger.policy import Policy
from hearthledger.sources.workspace import new_scratch_path


def near_duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges that exact matching misses."""
    return matching.find_near_duplicate_charges(inputs.ledger(spark, data_dir))


def transfer_pairing(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Match the outgoing and incoming legs of transfers between a household's accounts."""
    return matching.match_transfers(inputs.ledger(spark, data_dir), policy)


def missed_transfers(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find internal transfers that a household's rules misclassify as spending."""
    transfer_pairs = transfer_pairing(spark, data_dir, policy)
    return matching.missed_transfers(
        inputs.books(spark, data_dir, policy), transfer_pairs
    )


def refund_matching(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Match each refund to its most likely original purchase."""
    return matching.refund_matching(inputs.books(spark, data_dir, policy))


def merchant_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group merchant aliases linked by shared bank statement descriptions."""
    return merchants.group_merchant_aliases(inputs.ledger(spark, data_dir))


def similar_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of similar merchant names by fuzzy matching."""
    return merchants.find_similar_names(inputs.ledger(spark, data_dir))


def account_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renamed accounts and report which of their names are tracked."""
    households = inputs.households(spark, data_dir)
    return accounts.account_lineage(inputs.ledger(spark, data_dir), households)


def category_spikes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find months in which a category's spend is far above its trailing mean."""
    return spending.category_spikes(inputs.books(spark, data_dir, policy))


def recurring_charges(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find subscriptions and recurring bills, with their latest price change and active status."""
    return patterns.recurring_charges(inputs.books(spark, data_dir, policy))


def income_cadence(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each income source's payment frequency and flag overdue sources."""
    return patterns.income_cadence(inputs.books(spark, data_dir, policy))


def unusual_charges(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find purchases that are unusually large for their household and category."""
    return patterns.unusual_charges(inputs.books(spark, data_dir, policy))


def override_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest overrides where a household categorises a merchant differently from most others."""
    return population.override_suggestions(inputs.ledger(spark, data_dir))


def merchant_leaderboard(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each month's top merchants across all households, with their rank changes."""
    return population.merchant_leaderboard(inputs.books(spark, data_dir, policy))


def peer_benchmark(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Benchmark each household's monthly category spend against all households."""
    return population.peer_benchmark(inputs.books(spark, data_dir, policy))


def approx_merchant_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate households per merchant, by year and overall, from stored monthly summaries."""
    output = output or new_scratch_path(spark, "reach")
    summaries = reports.write_reach_summaries(inputs.ledger(spark, data_dir), output)
    return sketches.estimate_merchant_reach(summaries)


def approx_spend_quantiles(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate purchase amount quantiles per category and month."""
    return sketches.estimate_spend_quantiles(inputs.books(spark, data_dir, policy))


def approx_frequent_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the merchants with the most outflow transactions, with approximate counts."""
    return sketches.find_frequent_merchants(inputs.ledger(spark, data_dir))
