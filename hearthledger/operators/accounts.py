"""Detect renamed accounts from transactions that were imported under both names.

Shared transactions are aggregated per account group (the ``circle`` column): the set of accounts
they appear in. A group is keyed by its size and a hash of its accounts, so its members never need
to be collected in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.months import day_of, to_epoch_micros
from hearthledger.operators.list_linking import ListLinkingStrategy
from hearthledger.operators.rulebook import is_tracked
from hearthledger.operators.skew import lookup, with_running_total
from hearthledger.sources.workspace import materialise

_ACCOUNT_KEYS = ["household_id", "account_name"]
_CONTENT_KEYS = ["household_id", "merchant", "amount", "original_statement"]


def account_lineage(
    ledger: DataFrame, households: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Group linked accounts into lineages, each named after its most recently used account.

    A relinked card re-imports its last few weeks under a new name. Two accounts are therefore
    linked if they share at least ``min_shared`` transactions, and those make up at least half of
    one account's transactions during the overlap period.
    """
    content_hash = F.unhex(F.sha2(F.to_json(F.struct(*_CONTENT_KEYS)), 224)).alias(
        "content"
    )
    valid = ledger.dropna(subset=["account_name", "txn_ts", *_CONTENT_KEYS])
    activity = materialise(
        valid.select(*_ACCOUNT_KEYS, "txn_ts", content_hash).distinct(), "activity"
    )
    members = _find_linked_accounts(
        materialise(_build_group_memberships(activity), "circles"), min_shared
    )
    members = members.select("node.*", "root")
    last_used = activity.groupBy(*_ACCOUNT_KEYS).agg(F.max("txn_ts").alias("last_used"))
    latest_first = -to_epoch_micros(F.col("last_used"))
    lineages = (
        members.join(last_used, _ACCOUNT_KEYS)
        .groupBy("root")
        .agg(
            F.min_by("account_name", F.struct(latest_first, "account_name")).alias(
                "current_name"
            ),
            F.count("*").alias("lineage_size"),
        )
    )
    settings = households.select("household_id", "tracked_accounts")
    return lookup(
        lookup(members, lineages, ["root"]), settings, ["household_id"]
    ).select(
        *_ACCOUNT_KEYS, "current_name", "lineage_size", is_tracked().alias("tracked")
    )


def _build_group_memberships(activity: DataFrame) -> DataFrame:
    """Count the ``shared`` transactions for each account and group.

    ``before`` and ``through`` are running counts of all the account's transactions, before the
    first shared one and through the last. Subtracting them gives its count for any overlap period.
    """
    digests = (
        F.bit_xor(F.xxhash64(F.lit(salt), *_ACCOUNT_KEYS)).alias(salt) for salt in "ab"
    )
    groups = (
        activity.groupBy("txn_ts", "content")
        .agg(F.struct(F.count("*").alias("size"), *digests).alias("circle"))
        .filter(F.col("circle.size") > 1)
    )
    shared = materialise(
        lookup(activity, groups, ["txn_ts", "content"], "inner"), "shared"
    )
    member_txns = lookup(
        activity, shared.select(*_ACCOUNT_KEYS).distinct(), _ACCOUNT_KEYS, "left_semi"
    )
    counts = member_txns.groupBy(*_ACCOUNT_KEYS, "txn_ts").count()
    counts = with_running_total(
        counts, _ACCOUNT_KEYS, day_of("txn_ts"), "txn_ts", "count", "through"
    )
    return (
        lookup(shared, counts, [*_ACCOUNT_KEYS, "txn_ts"], "inner")
        .groupBy(F.struct(*_ACCOUNT_KEYS).alias("node"), "circle")
        .agg(
            F.count("*").alias("shared"),
            F.min(F.col("through") - F.col("count")).alias("before"),
            F.max("through").alias("through"),
        )
    )


def _find_linked_accounts(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Find connected components of linked accounts, pruning candidate pairs by an upper bound.

    Groups are ordered largest first, and a pair only needs to be found in the last group it shares.
    Each account's running total up to that group then bounds the pair's shared count. The bound
    must reach ``min_shared`` for both accounts and, for at least one, half of its transactions
    during that group's time span.
    """
    sort_key = F.col("circle").withField("size", -F.col("circle.size"))
    bucket = F.struct("list.size", F.shiftright("list.a", 56).alias("a"))
    entries = with_running_total(
        memberships.withColumn("list", sort_key),
        ["node"],
        bucket,
        "list",
        "shared",
        "at_most",
    )
    low_overlap = 2 * F.col("at_most") < F.col("through") - F.col("before")
    strategy = ListLinkingStrategy(
        demand=low_overlap,
        can_meet=lambda other_low_overlap: ~(low_overlap & other_low_overlap),
        best_pivots=[low_overlap, F.col("through") - F.col("before")],
        verify=lambda pairs: _linked(pairs, memberships, min_shared),
    )
    return strategy.components(
        entries.filter(F.col("at_most") >= min_shared).drop("circle")
    )


def _linked(pairs: DataFrame, memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return the pairs that meet the link criteria, joining from the account with fewer groups."""
    group_counts = memberships.groupBy("node").agg(
        F.struct(F.count("*"), "node").alias("end")
    )
    for side in ("node", "other"):
        pairs = lookup(pairs, group_counts.toDF(side, f"{side}_end"), [side], "inner")
    smaller, larger = (
        func("node_end", "other_end")["node"] for func in (F.least, F.greatest)
    )
    pairs = pairs.select(smaller.alias("node"), larger.alias("other"))
    others = memberships.select("node", "circle", "before", "through")
    others = others.toDF("other", "circle", "other_before", "other_through")

    def count_in_span(prefix: str) -> Column:
        return F.max(f"{prefix}through") - F.min(f"{prefix}before")

    shared = F.sum("shared")
    is_link = (shared >= min_shared) & (
        2 * shared >= F.least(count_in_span(""), count_in_span("other_"))
    )
    return (
        lookup(
            lookup(pairs, memberships, ["node"], "inner"),
            others,
            ["other", "circle"],
            "inner",
        )
        .groupBy("node", "other")
        .agg(is_link.alias("is_link"))
        .filter("is_link")
        .drop("is_link")
    )
