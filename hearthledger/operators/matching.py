"""Match related transactions: near-duplicate charges, transfer legs, and refunds to purchases.

These operators avoid joining raw transactions to each other. Each side is first reduced to its best
candidates per day, so the number of candidates per row is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.functions.money import total
from hearthledger.functions.months import day_of
from hearthledger.operators.books import Books, has_flow
from hearthledger.operators.classify import EXPENSE
from hearthledger.operators.dedup import deduplicate_transactions
from hearthledger.operators.layout import Layout, apply_by_layout
from hearthledger.operators.skew import (
    lookup,
    rank_within_groups,
    sequence_block,
    with_previous,
)
from hearthledger.policy import Policy
from hearthledger.sources.workspace import materialise

_MERCHANT_KEY = ["household_id", "merchant"]


def _epoch_day() -> Column:
    return F.unix_date(day_of("txn_ts")).cast("bigint")


def find_near_duplicate_charges(ledger: DataFrame, within_days: int = 3) -> DataFrame:
    """Find charges that closely follow an equal one, such as a posted charge after its pending copy."""
    charges_df = ledger.filter(F.col("amount") < 0)
    for column in ("txn_ts", "merchant", "account_name"):
        charges_df = charges_df.filter(F.col(column).isNotNull())
    # Banks that report only dates skew rows onto one timestamp, so split those by feed order.
    time_of_day = F.col("txn_ts") - day_of("txn_ts").cast("timestamp_ntz")
    minute = time_of_day.cast("interval minute")
    blocks = [F.col("day"), minute, F.when(time_of_day == minute, sequence_block())]
    return (
        with_previous(
            deduplicate_transactions(charges_df).withColumn("day", _epoch_day()),
            keys=["household_id", "account_name", "merchant", "amount"],
            blocks=blocks,
            order=["txn_ts", "row_seq"],
            value=F.struct("row_seq", "day"),
            name="prior",
        )
        .select(
            "row_seq",
            "household_id",
            F.col("prior.row_seq").alias("prior_row_seq"),
            "merchant",
            "amount",
            (F.col("day") - F.col("prior.day")).alias("days_apart"),
        )
        .filter(F.col("days_apart") <= within_days)
    )


def match_transfers(
    ledger: DataFrame, policy: Policy, within_days: int = 5
) -> DataFrame:
    """Match each outgoing transfer to its incoming leg on another account, if any.

    Each leg ranks candidates with the opposite amount by fewest days apart, then by feed order.
    Two legs are paired when each is the other's best match.
    """
    is_transfer = F.col("category").isin(
        policy.transfer_category, policy.card_payment_category
    )

    def deduplicate(df: DataFrame, layout: Layout) -> DataFrame:
        if layout.is_gathered:
            return deduplicate_transactions(df)
        # A leg's first import may have a different category, so find its duplicates by amount.
        amounts_df = df.filter(is_transfer).select("household_id", "amount").distinct()
        return deduplicate_transactions(
            lookup(df, amounts_df, amounts_df.columns, "left_semi")
        )

    legs_df = materialise(
        apply_by_layout(ledger.dropna(subset=["household_id", "amount"]), deduplicate)
        .filter(is_transfer)
        .filter(F.col("txn_ts").isNotNull() & F.col("account_name").isNotNull())
        .select(
            "row_seq",
            "household_id",
            "account_name",
            "amount",
            _epoch_day().alias("day"),
        ),
        "transfer-legs",
    )
    # Only two legs per amount and day can match: the first, or, if that is on the counterpart's
    # own account, the first on any other account.
    match_keys = ["household_id", "amount", "day"]
    first_legs_df = legs_df.groupBy(*match_keys, "account_name").agg(
        F.min("row_seq").alias("row_seq")
    )
    eligible_legs_df = rank_within_groups(
        first_legs_df, match_keys, ["row_seq"], limit=2
    )
    day_offsets = F.sequence(F.lit(0), F.lit(within_days).cast("bigint"))
    debits_df = (
        eligible_legs_df.filter(F.col("amount") < 0)
        .withColumn("days_apart", F.explode(day_offsets))
        .withColumn("day", F.col("day") + F.col("days_apart"))
    )
    credits_df = eligible_legs_df.filter(F.col("amount") > 0).select(
        "household_id",
        (-F.col("amount")).alias("amount"),
        "day",
        F.col("row_seq").alias("in_row_seq"),
        F.col("account_name").alias("to_account"),
    )
    is_different_account = F.col("account_name") != F.col("to_account")
    candidates_df = debits_df.join(credits_df, match_keys).filter(is_different_account)
    candidates_df = rank_within_groups(
        candidates_df, ["in_row_seq"], ["days_apart", "row_seq"], name="its_choice"
    )
    matches_df = (
        rank_within_groups(
            candidates_df, ["row_seq"], ["days_apart", "in_row_seq"], limit=1
        )
        .filter(F.col("its_choice") == 1)
        .select("row_seq", "in_row_seq", "to_account", "days_apart")
    )
    outgoing_df = legs_df.filter(F.col("amount") < 0).select(
        "row_seq", "household_id", "amount"
    )
    return outgoing_df.join(matches_df, "row_seq", "left")


def missed_transfers(books: Books, transfers_df: DataFrame) -> DataFrame:
    """Summarise, by merchant, matched transfers counted as spend because no rule excludes them.

    The money arrived in another of the household's accounts, so spend is overstated by ``total``
    unless that account is excluded from reports.
    """
    join_keys = ["household_id", "row_seq"]
    matched_df = transfers_df.filter(F.col("in_row_seq").isNotNull()).select(
        *join_keys, "to_account"
    )
    matched_df = materialise(matched_df, "paired-transfers")
    return (
        books.by_part(
            lambda part: part.layout.join(part.expenses, matched_df, join_keys)
        )
        .groupBy("household_id", "category", "merchant", "to_account")
        .agg(
            F.count("*").alias("transfers"),
            total("spend").alias("total"),
            F.max(day_of("txn_ts")).alias("last_date"),
        )
    )


def refund_matching(books: Books, within_days: int = 90) -> DataFrame:
    """Match each refund to an earlier purchase of equal or greater amount at the same merchant.

    Candidates are ranked by exact amount match, then latest day, then earliest row of that day.
    """
    events_df = materialise(
        books.by_part(lambda part: _build_refund_events(part, within_days)),
        "refund-events",
    )
    refunds_df = events_df.filter(~F.col("is_purchase"))
    refund_key = [*_MERCHANT_KEY, "day", "amount"]
    refund_keys_df = refunds_df.select(*refund_key).distinct()
    purchases_df = (
        lookup(
            events_df.filter("is_purchase"),
            refunds_df.select(*_MERCHANT_KEY).distinct(),
            _MERCHANT_KEY,
            "left_semi",
        )
        .groupBy(*_MERCHANT_KEY, F.col("day").alias("purchase_day"), "amount")
        .agg(F.min(F.struct("row_seq", "amount")).alias("purchase"))
    )
    purchases_df = materialise(purchases_df, "prices")
    exact_df = _find_latest_purchase_day(
        refund_keys_df,
        purchases_df,
        [*_MERCHANT_KEY, "amount"],
        "purchase",
        within_days,
    )
    candidates_df = exact_df.unionByName(
        _find_latest_larger_purchase(refund_keys_df, purchases_df, within_days)
    )
    is_exact_match = F.col("purchase.amount") == F.col("amount")
    best_matches_df = candidates_df.groupBy(*refund_key).agg(
        F.max(
            F.struct(is_exact_match.alias("is_equal"), "purchase_day", "purchase")
        ).alias("best")
    )
    return lookup(refunds_df, best_matches_df, refund_key).select(
        "row_seq",
        "household_id",
        "amount",
        F.col("best.purchase.row_seq").alias("purchase_row_seq"),
        F.col("best.purchase.amount").alias("purchase_spend"),
        (F.col("day") - F.col("best.purchase_day")).alias("days_apart"),
        F.when(F.col("best.is_equal"), "full")
        .when(F.col("best").isNotNull(), "partial")
        .otherwise("none")
        .alias("match_kind"),
    )


def _build_refund_events(books: Books, within_days: int) -> DataFrame:
    """Return refunds and purchases, locally pruning co-located purchases with no refund in range."""
    events_df = books.spend.select(
        "row_seq",
        *_MERCHANT_KEY,
        _epoch_day().alias("day"),
        F.abs("amount").alias("amount"),
        has_flow(EXPENSE).alias("is_purchase"),
    )
    if not books.layout.is_gathered:
        return events_df
    day = F.col("day")
    is_refund = ~F.col("is_purchase")
    lookahead_window = Window.partitionBy(*_MERCHANT_KEY).orderBy(day.desc())
    days_to_next_refund = F.min(F.when(is_refund, day)).over(lookahead_window) - day
    is_in_range = is_refund | (F.col("wait") <= within_days)
    return (
        events_df.withColumn("wait", days_to_next_refund)
        .filter(is_in_range)
        .drop("wait")
    )


def _find_latest_purchase_day(
    refunds_df: DataFrame,
    days: DataFrame,
    keys: list[str],
    value: str,
    within_days: int,
    predicate: Callable[[Column], Column] = lambda value: F.lit(True),
) -> DataFrame:
    """Find each refund's latest in-range ``purchase_day`` whose ``value`` satisfies ``predicate``.

    Unmatched refunds are dropped. Days are bucketed into periods the length of the lookback window,
    so each refund joins to at most two rows.
    """

    def get_period(day_column: str) -> Column:
        return F.floor(F.col(day_column) / (within_days + 1))

    def is_match(entry: Column) -> Column:
        return (F.col("day") - entry["purchase_day"]).between(
            0, within_days
        ) & predicate(entry[value])

    periods_df = days.groupBy(*keys, get_period("purchase_day").alias("period"))
    periods_df = periods_df.agg(
        F.collect_list(F.struct("purchase_day", value)).alias("days")
    )
    refund_periods_df = refunds_df.withColumn(
        "period", F.explode(F.array(get_period("day") - 1, get_period("day")))
    )
    return (
        lookup(refund_periods_df, periods_df, [*keys, "period"], "inner")
        .groupBy(*refunds_df.columns)
        .agg(F.max(F.array_max(F.filter("days", is_match))).alias("latest"))
        .filter(F.col("latest").isNotNull())
        .select(*refunds_df.columns, "latest.*")
    )


def _find_latest_larger_purchase(
    refunds_df: DataFrame, purchases_df: DataFrame, within_days: int
) -> DataFrame:
    """Find the first purchase of at least each refund's amount on the latest day with a larger one.

    Daily maximum amounts identify the day. Refunds are then unioned with that day's purchases, and
    a running minimum in descending amount order selects the purchase.
    """
    daily_max_df = purchases_df.groupBy(*_MERCHANT_KEY, "purchase_day").agg(
        F.max("amount").alias("peak")
    )
    matched_df = _find_latest_purchase_day(
        refunds_df,
        daily_max_df,
        _MERCHANT_KEY,
        "peak",
        within_days,
        lambda v: v > F.col("amount"),
    )
    amount_window = Window.partitionBy(*_MERCHANT_KEY, "purchase_day").orderBy(
        F.desc("amount")
    )
    return (
        matched_df.drop("peak")
        .unionByName(purchases_df, allowMissingColumns=True)
        .withColumn("purchase", F.min("purchase").over(amount_window))
        .filter(F.col("day").isNotNull())
    )
