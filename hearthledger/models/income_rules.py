"""Propose income rules for recurring deposits that no existing rule labels.

A *payer* is a merchant from which a household receives money. Its features (the ``mark`` column)
are its name and the word and number tokens found in nearly all of its deposits' statement text.
Feature-to-label mappings are learned from payers that rules already label. An unlabelled payer gets
its features' highest-confidence label and a match condition that distinguishes it from the
household's other inflows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.money import total
from hearthledger.functions.months import month_index
from hearthledger.functions.text import char_ngrams
from hearthledger.operators.books import Books, has_flow
from hearthledger.operators.classify import INCOME
from hearthledger.operators.skew import lookup
from hearthledger.sources.workspace import materialise

_PAYER_KEYS = ["household_id", "merchant"]
_FEATURE_KEYS = ["kind", "mark"]
_MIN_FEATURE_LENGTH = 4


def discover_income_rules(
    books: Books,
    min_months: int = 3,
    min_coverage: float = 0.8,
    min_confidence: float = 0.3,
) -> DataFrame:
    """Propose one rule per recurring unlabelled payer, with supporting evidence.

    The rule matches on the exact merchant and, where one is unique to the payer, on a statement
    fragment, which still matches if the merchant's spelling changes.

    Args:
        books: The classified ledger before it is stored, since stored books drop statement text.
        min_months: Minimum number of months with a deposit for a payer to count as recurring. It
            must also have paid in at least half of the months between its first and last deposit.
        min_coverage: Minimum fraction of a payer's deposits that must contain a feature.
        min_confidence: Minimum confidence for a learned label. Below it, the payer's name is used.
    """
    deposits = books.inflows.filter(
        (F.col("amount") > 0) & F.col("merchant").isNotNull()
    )
    columns = [
        *_PAYER_KEYS,
        "month",
        "amount",
        "original_statement",
        "rule_label",
        "flow",
    ]
    inflows = materialise(deposits.select(columns), "inflows")
    payers = materialise(_summarise_payers(inflows), "payers")
    features = materialise(
        _extract_payer_features(inflows, payers, min_coverage), "payer-marks"
    )

    evidence = F.struct("confidence", "label", "mark")
    rarest_first = F.struct("households", -F.length("mark"), "mark")
    best_features = (
        lookup(features.drop("label"), _learn_labels(features), _FEATURE_KEYS)
        .groupBy(*_PAYER_KEYS)
        .agg(
            F.max(F.when(F.col("confidence") >= min_confidence, evidence)).alias(
                "evidence"
            ),
            F.min(F.when(F.col("exclusive"), rarest_first))["mark"].alias("fragment"),
        )
    )
    months = F.col("months")
    fragment = F.col("fragment")
    return (
        payers.filter(F.col("unlabelled") & (F.col("merchant") != ""))
        .filter((months >= min_months) & (months * 2 >= F.col("span")))
        .join(best_features, _PAYER_KEYS)
        .select(
            "household_id",
            F.when(fragment.isNotNull(), F.array(fragment)).alias("statement_contains"),
            F.col("merchant").alias("merchant_exact"),
            F.coalesce("evidence.label", "merchant").alias("source_label"),
            F.col("evidence.mark").alias("learned_from"),
            "evidence.confidence",
            "deposits",
            "months",
            "total",
        )
    )


def _summarise_payers(inflows: DataFrame) -> DataFrame:
    """Aggregate deposits per payer, setting ``label`` or ``unlabelled`` by majority of deposits.

    Requiring a majority excludes chance matches on account digits and merchants that mainly refund.
    """
    label = F.col("rule_label")
    is_income = has_flow(INCOME)
    mostly_labelled = F.count_if(is_income & label.isNotNull()) * 2 > F.count("*")
    return inflows.groupBy(*_PAYER_KEYS).agg(
        F.count("*").alias("deposits"),
        total("amount").alias("total"),
        F.size(F.collect_set("month")).cast("bigint").alias("months"),
        (F.max(month_index("month")) - F.min(month_index("month")) + 1).alias("span"),
        F.when(
            mostly_labelled, F.mode(F.when(is_income, label), deterministic=True)
        ).alias("label"),
        (F.count_if(is_income & label.isNull()) * 2 > F.count("*")).alias("unlabelled"),
    )


def _extract_payer_features(
    inflows: DataFrame, payers: DataFrame, min_coverage: float
) -> DataFrame:
    """Extract each payer's features and flag those ``exclusive`` to it within the household."""

    def make_feature(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("mark"))

    pattern = F.lit(rf"\p{{L}}{{{_MIN_FEATURE_LENGTH},}}|\d{{{_MIN_FEATURE_LENGTH},}}")
    tokens = F.regexp_extract_all(
        F.coalesce("original_statement", F.lit("")), pattern, 0
    )
    token_features = F.transform(
        F.array_distinct(tokens), lambda token: make_feature("statement", token)
    )
    candidates = F.array_append(
        token_features, make_feature("merchant", F.col("merchant"))
    )
    counts = (
        inflows.select(*_PAYER_KEYS, F.inline(candidates))
        .groupBy(*_PAYER_KEYS, *_FEATURE_KEYS)
        .count()
    )
    return (
        lookup(counts, payers, _PAYER_KEYS, "inner")
        .filter(F.col("count") >= F.col("deposits") * min_coverage)
        .join(_find_exclusive_fragments(counts), [*_PAYER_KEYS, *_FEATURE_KEYS], "left")
        .select(*_PAYER_KEYS, *_FEATURE_KEYS, "label", "exclusive")
    )


def _find_exclusive_fragments(feature_counts: DataFrame) -> DataFrame:
    """Find statement fragments containing a character n-gram unique to one payer in the household.

    Rules also match substrings of longer tokens, so comparing whole tokens is not sufficient.
    """
    ngrams = feature_counts.filter(F.col("kind") == "statement").withColumn(
        "run", F.explode(char_ngrams(F.col("mark"), _MIN_FEATURE_LENGTH))
    )
    ngram_flags = ngrams.groupBy("household_id", "run").agg(
        (F.min("merchant") == F.max("merchant")).alias("exclusive")
    )
    exclusive = lookup(
        ngrams, ngram_flags.filter("exclusive"), ["household_id", "run"], "inner"
    )
    return exclusive.select(*_PAYER_KEYS, *_FEATURE_KEYS, "exclusive").distinct()


def _learn_labels(features: DataFrame) -> DataFrame:
    """Return each feature's most frequent ``label`` and the smoothed share of households using it."""
    votes = features.groupBy(*_FEATURE_KEYS, "label").agg(
        F.count_distinct("household_id").alias("votes")
    )
    top_label = F.max(F.when(F.col("label").isNotNull(), F.struct("votes", "label")))
    return votes.groupBy(*_FEATURE_KEYS).agg(
        F.sum("votes").alias("households"),
        top_label["label"].alias("label"),
        (top_label["votes"] / (F.sum("votes") + 2)).alias("confidence"),
    )
