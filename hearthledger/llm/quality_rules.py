"""Quality rules whose thresholds adapt to each language and source.

Each text metric is summarised per language and source in a DDSketch (Masson et al., 2019), a
histogram with geometrically growing buckets. Sketches merge exactly by summing counts across tasks,
sources or crawls, and their size does not grow with the document count. Thresholds are
interquartile range (IQR) fences, so they track each group's distribution without rejecting a fixed
fraction of it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.llm.text_statistics import count_ratio, compute_text_statistics
from hearthledger.operators.skew import lookup
from hearthledger.sources.workspace import materialise

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
RELATIVE_ERROR = 0.01

_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_MIN_VALUE = 1e-9
# Grouping keys for each threshold scope, in fallback order from most to least specific.
_SCOPES = {"source": ("lang", "source"), "language": ("lang",), "corpus": ()}


@dataclass(frozen=True)
class Rule:
    """An outlier rule on the ratio of two count columns, ``part / whole``.

    The fence is a multiple of the IQR above the third quartile and, if ``two_sided``, below the
    first. The IQR is floored at ``min_spread``, because a metric that is 0 in most texts would
    otherwise reject every text with a nonzero value.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    two_sided: bool = False


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", 0.03),
    Rule("capitals", "n_capitals", "word_chars", 0.04),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.1),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = 3.0,
    min_docs: int = 30,
) -> DataFrame:
    """Return each document's text statistics with ``base_failed``, ``failed_rules`` and ``kept``.

    A text fails the base check, and is excluded from the sketches, if it is null or empty, has
    fewer than 50 words, or has more than half of its words in repeated trigrams. Fences lie
    ``iqr_multiplier`` IQRs beyond the quartiles. A group with fewer than ``min_docs`` texts falls
    back to language-level and then corpus-level thresholds; ``scope`` records the level used. A
    null ``lang`` or ``source`` forms its own group.
    """
    metrics = materialise(compute_document_metrics(docs), "text-statistics")
    return apply_thresholds(
        metrics,
        compute_thresholds(
            build_sketches(metrics, rules), rules, iqr_multiplier, min_docs
        ),
        rules,
    )


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """Return each document's text statistics, grouping keys and ``base_failed`` flag."""
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return compute_text_statistics(docs, "lang", "source").withColumn(
        "base_failed", base_failed
    )


def build_sketches(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Count texts that pass the base check per ``lang``, ``source``, ``rule`` and ``bucket``."""
    ratios = _map_by_rule(rules, [count_ratio(rule.part, rule.whole) for rule in rules])
    bucket = F.ceil(F.log(F.greatest("value", F.lit(_MIN_VALUE))) / math.log(_GROWTH))
    return (
        metrics.filter(~F.col("base_failed"))
        .select("lang", "source", F.explode(ratios).alias("rule", "value"))
        .groupBy("lang", "source", "rule", bucket.alias("bucket"))
        .count()
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Merge sketches by ``keys`` and rule, and return the ``docs`` count and named quantiles."""
    merged = sketches.groupBy(*keys, "rule", "bucket").agg(
        F.sum("count").alias("count")
    )
    window = Window.partitionBy(*keys, "rule")
    cumulative_count = F.sum("count").over(window.orderBy("bucket"))
    merged = merged.withColumns(
        {"through": cumulative_count, "docs": F.sum("count").over(window)}
    )
    value = 2 * F.pow(F.lit(_GROWTH), "bucket") / (1 + _GROWTH)
    conditions = {
        name: F.col("through") >= q * F.col("docs") for name, q in quantiles.items()
    }
    aggs = (
        F.min(F.when(condition, value)).alias(name)
        for name, condition in conditions.items()
    )
    return merged.groupBy(*keys, "rule", "docs").agg(*aggs)


def compute_thresholds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = 3.0,
    min_docs: int = 30,
) -> DataFrame:
    """Compute all rules' ``fences`` per ``scope`` and ``group``. Accepts a union of sketches."""
    sketches = materialise(sketches, "sketches")
    min_spread = _map_by_rule(rules, [F.lit(rule.min_spread) for rule in rules])[
        F.col("rule")
    ]
    margin = iqr_multiplier * F.greatest(F.col("upper") - F.col("lower"), min_spread)
    two_sided = F.col("rule").isin([rule.name for rule in rules if rule.two_sided])
    fence = F.struct(
        F.when(two_sided, F.col("lower") - margin).alias("least"),
        (F.col("upper") + margin).alias("most"),
    )

    def compute_scope_thresholds(scope: str) -> DataFrame:
        quartiles = estimate_quantiles(sketches, _SCOPES[scope], lower=0.25, upper=0.75)
        return (
            quartiles.filter(F.col("docs") >= (min_docs if _SCOPES[scope] else 0))
            .groupBy(F.lit(scope).alias("scope"), _group_key(scope).alias("group"))
            .agg(
                F.map_from_entries(F.collect_list(F.struct("rule", fence))).alias(
                    "fences"
                )
            )
        )

    return reduce(DataFrame.union, map(compute_scope_thresholds, _SCOPES))


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Join each document to its most specific available thresholds and evaluate the rules."""
    scope_keys = F.array(*(_group_key(scope) for scope in _SCOPES))
    resolved_thresholds = (
        metrics.select("lang", "source")
        .distinct()
        .select(
            _group_key("source").alias("own"),
            F.posexplode(scope_keys).alias("breadth", "group"),
        )
        .join(thresholds, "group")
        .groupBy("own")
        .agg(F.min_by(F.struct("scope", "fences"), "breadth").alias("limits"))
    )

    def flag_violation(rule: Rule) -> Column:
        ratio = count_ratio(rule.part, rule.whole)
        fence = F.col("limits.fences")[rule.name]
        return F.when((ratio > fence["most"]) | (ratio < fence["least"]), rule.name)

    failed_rules = F.array_compact(F.array(*map(flag_violation, rules)))
    return lookup(
        metrics.withColumn("own", _group_key("source")), resolved_thresholds, ["own"]
    ).select(
        *metrics.columns,
        "limits.scope",
        failed_rules.alias("failed_rules"),
        (~F.col("base_failed") & (F.size(failed_rules) == 0)).alias("kept"),
    )


def _group_key(scope: str) -> Column:
    """Build a non-null join key that cannot collide across scopes."""
    return F.to_json(
        F.array(F.lit(scope), *(F.col(key).cast("string") for key in _SCOPES[scope]))
    )


def _map_by_rule(rules: Sequence[Rule], values: Sequence[Column]) -> Column:
    return F.map_from_arrays(F.lit([rule.name for rule in rules]), F.array(*values))
