"""Substring join that uses n-gram blocking to avoid comparing every pair of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.text import char_ngrams
from hearthledger.operators.skew import lookup

_PREFIX_LENGTH = 4
_FEW_FRAGMENTS = 64


def join_on_substring(
    texts: DataFrame, fragments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join rows on ``keys`` where ``text`` contains ``fragment``.

    Fragments are indexed by prefix and texts by their character n-grams of the same length. Only
    pairs that share this blocking key are compared. For keys with few fragments, generating
    n-grams costs more than comparing directly, so the empty string is used as the blocking key.
    """
    length = F.least(F.length("fragment"), F.lit(_PREFIX_LENGTH))
    lengths = F.when(F.count("*") > _FEW_FRAGMENTS, F.collect_set(length)).otherwise(
        F.lit([0])
    )
    lengths_by_key = fragments.groupBy(*keys).agg(lengths.alias("_lengths"))
    prefix = F.left("fragment", F.array_max("_lengths"))
    fragments = (
        lookup(fragments, lengths_by_key, keys)
        .withColumn("_run", prefix)
        .drop("_lengths")
    )
    ngrams = [
        F.when(F.array_contains("_lengths", size), char_ngrams(F.col("text"), size))
        for size in range(_PREFIX_LENGTH + 1)
    ]
    texts = lookup(texts, lengths_by_key, keys, "inner")
    texts = texts.withColumn(
        "_run", F.explode(F.flatten(F.array_compact(F.array(*ngrams))))
    )
    return (
        lookup(texts.drop("_lengths"), fragments, [*keys, "_run"], "inner")
        .filter(F.coalesce(F.col("text").contains(F.col("fragment")), F.lit(False)))
        .drop("_run")
    )
