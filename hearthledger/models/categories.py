"""Predict the category of an outflow from its merchant and statement text.

The model is a decision list. Each training feature (the ``clue`` column), such as an exact merchant,
a statement prefix or a word, maps to its most frequent category. An exact merchant match takes
precedence. Otherwise the row's highest-confidence feature is used, with the most frequent category
overall as the fallback. Training is an aggregation and scoring is a join, so the model does not
need to fit in one machine's memory.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.functions.months import timestamp_ntz_literal
from hearthledger.functions.text import extract_statement_prefix, extract_words
from hearthledger.operators.dedup import deduplicate_transactions
from hearthledger.operators.population import commonest_category
from hearthledger.operators.skew import lookup
from hearthledger.sources.store import VersionedStore
from hearthledger.sources.workspace import materialise

log = logging.getLogger(__name__)

_FEATURE_KEYS = ["kind", "clue"]


def _text_fields() -> Column:
    return F.struct(
        "merchant", extract_statement_prefix("original_statement").alias("stem")
    )


def _extract_features() -> Column:
    """Explode ``texts`` into one row per feature, always including the ``prior`` feature."""

    def make_feature(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("clue"))

    merchant = F.col("texts.merchant")
    prefix = F.col("texts.stem")
    base_features = F.array(
        make_feature("merchant", merchant),
        make_feature(
            "spelling",
            F.nullif(F.array_join(extract_words(F.lower(merchant)), " "), F.lit("")),
        ),
        make_feature("stem", F.nullif(prefix, F.lit(""))),
        make_feature("prior", F.lit("")),
    )
    words = F.array_distinct(extract_words(F.lower(F.concat_ws(" ", merchant, prefix))))
    return F.inline(
        F.concat(
            base_features, F.transform(words, lambda word: make_feature("word", word))
        )
    )


def train(examples: DataFrame) -> DataFrame:
    """Learn one rule per feature from categorised rows. Rare features get a lower ``confidence``."""
    counts = (
        examples.groupBy(_text_fields().alias("texts"), "category")
        .count()
        .select(_extract_features(), "category", "count")
        .filter(F.col("clue").isNotNull())
        .groupBy(*_FEATURE_KEYS, "category")
        .agg(F.sum("count").alias("count"))
    )
    confidence = F.col("votes") / (F.col("voters") + 1)
    return commonest_category(counts, _FEATURE_KEYS).select(
        *_FEATURE_KEYS,
        F.col("category").alias("predicted"),
        confidence.alias("confidence"),
    )


def score(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted``, ``confidence`` and a ``baseline`` from the exact merchant or prior only."""
    kind = F.col("kind")
    priority = F.struct(
        (kind == "merchant").alias("decisive"), "confidence", "predicted"
    )
    priority = F.when(F.col("predicted").isNotNull(), priority)
    df = df.withColumn("texts", _text_fields())
    features = df.select("texts").distinct().select("texts", _extract_features())
    predictions = (
        lookup(features, model, _FEATURE_KEYS)
        .groupBy("texts")
        .agg(
            F.max(priority).alias("best"),
            F.max(F.when(kind.isin("merchant", "prior"), priority))["predicted"].alias(
                "baseline"
            ),
        )
        .filter(F.col("best").isNotNull())
        .select("texts", "best.predicted", "best.confidence", "baseline")
    )
    return lookup(df, predictions, ["texts"], "inner").drop("texts")


def compute_accuracy(scored: DataFrame) -> DataFrame:
    """Return a single row with the model and baseline accuracy on categorised rows."""
    return scored.agg(
        F.count("category").alias("rows"),
        F.avg((F.col("predicted") == F.col("category")).cast("int")).alias("accuracy"),
        F.avg((F.col("baseline") == F.col("category")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )


def train_and_score(ledger: DataFrame, cutoff: datetime, store_path: str) -> DataFrame:
    """Train on categorised outflows before ``cutoff`` and score all other outflows.

    The model, predictions and accuracy metrics are written to ``store_path``.
    """
    outflows = deduplicate_transactions(ledger.filter(F.col("amount") < 0))
    outflows = materialise(outflows.drop("account_name", "amount"), "outflows")
    is_training = F.col("category").isNotNull() & (
        F.col("txn_ts") < timestamp_ntz_literal(cutoff)
    )
    store = VersionedStore(ledger.sparkSession, store_path)
    with store.new_version() as version:
        model = store.write("model", version, train(outflows.filter(is_training)))
        scored = score(outflows.filter(~is_training.eqNullSafe(True)), model).select(
            "row_seq", "household_id", "category", "predicted", "confidence", "baseline"
        )
        scored = store.write("predictions", version, scored)
        log.info(
            "category model: %s",
            store.write("accuracy", version, compute_accuracy(scored)).first(),
        )
    return scored.drop("baseline")


def load_model(spark: SparkSession, store_path: str) -> DataFrame:
    """Load the latest stored model for use with :func:`score`."""
    return VersionedStore(spark, store_path).latest("model")
