"""Tests for text statistics, adaptive quality rules and the positive-unlabelled classifier.

Low-quality examples are generated by corrupting synthetic text.
"""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthledger.llm import quality_classifier, quality_rules
from hearthledger.llm.text_statistics import compute_text_statistics
from hearthledger.sources.workspace import materialise
from tests.llm.support import (
    make_noisy_df,
    collect_by_id,
    make_corpus,
    generate_words,
    assign_ids_with_edge_cases,
    split_words,
)


def reference_counts(text):
    text, words = text or "", split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "n_distinct_words": len(set(words)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_capitals": sum("A" <= character <= "Z" for character in text),
    }


def test_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaÉB#  \n\n\r", k=rng.randrange(60))) for _ in range(300)
    ]
    texts = assign_ids_with_edge_cases([*texts, generate_words(rng, 20_000)])
    actual = collect_by_id(compute_text_statistics(make_corpus(spark, texts)))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert reference_counts(text).items() <= actual[doc_id].asDict().items()


def test_thresholds_are_per_source_with_language_and_corpus_fallback(spark):
    rng = random.Random(2)

    def make_text(n_symbols, n_words=100):
        return " ".join(
            word + "#" * (n < n_symbols)
            for n, word in enumerate(generate_words(rng, n_words))
        )

    baseline_rows = [(make_text(rng.randrange(3)), "aa", "news") for _ in range(150)]
    baseline_rows += [(make_text(rng.randint(45, 55)), "aa", "code") for _ in range(30)]
    baseline_rows += [(make_text(50), None, None) for _ in range(30)]
    cases = {
        (make_text(50), "aa", "news"): (False, "source", ["symbols"], False),
        (make_text(100), "aa", "code"): (False, "source", ["symbols"], False),
        (make_text(50), "aa", "tiny"): (False, "language", ["symbols"], False),
        (make_text(0, 50), "rare", None): (False, "corpus", [], True),
        (make_text(0, 49), "aa", "news"): (True, "source", [], False),
        ("thering " * 100, "aa", "news"): (True, "source", ["repeated_words"], False),
        (None, None, None): (True, "source", ["word_length"], False),
    }
    rows = [(doc_id, *row) for doc_id, row in enumerate([*cases, *baseline_rows])]
    actual = collect_by_id(
        quality_rules.apply_rules(make_noisy_df(spark, "documents", rows))
    )
    assert [actual[doc_id][-4:] for doc_id in range(len(cases))] == list(cases.values())
    assert all(actual[doc_id].kept for doc_id in range(len(cases), len(rows)))


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    stats_df = spark.range(1, 2001).selectExpr(
        "'aa' AS lang",
        "id % 7 AS source",
        "id * id AS part",
        "1 AS whole",
        "false AS base_failed",
    )
    rules = [quality_rules.Rule("square", "part", "whole", 0)]
    splits = [stats_df.filter(f"part % 2 = {remainder}") for remainder in (0, 1)]
    sketches_df = quality_rules.build_sketches(splits[0], rules).union(
        quality_rules.build_sketches(splits[1], rules)
    )
    (row,) = quality_rules.estimate_quantiles(
        sketches_df, ["lang"], low=0.01, median=0.5, top=1.0
    ).collect()
    assert row.docs == 2000
    assert row[-3:] == pytest.approx(
        (20**2, 1000**2, 2000**2), rel=quality_rules.RELATIVE_ERROR
    )


def test_classifier_separates_good_and_bad_texts_without_negative_labels(spark):
    rng = random.Random(3)
    corruptions = [
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w}$$$",
        lambda w: f"{w} " * 6,
    ]
    is_good = {doc_id: rng.random() < 0.7 for doc_id in range(1500)}
    texts = {
        doc_id: " ".join(
            map(
                str if good else rng.choice(corruptions),
                generate_words(rng, rng.randint(30, 150)),
            )
        )
        for doc_id, good in is_good.items()
    }
    stats_df = materialise(
        compute_text_statistics(
            make_corpus(spark, texts | assign_ids_with_edge_cases([]))
        ),
        "statistics",
    )
    unlabelled_df = stats_df.filter(F.col("doc_id").between(0, 999))
    positive_df = unlabelled_df.filter(
        F.col("doc_id").isin([n for n in range(500) if is_good[n]])
    )
    model = quality_classifier.fit(positive_df, unlabelled_df, sample_rows=900)

    scores = dict(stats_df.select("doc_id", model.score()).collect())
    assert model.prior == pytest.approx(0.7, abs=0.05)
    assert np.mean([(scores[n] >= 0.7) == is_good[n] for n in range(1000, 1500)]) > 0.97
    assert all(0 <= score <= 1 for score in scores.values())
    untrained_model = quality_classifier.fit(positive_df.limit(0), unlabelled_df)
    assert set(stats_df.select(untrained_model.score()).collect()) == {(0.5,)}


def test_gradient_reverses_when_negative_class_risk_is_below_zero():
    positive = np.array([[3.0]])
    unlabelled = np.array([[0.1]])
    assert quality_classifier.risk_gradient(np.ones(1), positive, unlabelled, 0.1) < 0
    assert quality_classifier.risk_gradient(np.ones(1), positive, unlabelled, 0.9) > 0
