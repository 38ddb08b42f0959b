"""Tests for the hidden Markov model: brute-force path enumeration and held-out scoring."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from hearthledger.llm import language_model
from hearthledger.llm.hidden_markov import Trellis
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    lower_ascii,
    generate_words,
    assign_ids_with_edge_cases,
    split_words,
)


def tokenise(text):
    return [*split_words(lower_ascii(text)), language_model._END_TOKEN]


def test_likelihoods_and_expected_counts_match_brute_force():
    rng = np.random.default_rng(1)
    initial = rng.dirichlet(np.ones(3))
    transitions = rng.dirichlet(np.ones(3), 3)
    parameters = (initial, transitions, rng.dirichlet(np.ones(4), 3).T)
    sequences = [rng.integers(4, size=length) for length in (3, 1, 5, 3, 2)]
    likelihoods = []
    expected = [np.zeros_like(param) for param in parameters]
    for symbols in sequences:
        path_factors = [
            [(0, path[0]), *((1, transition) for transition in pairwise(path))]
            + [(2, emission) for emission in zip(symbols, path)]
            for path in product(range(3), repeat=len(symbols))
        ]
        path_probs = [
            math.prod(parameters[param_idx][cell] for param_idx, cell in factors)
            for factors in path_factors
        ]
        likelihoods.append(sum(path_probs))
        for factors, prob in zip(path_factors, path_probs):
            for param_idx, cell in factors:
                expected[param_idx][cell] += prob / likelihoods[-1]

    trellis = Trellis(
        parameters, np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    assert trellis.log10_likelihoods() == pytest.approx(np.log10(likelihoods))
    for actual_counts, expected_counts in zip(trellis.expected_counts(), expected):
        assert actual_counts == pytest.approx(expected_counts)


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(2)
    training_texts = assign_ids_with_edge_cases(
        [generate_words(rng, 200, lang) for lang in ["aa", "dd"] * 100]
    )
    model = language_model.fit(
        make_corpus(spark, training_texts), states=4, frequent_words=100
    )
    aa_words = generate_words(rng, 100, "aa")
    dd_words = generate_words(rng, 100, "dd")
    interleaved = [word for pair in zip(aa_words, dd_words) for word in pair]
    texts = assign_ids_with_edge_cases(
        [aa_words + dd_words, interleaved, generate_words(rng, 20_000)], seed=1
    )
    return (
        training_texts,
        model,
        texts,
        collect_by_id(language_model.score(make_corpus(spark, texts), model)),
    )


def test_scores_match_reference_forward_algorithm(trained):
    training_texts, model, texts, scores = trained
    counts = Counter(
        token for text in training_texts.values() for token in tokenise(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    initial, transitions, emissions = map(np.log, model.parameters)
    assert scores.keys() == texts.keys()
    for doc_id, text in texts.items():
        tokens = tokenise(text)
        smoothed_counts = np.array([counts[token] + 0.1 for token in tokens])
        symbols = language_model._symbols(pa.array(tokens), model.frequent)
        state_log_probs = initial
        for symbol in symbols:
            state_log_probs = np.logaddexp.reduce(
                (state_log_probs + emissions[symbol])[:, None] + transitions
            )
        within_symbol_log_prob = np.log10(smoothed_counts / model.masses[symbols]).sum()
        assert scores[doc_id][1:4] == (
            len(tokens),
            sum(smoothed_counts > 1),
            counts.total(),
        )
        assert scores[doc_id].base_score == pytest.approx(
            np.log10(smoothed_counts / smoothed_total).sum()
        )
        log_likelihood = (
            np.logaddexp.reduce(state_log_probs) / math.log(10) + within_symbol_log_prob
        )
        assert scores[doc_id].score == pytest.approx(log_likelihood)


def test_model_outperforms_unigram_baseline_and_is_order_sensitive(trained):
    _, _, texts, scores = trained
    concatenated, interleaved, long_doc = (scores[doc_id] for doc_id in list(texts)[:3])
    assert concatenated.base_score == pytest.approx(interleaved.base_score)
    assert concatenated.score > concatenated.base_score > interleaved.score
    assert (long_doc.score - long_doc.base_score) / long_doc.n_tokens > 0.2
