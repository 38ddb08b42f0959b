"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from hearthledger.llm import jaccard_join
from hearthledger.llm.jaccard_join import (
    SimilarityConfig,
    find_near_duplicate_groups,
    similar_pairs,
)
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    replace_random_words,
    lower_ascii,
    generate_words,
    assign_ids_with_edge_cases,
    split_words,
)


def shingles(text, shingle_size):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size, 0) + 1)
    } - {()}


def brute_force_similar_pairs(texts, config):
    shingle_sets = {
        doc_id: shingles(texts[doc_id], config.shingle_words)
        for doc_id in sorted(texts)
    }
    return {
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= config.percent * len(shingle_sets[a] | shingle_sets[b])
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    unique_words = [f"w{n}" for n in range(400)]
    footer = generate_words(rng, 40)
    long_doc = generate_words(rng, 20_000)
    texts = [
        long_doc,
        replace_random_words(rng, long_doc, 100),
        "two words",
        "Two Words",
        "la " * 7,
    ]
    texts += [unique_words[8 * n : 8 * n + 104] for n in range(12)]
    # Threshold boundary: a document with 100 shingles, and subsets with exactly 80 and 79 of them.
    texts += [unique_words[290:394], unique_words[290:374], unique_words[311:394]]
    for _ in range(12):
        original = generate_words(rng, rng.randint(20, 150)) + footer
        texts += [
            replace_random_words(rng, original, rng.randrange(7))
            for _ in range(rng.randint(1, 12))
        ]
    return assign_ids_with_edge_cases(texts)


def test_groups_are_connected_components_of_similar_pairs(spark, texts):
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in brute_force_similar_pairs(texts, SimilarityConfig()):
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    actual = collect_by_id(find_near_duplicate_groups(make_corpus(spark, texts)))
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        doc_id: (len(shingles(text, 5)), min(components[doc_id]))
        for doc_id, text in texts.items()
    }


def test_pairs_and_members_reconstruct_all_similar_pairs(spark, texts):
    config = SimilarityConfig(shingle_words=3, percent=70, fragments=3)
    pairs_df, members_df = similar_pairs(make_corpus(spark, texts), config)
    representatives = {
        doc_id: row.representative for doc_id, row in collect_by_id(members_df).items()
    }
    edges = {frozenset(row[:2]) for row in pairs_df.collect()}
    assert brute_force_similar_pairs(texts, config) == {
        (a, b)
        for a, b in combinations(sorted(texts), 2)
        if representatives[a] == representatives[b]
        or {representatives[a], representatives[b]} in edges
    }


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    original = generate_words(random.Random(2), 300)
    # Every edit is shared with other documents, so no two can be collapsed into one representative.
    texts = {
        30 * a + b: " ".join([f"a{a}", *original, f"b{b}"])
        for a in range(30)
        for b in range(30)
    }
    comparison_counts = []
    original_linked = jaccard_join._linked

    def count_comparisons(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_linked(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_linked", count_comparisons)
    groups_df = find_near_duplicate_groups(make_corpus(spark, texts))
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert sum(comparison_counts) < 4 * len(texts)
