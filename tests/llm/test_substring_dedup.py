"""Tests for substring deduplication against a brute-force lookup of all word n-grams."""

import random

import pytest

from hearthledger.llm import repeats
from hearthledger.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    replace_random_words,
    generate_words,
    assign_ids_with_edge_cases,
    split_words,
)


def removed_positions(texts, window):
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = {
            pos: tuple(words[pos : pos + window])
            for pos in range(len(words) - window + 1)
        }
        duplicate_starts = [pos for pos, ngram in ngrams.items() if ngram in seen]
        removed[doc_id] = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        seen.update(ngrams.values())
    return removed


def assert_equals_brute_force(result_df, texts, window):
    actual = collect_by_id(result_df)
    expected = removed_positions(texts, window)
    assert actual.keys() == texts.keys() and any(expected.values())
    for doc_id, row in actual.items():
        words = split_words(texts[doc_id])
        assert [pos for span in row.removed for pos in range(*span)] == sorted(
            expected[doc_id]
        )
        assert (row.n_words, row.n_removed) == (len(words), len(expected[doc_id]))
        assert split_words(row.text) == [
            w for pos, w in enumerate(words) if pos not in expected[doc_id]
        ]
        assert expected[doc_id] or row.text == (texts[doc_id] or "")


def test_deduplicates_passages_near_window_length_across_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 3000)
    monkeypatch.setattr(repeats, "_LANE_BYTES", 20_000)
    monkeypatch.setattr(repeats, "_RECORDS_AT_A_TIME", 1)
    rng = random.Random(1)
    long_doc = generate_words(rng, 20_000)
    repeated_passage = generate_words(rng, 60)
    shared_passage = generate_words(rng, 55)
    texts = [
        long_doc,
        replace_random_words(rng, long_doc, 300),
        repeated_passage + repeated_passage,
        [word.upper() for word in repeated_passage],
    ]
    texts += [
        generate_words(rng, 9)
        + long_doc[500 * n : 500 * n + 45 + n]
        + generate_words(rng, 9)
        for n in range(9)
    ]
    texts += [
        generate_words(rng, n)
        + shared_passage
        + generate_words(rng, 3)
        + shared_passage
        for n in range(40)
    ]
    texts += [shared_passage] * 30 + ["\n\t ".join(shared_passage), "la " * 70]
    texts = assign_ids_with_edge_cases(texts)
    assert_equals_brute_force(
        remove_duplicate_substrings(make_corpus(spark, texts)), texts, 50
    )


@pytest.mark.parametrize(("window", "seed"), [(1, 13), (11, 2)])
def test_deduplicates_short_windows_with_tiny_vocabulary(spark, window, seed):
    rng = random.Random(2)
    texts = assign_ids_with_edge_cases(
        [rng.choices("ab", k=rng.randrange(40)) for _ in range(60)]
    )
    assert_equals_brute_force(
        remove_duplicate_substrings(make_corpus(spark, texts), window, seed),
        texts,
        window,
    )


def test_preserves_whitespace_outside_removed_span(spark):
    docs = make_corpus(spark, {1: "b c d", 2: " a\n\nb  c d\te\n"})
    assert (
        collect_by_id(remove_duplicate_substrings(docs, window=3))[2].text
        == " a\n\ne\n"
    )
