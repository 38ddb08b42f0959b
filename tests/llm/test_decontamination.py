"""Test decontamination against brute-force greedy string tiling over all pairs."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from hearthledger.llm import decontamination
from hearthledger.llm.decontamination import (
    ContaminationConfig,
    detect_contamination,
    leaks,
)
from hearthledger.llm.tiling import greedy_string_tiling
from tests.llm.support import (
    make_noisy_df,
    collect_by_id,
    make_corpus,
    replace_random_words,
    generate_words,
    assign_ids_with_edge_cases,
)


def brute_force_tiling(pattern, text, min_length):
    pattern, text, tiles = list(pattern), list(text), []

    def match_at(pattern_start, text_start):
        is_equal = [
            a is not None and a == b
            for a, b in zip(pattern[pattern_start:], text[text_start:])
        ]
        return pattern_start, text_start, [*is_equal, False].index(False)

    while True:
        matches = (
            match_at(i, j)
            for i, a in enumerate(pattern)
            for j, b in enumerate(text)
            if a == b
        )
        pattern_start, text_start, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_length:
            return tiles
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length
        tiles.append((pattern_start, text_start, length))


@settings(deadline=None, max_examples=300, database=None)
@given(*[st.lists(st.integers(-1, 1), max_size=24)] * 2, st.integers(1, 4))
def test_tiling_selects_longest_matches_first(pattern, text, min_length):
    assert greedy_string_tiling(pattern, text, min_length) == brute_force_tiling(
        pattern, text, min_length
    )


def test_flags_reordered_and_reformatted_items_but_not_clean_documents(spark):
    rng = random.Random(1)
    item = generate_words(rng, 40)
    other_item = generate_words(rng, 20, "bb")
    boilerplate = "which of the following is".split()
    items = [
        (1, " ".join(item)),
        (2, " ".join(boilerplate + other_item)),
        (3, None),
        (4, "one"),
    ]
    texts = {
        1: generate_words(rng, 20_000, "dd") + item,
        2: item[30:]
        + ["and"]
        + item[10:30]
        + generate_words(rng, 50, "dd")
        + item[:10],
        3: [f"“{word.upper()}”,\n" for word in boilerplate + other_item] + item[:30],
        4: item[:20],
        5: item[:19] * 3,
        6: boilerplate + generate_words(rng, 30, "dd"),
        7: item[::-1],
    }
    texts = {
        doc_id: " ".join(words) for doc_id, words in texts.items()
    } | assign_ids_with_edge_cases([])
    actual = collect_by_id(
        detect_contamination(
            make_corpus(spark, texts), make_noisy_df(spark, "benchmark", items)
        )
    )
    assert actual.keys() == texts.keys()
    assert {doc_id: row[2:5] for doc_id, row in actual.items() if row.contaminated} == {
        1: (1, 1.0, 1),
        2: (1, 1.0, 1),
        3: (2, 1.0, 2),
        4: (1, 0.5, 1),
    }
    assert actual[2].tiles == [(0, 81, 10), (10, 11, 20), (30, 0, 10)]
    assert actual[5][1:] == (False, 0, 0.0, None, None)


def test_leaks_match_brute_force_despite_filter_collisions(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 256)
    rng = random.Random(2)
    items = [rng.choices("abcde", k=rng.randint(2, 14)) for _ in range(20)]
    texts = assign_ids_with_edge_cases(
        [
            rng.choices("abcdef", k=25) + replace_random_words(rng, item, 1)
            for item in items * 2
        ]
    )
    expected = {}
    for doc_id, text in texts.items():
        for item_id, item in enumerate(items):
            tiles = brute_force_tiling(item, re.findall(r"\w+", text or ""), 3)
            if sum(length for *_, length in tiles) >= max(
                len(item) / 2, min(len(item), 5)
            ):
                expected[doc_id, item_id] = sorted(tiles)
    benchmark_df = make_noisy_df(spark, "benchmark", enumerate(map(" ".join, items)))
    actual = leaks(
        make_corpus(spark, texts),
        benchmark_df,
        ContaminationConfig(min_tile=3, min_tokens=5),
    ).collect()
    assert len(actual) == len(expected) > 20
    assert {row[:2]: row.tiles for row in actual} == expected
