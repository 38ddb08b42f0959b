"""Tests for language identification: parsing against naive substring search, held-out accuracy."""

import random

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from hearthledger.llm import language_id
from tests.llm.support import (
    SYLLABLES,
    make_noisy_df,
    collect_by_id,
    make_corpus,
    generate_words,
)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.text("abc", min_size=1, max_size=40),
    st.text("abcd", max_size=40),
    st.integers(1, 9),
)
@example("aaaaaaa", "a" * 5000, 256)
@example("abcabcabcab", "abc" * 900 + "d" + "cab" * 900, 256)
def test_suffix_automaton_finds_longest_matches(reference_text, text, chunk_size):
    pos = phrases = literals = 0
    while pos < len(text):
        length = max(
            n
            for n in range(len(text) - pos + 1)
            if text[pos : pos + n] in reference_text
        )
        pos, phrases, literals = (
            pos + max(length, 1),
            phrases + 1,
            literals + (length == 0),
        )
    states = enumerate(language_id.build_suffix_automaton(reference_text.encode()))
    edges = [
        (state, *edge) for state, transitions in states for edge in transitions.items()
    ]
    column = np.frombuffer(text.encode() + b"\0\0", np.uint8)[:, None]
    actual = language_id.cross_parse(column, np.array(edges, language_id._EDGE_DTYPE))
    assert [counts[0] for counts in actual] == [phrases, literals]

    padded = np.append(column, np.zeros(-len(column) % chunk_size, np.uint8))
    two_copies = np.tile(padded, 2).reshape(-1, chunk_size).T
    is_continuation = np.tile(np.arange(len(padded) // chunk_size) > 0, 2)
    actual = language_id.cross_parse(
        two_copies, np.array(edges, language_id._EDGE_DTYPE), is_continuation
    )
    assert np.reshape(actual, (2, 2, -1)).sum(axis=2).tolist() == [
        [phrases] * 2,
        [literals] * 2,
    ]


def test_predict_handles_unseen_texts_and_texts_without_letters(spark):
    rng = random.Random(1)
    langs = [*SYLLABLES] * 30
    training_rows = [
        (n, " ".join(generate_words(rng, 80, lang)), lang)
        for n, lang in enumerate(langs)
    ]
    training_rows += [
        (-1, "zzz", None),
        (-2, None, "no text"),
        (-3, "123", "no letter"),
    ]
    model = language_id.fit(
        make_noisy_df(spark, "documents", training_rows), 20, passages=60
    )

    texts = {
        n: " ".join(generate_words(rng, 12, lang)).title()
        for n, lang in enumerate(langs)
    }
    texts |= {-1: None, -2: "", -3: "12 !? 😀", -4: "中文"}
    texts[-5] = " ".join(
        generate_words(rng, 3000, "aa") + generate_words(rng, 20_000, "bb")
    )
    predictions = collect_by_id(language_id.predict(make_corpus(spark, texts), model))
    assert [predictions[n].lang_pred for n in range(len(langs))] == langs
    assert all(0.9 < predictions[n].score <= 1 for n in range(len(langs)))
    assert [predictions[n][1:] for n in (-1, -2, -3)] == [("und", 0, None)] * 3
    assert predictions[-4].lang_pred in SYLLABLES and predictions[-4].score < 0.5
    assert predictions[-5].lang_pred == "bb"


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    docs = make_noisy_df(spark, "documents", [(1, "same", "y"), (2, "same", "x")])
    assert collect_by_id(language_id.predict(docs, language_id.fit(docs)))[1][1:3] == (
        "x",
        0.5,
    )
    assert collect_by_id(language_id.predict(docs, language_id.fit(docs.limit(0))))[1][
        1:3
    ] == ("und", 0)
