"""Tests for sequence packing: solver optimality, padding bounds and lossless round trips."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthledger.llm import packing, packing_plan
from hearthledger.llm.queries import sequence_packing
from hearthledger.llm.tokenizer import Tokenizer
from tests.llm.support import (
    make_corpus,
    generate_words,
    assign_ids_with_edge_cases,
    write_data_folder,
)
from tests.llm.test_token_counts import load_reference_encoder
from tests.support import collect_rows


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24)
)
def test_plan_assigns_each_chunk_once_without_overflow(counts):
    assigned_counts = Counter()
    for pattern, repeats in packing_plan.plan_packing(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(pattern) <= len(counts)
        for size in pattern:
            assigned_counts[size] += repeats
    assert [assigned_counts[size + 1] for size in range(len(counts))] == counts


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from([0, 0, 0, 0, 1, 2, 7, 1000, 10**12]), min_size=24, max_size=24
    ),
    st.sampled_from([1, 2, 4]),
    st.sampled_from([0, 0.01, 0.2, 1]),
)
def test_padding_is_bounded_for_any_length_distribution(counts, step, max_padding):
    window = len(counts)
    total_tokens = sum((size + 1) * count for size, count in enumerate(counts))
    plan = packing_plan.plan_packing(np.array([0, *counts]), step=step)
    patterns, assigned_counts = packing_plan.unpack_underfilled_sequences(
        plan, window, max_padding
    )
    assert max_padding < 1 or not assigned_counts
    n_sequences = -(
        -sum(size * count for size, count in assigned_counts.items()) // window
    )
    for pattern, repeats in patterns:
        assert repeats > 0 and 0 < sum(pattern) <= window
        n_sequences += repeats
        for size in pattern:
            assigned_counts[size] += repeats
    assert [assigned_counts[size + 1] for size in range(window)] == counts
    assert n_sequences * window - total_tokens < max_padding * total_tokens + window


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    window = 30
    target = np.append(0, np.random.default_rng(seed).random(window) ** 3)
    sizes = range(window + 1)
    patterns = np.array(
        [
            (a, b, window - a - b)
            for a in sizes
            for b in sizes
            if a >= b >= window - a - b >= 0
        ]
    )
    matrix = np.array([np.bincount(row, minlength=window + 1)[1:] for row in patterns])
    repeats = packing_plan.solve_nnls(patterns, target)
    neg_gradient = matrix @ (target[1:] - repeats @ matrix)
    assert repeats.min() >= 0 and np.count_nonzero(repeats) <= window
    assert neg_gradient.max() < 1e-7 and np.abs(neg_gradient[repeats > 0]).max() < 1e-7


def test_solver_uses_fewer_sequences_than_best_fit_decreasing():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert packing_plan.plan_packing(histogram) == [((4, 3, 3), 600)]
    assert (
        sum(repeats for _, repeats in packing_plan.best_fit_decreasing(histogram))
        == 700
    )


def test_packed_sequences_round_trip_every_document(spark):
    rng = random.Random(3)
    texts = [generate_words(rng, rng.randint(1, 90)) for _ in range(400)]
    texts = assign_ids_with_edge_cases(
        [*texts, *[generate_words(rng, 9)] * 200, generate_words(rng, 5000)]
    )
    tokenizer = Tokenizer("word_bpe_49k.json", wordwise=True)
    window = 128
    chunks_df = packing.chunk_documents(make_corpus(spark, texts), tokenizer, 1, window)
    packed_df = packing.pack(chunks_df, window, step=1, lanes=7)
    sequences = packing.assemble_sequences(packed_df, 70_000, window).collect()

    chunks_by_doc = defaultdict(dict)
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        end = 0
        for offset, length, doc_id, start in sequence.pieces:
            assert offset == end and start not in chunks_by_doc[doc_id]
            end += length
            chunks_by_doc[doc_id][start] = token_ids[offset:end]
        assert len(token_ids) == window and token_ids[end:] == [70_000] * (
            window - sequence.n_tokens
        )
    encode = load_reference_encoder("word_bpe_49k.json")
    restored = {
        doc_id: [i for pos in sorted(chunks) for i in chunks[pos]]
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert restored == {
        doc_id: [*encode(text or ""), 1] for doc_id, text in texts.items()
    }
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert sum(row.n_tokens for row in sequences) > 0.97 * window * len(sequences)

    repacked_df = packing.pack(packed_df.repartition(5), window, step=1, lanes=7)
    assert sorted(collect_rows(repacked_df)) == sorted(collect_rows(packed_df))


def test_duplicates_just_over_half_window_are_split_to_fill_sequences(spark):
    texts = assign_ids_with_edge_cases(["word " * 69] * 300)
    window = 128
    docs = make_corpus(spark, texts)
    tokenizer = Tokenizer("word_bpe_49k.json", wordwise=True)
    packed_df = packing.pack(
        packing.chunk_documents(docs, tokenizer, 1, window), window
    )
    chunks = packed_df.collect()

    restored = defaultdict(list)
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(restored[chunk.doc_id])
        assert (len(chunk.ids), zlib.crc32(chunk.ids)) == (
            4 * chunk.length,
            chunk.ids_crc32,
        )
        restored[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    encode = load_reference_encoder("word_bpe_49k.json")
    assert restored == {
        doc_id: [*encode(text or ""), 1] for doc_id, text in texts.items()
    }
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == window
    )
    assert window * (len(sequence_lengths) - 1) < 1.005 * sequence_lengths.total()

    layout_df = packing.pack_documents(docs, tokenizer, 1, window)
    expected = [tuple(chunk[name] for name in layout_df.columns) for chunk in chunks]
    assert sorted(collect_rows(layout_df)) == sorted(expected)


def test_layout_includes_checksum_per_chunk(spark, tmp_path):
    text = "word " * 2048
    token_ids = np.array([*load_reference_encoder("word_bpe_49k.json")(text), 1], "<u4")
    layout_df = sequence_packing(
        spark, write_data_folder(tmp_path, documents=[(7, text)])
    )
    assert sorted(collect_rows(layout_df.drop("sequence_id"))) == [
        (7, 0, 2048, zlib.crc32(token_ids[:2048]), 2049, 0),
        (7, 2048, 1, zlib.crc32(token_ids[2048:]), 2049, 0),
    ]


def test_pack_rejects_chunk_longer_than_window(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        packing.pack(
            spark.sql("SELECT 1L AS doc_id, 0L AS start, 9L AS length"), window=8
        )
