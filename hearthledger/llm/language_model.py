"""Score texts with a hidden Markov language model, trained by Baum-Welch on a whole corpus.

A text is tokenized into ASCII-lowercased words followed by an end token. Each hidden state emits a
symbol: either a frequent word or a class of rare words hashed by suffix. A word's probability
within its class is its smoothed relative frequency. The HMM therefore has a fixed size and is
broadcast, while the word counts, which grow with the corpus, stay in a DataFrame. Only rare words
are joined to the counts, so the join has no hot keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.corpus import prepare_texts, workbench
from hearthledger.llm.hidden_markov import Parameters, Trellis
from hearthledger.llm.words import (
    to_binary_array,
    iter_blocks,
    counts_to_offsets,
    flatten_bytes,
    to_list_array,
    mix64,
    concat_ranges,
    segment_sums,
)
from hearthledger.sources.workspace import materialise

SMOOTHING = 0.1

# Contains spaces, so it cannot collide with a real word.
_END_TOKEN = "end of text"
_CLASSES = 1024
_MAX_SYMBOLS = 1 << 16
_SYMBOL_DTYPE = np.dtype("<u2")
_SEQUENCE_TOKENS = 512
_SHARD_CELLS = 4096
_TASKS_PER_SUM = 2048
# Pseudocounts per state, following the corpus distribution, so no emission has zero probability.
_PRIOR_TOKENS = 500.0
# Decay factor applied to the counts from earlier folds at each update.
_MEMORY = 0.2
_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_path double,"
    " rare array<string>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model, as returned by :func:`fit`.

    Attributes:
        counts: The ``count`` of each ``word`` in the training data, including the end token.
        tokens, distinct: The total and distinct token counts.
        frequent: The words with a dedicated symbol, numbered after the rare-word classes.
        masses: The smoothed count of each symbol. Each class also includes one unseen word.
        parameters: The initial, transition and emission probabilities.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    frequent: pa.Array
    masses: np.ndarray
    parameters: Parameters


def fit(
    docs: DataFrame,
    states: int = 12,
    folds: int = 5,
    iterations: int = 1,
    frequent_words: int = 30_000,
    min_count: int = 20,
) -> LanguageModel:
    """Count tokens and run Baum-Welch over all documents from a seeded random initialisation.

    The first pass uses stepwise EM (Liang and Klein, 2009): the model is updated after each of
    ``folds`` subsets of the corpus, converging as far as that many full passes. It is followed by
    ``iterations`` full-corpus updates. For training only, texts are split every 512 tokens.

    The top ``frequent_words`` words with at least ``min_count`` occurrences and at most 64 bytes
    get dedicated symbols. An empty corpus yields a model in which every word is unseen.
    """
    if frequent_words + _CLASSES > _MAX_SYMBOLS:
        raise ValueError(f"frequent_words must be at most {_MAX_SYMBOLS - _CLASSES}")
    texts = prepare_texts(docs)
    with workbench(docs.sparkSession, "language-model") as checkpoint:
        counts = texts.select("text").mapInArrow(
            _count_words, "word string, count bigint"
        )
        counts = checkpoint(counts.groupBy("word").agg(F.sum("count").alias("count")))
        vocab_df = counts.filter(
            (F.col("count") >= min_count) & (F.octet_length("word") <= 64)
        )
        vocab_df = vocab_df.orderBy(F.desc("count"), "word").limit(frequent_words)
        vocab = vocab_df.toArrow()["word"].combine_chunks()
        token_counts, distinct_counts = _count_symbols(counts, vocab)
        smoothed_counts = token_counts + SMOOTHING * (
            distinct_counts + (np.arange(len(token_counts)) < _CLASSES)
        )

        sequences = materialise(_build_sequences(texts, vocab), "sequences")
        parameters = _baum_welch(
            sequences,
            smoothed_counts / smoothed_counts.sum(),
            states,
            folds,
            iterations,
        )
    return LanguageModel(
        counts,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        vocab,
        smoothed_counts,
        parameters,
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the log10 probability of each document's full text as ``score``.

    The result also has ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and
    ``base_score``, a smoothed unigram baseline. A null or empty text is scored as a single end
    token.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.frequent, model.masses, model.parameters)
    )

    def run_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _score_symbols(block, *broadcast_model.value)
            for block in iter_blocks(batches)
        )

    with workbench(docs.sparkSession, "language-model-scores") as checkpoint:
        # Batch texts of similar length, since a block takes one step per word of its longest text.
        texts = prepare_texts(docs).sortWithinPartitions(F.octet_length("text"))
        partial_scores = materialise(
            texts.mapInArrow(run_forward, _PARTIAL_SCORES_SCHEMA), "parts"
        )
        log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
        rare_word_scores = (
            partial_scores.select("doc_id", F.explode("rare").alias("word"))
            .join(model.counts, "word", "left")
            .groupBy("doc_id")
            .agg(
                F.count("count").alias("rare_known"), F.sum(log_count).alias("log_rare")
            )
        )
        log_total = math.log10(model.tokens + SMOOTHING * (model.distinct + 1))
        base_score = (
            F.col("log_counts") + F.col("log_rare") - F.col("n_tokens") * log_total
        )
        scored_df = (
            partial_scores.drop("rare")
            .join(rare_word_scores, "doc_id", "left")
            .fillna(0)
        )
        return checkpoint(
            scored_df.select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.col("rare_known")).alias("n_known"),
                F.lit(model.tokens).cast("bigint").alias("train_tokens"),
                base_score.alias("base_score"),
                (F.col("log_path") + F.col("log_rare")).alias("score"),
            )
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary, each token's dictionary index, and the token count per text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    # Leading or trailing whitespace produces an empty string, which gets code 0.
    encoded = pc.dictionary_encode(
        pa.concat_arrays([pa.array(["", _END_TOKEN]), word_lists.flatten()])
    )
    codes = encoded.indices.to_numpy()[2:]
    word_counts = segment_sums(
        codes > 0, counts_to_offsets(word_lists.value_lengths().to_numpy())
    )
    return (
        encoded.dictionary[1:],
        np.insert(codes[codes > 0] - 1, np.cumsum(word_counts), 0),
        word_counts + 1,
    )


def _symbols(words: pa.Array, vocab: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    penultimate_bytes = data[np.maximum(offsets[1:] - 2, offsets[:-1])].astype(np.int64)
    suffix_classes = (
        mix64(penultimate_bytes << 8 | data[offsets[1:] - 1]) % _CLASSES
    ).view(np.int64)
    vocab_indices = pc.index_in(words, vocab).fill_null(-1).to_numpy()
    return np.where(vocab_indices < 0, suffix_classes, vocab_indices + _CLASSES)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, 8 << 20):
        words, codes, _ = _tokenize(block["text"])
        yield pa.record_batch({"word": words, "count": np.bincount(codes)})


def _count_symbols(counts: DataFrame, vocab: pa.Array) -> np.ndarray:
    """Count the tokens and distinct words that map to each symbol."""

    def map_to_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = _symbols(batch["word"], vocab)
            yield pa.record_batch({"symbol": symbols, "count": batch["count"]})

    totals = np.zeros((2, _CLASSES + len(vocab)), np.int64)
    by_symbol = counts.mapInArrow(
        map_to_symbols, "symbol bigint, count bigint"
    ).groupBy("symbol")
    for symbol, *aggregates in by_symbol.agg(F.sum("count"), F.count("*")).collect():
        totals[:, symbol] = aggregates
    return totals


def _build_sequences(texts: DataFrame, vocab: pa.Array) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, 4 << 20):
            words, codes, lengths = _tokenize(block["text"])
            symbols = _symbols(words, vocab).astype(_SYMBOL_DTYPE)[codes]
            starts = np.flatnonzero(concat_ranges(0, lengths) % _SEQUENCE_TOKENS == 0)
            yield pa.record_batch(
                {"symbols": to_binary_array(symbols, np.append(starts, len(symbols)))}
            )

    sequences = texts.select("text").mapInArrow(encode_batches, "symbols binary")
    return sequences.withColumn("lot", F.hash("symbols"))


def _baum_welch(
    sequences: DataFrame,
    symbol_probs: np.ndarray,
    states: int,
    folds: int,
    iterations: int,
) -> Parameters:
    parameters, running_counts = _initialise_parameters(symbol_probs, states), (0, 0, 0)
    for fold in range(folds):
        counts = _compute_expected_counts(
            sequences.filter(F.pmod("lot", F.lit(folds)) == fold), parameters
        )
        running_counts = tuple(
            new + _MEMORY * old for new, old in zip(counts, running_counts)
        )
        parameters = _maximisation_step(running_counts, symbol_probs)
    for _ in range(iterations):
        parameters = _maximisation_step(
            _compute_expected_counts(sequences, parameters), symbol_probs
        )
    return parameters


def _initialise_parameters(symbol_probs: np.ndarray, states: int) -> Parameters:
    """Initialise random emissions and sticky transitions to learn languages and topics quickly."""
    emissions = symbol_probs[:, None] * np.random.default_rng(0).gamma(
        4.0, size=(len(symbol_probs), states)
    )
    transitions = 0.98 * np.eye(states) + 0.02 / states
    return np.full(states, 1 / states), transitions, emissions / emissions.sum(axis=0)


def _compute_expected_counts(
    sequences: DataFrame, parameters: Parameters
) -> Parameters:
    """Run the E-step: accumulate counts per task, then sum each shard in a two-level aggregation."""
    broadcast_parameters = sequences.sparkSession.sparkContext.broadcast(parameters)
    offsets = counts_to_offsets([param.size for param in parameters])
    shard_offsets = np.append(np.arange(0, offsets[-1], _SHARD_CELLS), offsets[-1])

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(offsets[-1])
        for block in iter_blocks(batches, 1 << 18, "symbols"):
            data, byte_offsets = flatten_bytes(block["symbols"])
            trellis = Trellis(
                broadcast_parameters.value,
                data.view(_SYMBOL_DTYPE),
                np.diff(byte_offsets) // _SYMBOL_DTYPE.itemsize,
            )
            total += np.concatenate(
                [counts.ravel() for counts in trellis.expected_counts()]
            )
        yield pa.record_batch(
            {
                "shard": shard_offsets[:-1],
                "cells": to_binary_array(total, shard_offsets),
            }
        )

    schema = "shard bigint, cells binary"
    shards = sequences.mapInArrow(accumulate_counts, schema)
    shards = shards.withColumn(
        "branch", F.floor(F.spark_partition_id() / _TASKS_PER_SUM)
    )
    for keys in (["shard", "branch"], ["shard"]):
        shards = shards.groupBy(*keys).applyInArrow(_sum_shard, schema)
    flat_counts = np.zeros(offsets[-1])
    for shard_start, shard_bytes in shards.collect():
        flat_counts[shard_start : shard_start + _SHARD_CELLS] = np.frombuffer(
            shard_bytes
        )
    broadcast_parameters.destroy()
    count_arrays = np.split(flat_counts, offsets[1:-1])
    return tuple(
        counts.reshape(param.shape) for counts, param in zip(count_arrays, parameters)
    )


def _sum_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total += (
            flatten_bytes(batch["cells"])[0]
            .view(float)
            .reshape(len(batch), -1)
            .sum(axis=0)
        )
    yield pa.record_batch({"shard": batch["shard"][:1], "cells": [total.tobytes()]})


def _maximisation_step(counts: Parameters, symbol_probs: np.ndarray) -> Parameters:
    initial = counts[0] + SMOOTHING
    transitions = counts[1] + SMOOTHING
    emissions = counts[2] + _PRIOR_TOKENS * symbol_probs[:, None]
    return (
        initial / initial.sum(),
        transitions / transitions.sum(axis=1)[:, None],
        emissions / emissions.sum(axis=0),
    )


def _score_symbols(
    block: pa.RecordBatch,
    vocab: pa.Array,
    smoothed_counts: np.ndarray,
    parameters: Parameters,
) -> pa.RecordBatch:
    """Compute unigram and HMM scores without the rare-word counts, and list the rare words."""
    words, codes, lengths = _tokenize(block["text"])
    symbols = _symbols(words, vocab)[codes]
    offsets = counts_to_offsets(lengths)
    is_rare = symbols < _CLASSES
    log_counts = np.log10(smoothed_counts)[symbols]
    log_likelihoods = Trellis(parameters, symbols, lengths).log10_likelihoods()
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_tokens": lengths,
            "n_known": segment_sums(~is_rare, offsets),
            "log_counts": segment_sums(log_counts * ~is_rare, offsets),
            "log_path": log_likelihoods - segment_sums(log_counts * is_rare, offsets),
            "rare": to_list_array(
                words.take(codes[is_rare]), segment_sums(is_rare, offsets)
            ),
        }
    )
