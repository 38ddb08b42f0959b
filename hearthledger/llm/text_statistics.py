"""Word, line and character counts used by the quality rules and classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hearthledger.llm.corpus import prepare_texts
from hearthledger.llm.words import (
    RollingHash,
    Words,
    iter_blocks,
    coverage_mask,
    mix64,
    run_starts,
    segment_sums,
)

_NOT_NEWLINE = np.arange(256) != ord("\n")

# Maps each character count column to the byte values it counts.
_CHARACTER_CLASSES = {
    "word_chars": bytes(set(range(256)) - set(b" \t\n\v\f\r") - set(range(0x80, 0xC0))),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!?",
    "n_stops": b".,;:",
}
COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)


def compute_text_statistics(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``extra_cols`` and the counts below per document, all 0 for a null or empty text.

    - ``n_words``, ``n_distinct_words``: words split on ASCII whitespace, without normalisation.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``word_chars``: code points in words.
    - ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_exclamations``, ``n_stops``: characters in
      each class.
    """
    texts = prepare_texts(docs, *extra_cols)

    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            passthrough = {name: block[name] for name in ("doc_id", *extra_cols)}
            yield pa.record_batch(
                passthrough | dict(zip(COUNT_COLUMNS, _compute_counts(block["text"])))
            )

    fields = [
        *texts.drop("text").schema,
        *(StructField(name, LongType()) for name in COUNT_COLUMNS),
    ]
    return texts.mapInArrow(compute_batch_statistics, StructType(fields))


def count_ratio(numerator: str, denominator: str) -> Column:
    """Divide two count columns, flooring the denominator at 1 so that 0 / 0 gives 0."""
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _compute_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    words, rows = Words(texts), np.arange(len(texts))
    hashes = words.hashes()
    text_indices = np.repeat(rows, words.counts)
    yield words.counts
    yield _count_distinct(hashes, text_indices, len(texts))

    text_indices, starts, stops = words.windows(3)
    order, sizes = _group_hashes(RollingHash(hashes).of(starts, stops), text_indices)
    repeated = order[np.repeat(sizes > 1, sizes)]
    yield segment_sums(
        coverage_mask(starts[repeated], stops[repeated], len(hashes)), words.bounds
    )

    lines = Words(texts, _NOT_NEWLINE)
    has_words = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.stops
    )
    n_lines = segment_sums(has_words, lines.bounds)
    text_indices = np.repeat(rows, lines.counts)
    yield n_lines
    yield n_lines - _count_distinct(
        lines.hashes()[has_words], text_indices[has_words], len(texts)
    )

    bin_indices = np.repeat(rows * 256, np.diff(words.text_bounds)) + words.data
    histograms = np.bincount(bin_indices, minlength=len(texts) * 256).reshape(-1, 256)
    yield from (
        histograms[:, list(char_class)].sum(axis=1)
        for char_class in _CHARACTER_CLASSES.values()
    )


def _group_hashes(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups equal hashes from the same text, and the group sizes."""
    keys = hashes ^ mix64(text_indices)
    order = np.argsort(keys)
    return order, np.diff(run_starts(keys[order]), append=len(keys))


def _count_distinct(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    order, sizes = _group_hashes(hashes, text_indices)
    return np.bincount(text_indices[order[np.cumsum(sizes) - 1]], minlength=num_texts)
