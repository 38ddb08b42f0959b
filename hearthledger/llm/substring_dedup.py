"""Deduplicate substrings across documents by iteratively doubling the window width.

A window can only be a duplicate if all of its sub-windows are. The first pass checks every short
window, and each later pass doubles the width, checking only positions where all sub-windows matched
in the previous pass. The search stops when no candidates remain or the target width is reached,
since any longer duplicate is a run of windows of that width.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.corpus import prepare_texts, workbench
from hearthledger.llm.repeats import (
    RUNS_TYPE,
    flatten_runs,
    estimate_num_buckets,
    find_shared_window_candidates,
    find_duplicate_windows,
    with_runs,
)
from hearthledger.llm.words import (
    Words,
    to_binary_array,
    iter_blocks,
    counts_to_offsets,
    coverage_mask,
    to_list_array,
    concat_ranges,
    segment_sums,
)
from hearthledger.sources.workspace import materialise

_RESULT_SCHEMA = (
    f"doc_id bigint, n_words bigint, n_removed bigint, removed {RUNS_TYPE}, text string"
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, seed: int = 13
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. All windows are matched
    against the original input, and repeats within a single document are ignored. ``seed`` is the
    window width for the first pass; it affects performance but not the result.

    Returns ``n_words``, ``n_removed``, the ``removed`` spans of word positions, and the remaining
    ``text`` for each document. A word is removed with its trailing whitespace; everything else is
    preserved. A text shorter than the window is therefore unchanged, a null text becomes empty, and
    a later copy of a longer text has all of its words removed.
    """
    if window < 1 or seed < 1:
        raise ValueError("window and seed must be at least one word")
    texts = prepare_texts(docs)
    with workbench(docs.sparkSession, "repeated-windows") as persist_result:
        duplicates = persist_result(
            _find_repeated_windows(texts, window, min(seed, window))
        )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_remove_windows(block, window) for block in iter_blocks(batches))

    return with_runs(texts, duplicates, "left").mapInArrow(
        deduplicate_batches, _RESULT_SCHEMA
    )


def _find_repeated_windows(texts: DataFrame, window: int, width: int) -> DataFrame:
    candidates = texts
    num_buckets = estimate_num_buckets(texts)
    while width < window and not candidates.isEmpty():
        next_width = min(2 * width, window)
        candidate_runs = _extend_windows(
            find_shared_window_candidates(candidates, width, num_buckets),
            next_width - width,
        )
        candidate_runs = materialise(candidate_runs, "survivors")
        candidates = materialise(
            with_runs(candidates, candidate_runs, "inner"), "candidates"
        )
        width = next_width
    return find_duplicate_windows(candidates, window, num_buckets)


def _extend_windows(matches: DataFrame, extra_words: int) -> DataFrame:
    """Return the start positions of windows ``extra_words`` longer whose sub-windows all match."""
    trimmed_runs = F.transform(
        "runs", lambda run: run.withField("stop", run["stop"] - extra_words)
    )
    runs = F.filter(trimmed_runs, lambda run: run["start"] < run["stop"])
    return matches.withColumn("runs", runs).filter(F.size("runs") > 0)


def _remove_windows(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words(block["text"])
    rows, starts, stops = flatten_runs(block["runs"])
    stops = stops + (window - 1)
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (rows[1:] != rows[:-1]) | (starts[1:] > stops[:-1])
    rows = rows[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    stops = stops[is_boundary[1:]]
    flat_starts = words.bounds[rows] + starts
    flat_stops = words.bounds[rows] + stops

    next_word_starts = np.append(words.starts, len(words.data))[flat_stops]
    byte_counts = (
        np.minimum(next_word_starts, words.text_bounds[rows + 1])
        - words.starts[flat_starts]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(words.starts[flat_starts], byte_counts)] = False
    texts = to_binary_array(
        words.data[keep_mask],
        counts_to_offsets(segment_sums(keep_mask, words.text_bounds)),
    )
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "n_removed": segment_sums(
                coverage_mask(flat_starts, flat_stops, len(words.starts)), words.bounds
            ),
            "removed": to_list_array(spans, np.bincount(rows, minlength=len(block))),
            "text": texts.cast(pa.string()),
        }
    )
