"""Find word windows (n-grams) that occur in more than one document.

Each window becomes a small record that is hash-partitioned into a bucket (the ``lane`` column).
Many records are packed into each row for the shuffle. A bucket covers a fixed amount of text, so
the number of buckets grows with the corpus while their size stays bounded.

The same reduction runs map-side and after the shuffle: for each hash, only the records with the
smallest document id remain candidates, and the rest are marked as duplicates. This avoids skew: a
passage found in a third of all documents sends its bucket one record per block of text, and the
bucket retains only one.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hearthledger.llm.words import (
    BASES,
    RollingHash,
    Words,
    to_binary_array,
    iter_blocks,
    flatten_bytes,
    to_list_array,
    mix64,
    concat_ranges,
    run_starts,
)
from hearthledger.session import shuffle_partitions

RUNS_TYPE = "array<struct<start:int, stop:int>>"

_BLOCK_BYTES = 2 << 20
_LANE_BYTES = 4 << 20
_RECORDS_AT_A_TIME = 1_000_000
_PACKED_SCHEMA = "lane int, records binary"
_LOCATION_DTYPE = np.dtype([("position", "<i4"), ("doc_id", "<i8")])

# Window states: seen in one document only, also in documents with larger ids, or in one with a
# smaller id.
_ALONE, _FIRST, _LATER = range(3)


def estimate_num_buckets(texts: DataFrame) -> int:
    """Estimate the bucket count from corpus size, as a multiple of the shuffle partition count."""
    (total_bytes,) = texts.select(F.sum(F.octet_length("text"))).first()
    num_partitions = shuffle_partitions(texts.sparkSession)
    return num_partitions * math.ceil((total_bytes or 1) / _LANE_BYTES / num_partitions)


def find_shared_window_candidates(
    texts: DataFrame, width: int, lanes: int, as_shingles: bool = False
) -> DataFrame:
    """Return the ``runs`` of start positions of windows that may also occur in another document.

    There are no false negatives. To reduce shuffle size, windows in a bucket are compared by a
    32-bit key, giving a false positive rate of about 1 in 5,000. If ``texts`` already has a ``runs``
    column, only windows starting in those runs are considered. Documents with no match are omitted.

    ``as_shingles`` lowercases ASCII letters and treats a text shorter than ``width`` as one window.
    """
    return _search_windows(texts, width, lanes, as_shingles, confirm=False)


def find_duplicate_windows(texts: DataFrame, width: int, lanes: int) -> DataFrame:
    """Find windows that also occur in a document with a smaller id.

    Input and output are as for :func:`find_shared_window_candidates`. Windows are considered equal
    if they share a bucket and a second, 64-bit hash. The collision probability is below 1e-12 per
    window, regardless of corpus size.
    """
    return _search_windows(texts, width, lanes, as_shingles=False, confirm=True)


def with_runs(texts: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    """Join texts to their matched ``runs``.

    A sort-merge join hint prevents a broadcast: the matches grow with the corpus and are ten times
    their on-disk size, which Spark would use as its size estimate.
    """
    return texts.drop("runs").join(matches.hint("merge"), "doc_id", how)


def flatten_runs(runs: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return the row, start and stop of every run in a ``RUNS_TYPE`` column, skipping nulls."""
    counts = runs.value_lengths().fill_null(0).to_numpy()
    starts, stops = (field.to_numpy() for field in runs.flatten().flatten())
    return np.repeat(np.arange(len(runs)), counts), starts, stops


def _search_windows(
    texts: DataFrame, width: int, lanes: int, as_shingles: bool, confirm: bool
) -> DataFrame:
    key_field = ("key", "<u8" if confirm else "<u4")
    layout = np.dtype(
        [key_field, ("position", "<i4"), ("state", "u1"), ("doc_id", "<i8")]
    )

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, _BLOCK_BYTES):
            words = Words(
                pc.ascii_lower(block["text"]) if as_shingles else block["text"]
            )
            rows, starts, stops = _compute_window_spans(
                block, words, width, as_shingles
            )
            word_hashes = words.hashes()
            hashes = RollingHash(word_hashes).of(starts, stops)
            keys = (
                RollingHash(word_hashes, BASES[1]).of(starts, stops)
                if confirm
                else hashes
            )
            records = np.zeros(len(hashes), layout)
            records["key"] = keys
            records["position"] = starts - words.bounds[rows]
            records["doc_id"] = block["doc_id"].to_numpy()[rows]
            _mark_duplicates(records, hashes)
            is_duplicate = records["state"] == _LATER
            hashes[is_duplicate] = mix64(records["doc_id"][is_duplicate])
            yield _pack_records(records, hashes, lanes)

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = np.empty(0, layout)
        for incoming in _unpack_records(batches, layout):
            already_marked = incoming["state"] == _LATER
            candidates = _concat_records(
                [candidates, incoming.compress(~already_marked)], layout
            )
            _mark_duplicates(candidates, candidates["key"].copy())
            is_duplicate = candidates["state"] == _LATER
            yield _places(
                _concat_records(
                    [
                        incoming.compress(already_marked),
                        candidates.compress(is_duplicate),
                    ],
                    layout,
                ),
                lanes,
            )
            candidates = candidates.compress(~is_duplicate)
        if not confirm:
            yield _places(candidates.compress(candidates["state"] == _FIRST), lanes)

    # Sorting makes blocks deterministic, so a retried task sends the same records to each bucket.
    bucketed = texts.sortWithinPartitions("doc_id").mapInArrow(
        partition_windows, _PACKED_SCHEMA
    )
    matches = _group_by_bucket(bucketed).applyInArrow(reduce_bucket, _PACKED_SCHEMA)
    return _group_by_bucket(matches).applyInArrow(
        _merge_into_runs, f"doc_id bigint, runs {RUNS_TYPE}"
    )


def _group_by_bucket(packed: DataFrame) -> GroupedData:
    return packed.repartitionById(
        shuffle_partitions(packed.sparkSession), "lane"
    ).groupBy("lane")


def _compute_window_spans(
    block: pa.RecordBatch, words: Words, width: int, or_whole: bool
) -> tuple[np.ndarray, ...]:
    if "runs" not in block.schema.names:
        return words.windows(width, or_whole)
    rows, start_positions, stop_positions = flatten_runs(block["runs"])
    starts = concat_ranges(
        words.bounds[rows] + start_positions, stop_positions - start_positions
    )
    return np.repeat(rows, stop_positions - start_positions), starts, starts + width


def _mark_duplicates(records: np.ndarray, keys: np.ndarray) -> None:
    """Update, in place, the state of records whose key occurs more than once."""
    order = np.argsort(keys)
    sizes = np.diff(run_starts(keys[order]), append=len(keys))
    order = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    group_starts = np.cumsum(sizes) - sizes
    doc_ids = records["doc_id"][order]
    is_duplicate = doc_ids != np.repeat(
        np.minimum.reduceat(doc_ids, group_starts), sizes
    )
    is_shared = np.logical_or.reduceat(
        is_duplicate | (records["state"][order] == _FIRST), group_starts
    )
    records["state"][order] = np.select(
        [is_duplicate, np.repeat(is_shared, sizes)], [_LATER, _FIRST], _ALONE
    )


def _pack_records(
    records: np.ndarray, hashes: np.ndarray, lanes: int
) -> pa.RecordBatch:
    bucket_ids = ((hashes >> 32) * lanes >> 32).astype(np.min_scalar_type(lanes))
    order = np.argsort(bucket_ids, kind="stable")
    starts = run_starts(bucket_ids[order])
    packed = to_binary_array(records.take(order), np.append(starts, len(order)))
    return pa.record_batch(
        {"lane": bucket_ids[order[starts]].astype(np.int32), "records": packed}
    )


def _unpack_records(
    batches: Iterator[pa.RecordBatch], layout: np.dtype
) -> Iterator[np.ndarray]:
    parts = []
    for batch in batches:
        parts.append(flatten_bytes(batch["records"])[0].view(layout))
        if sum(map(len, parts)) >= _RECORDS_AT_A_TIME:
            yield _concat_records(parts, layout)
            parts = []
    if parts:
        yield _concat_records(parts, layout)


def _concat_records(parts: list[np.ndarray], layout: np.dtype) -> np.ndarray:
    """Concatenate records as raw bytes, which is much faster than copying field by field."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(layout)


def _places(records: np.ndarray, lanes: int) -> pa.RecordBatch:
    locations = np.empty(len(records), _LOCATION_DTYPE)
    locations["position"], locations["doc_id"] = records["position"], records["doc_id"]
    return _pack_records(locations, mix64(locations["doc_id"]), lanes)


def _merge_into_runs(lane: pa.Table) -> pa.Table:
    """Merge consecutive match positions into runs for each document in a bucket.

    The input size is bounded, because a document has at most one match per word.
    """
    locations = flatten_bytes(lane["records"].combine_chunks())[0].view(_LOCATION_DTYPE)
    locations = locations.take(np.lexsort((locations["position"], locations["doc_id"])))
    doc_ids = locations["doc_id"]
    positions = locations["position"]
    first_idx = np.union1d(
        run_starts(doc_ids), run_starts(positions - np.arange(len(locations)))
    )
    last_idx = np.append(first_idx[1:], len(locations)) - 1
    runs = pa.StructArray.from_arrays(
        [positions[first_idx], positions[last_idx] + 1], ["start", "stop"]
    )
    unique_doc_ids, counts = np.unique(doc_ids[first_idx], return_counts=True)
    return pa.table({"doc_id": unique_doc_ids, "runs": to_list_array(runs, counts)})
