"""Vectorised word tokenisation and hashing over blocks of text, with no per-word Python loop."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup table of word bytes: everything except ASCII whitespace.
NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Odd multipliers for two independent rolling hashes.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = 1 << 20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks with about ``block_bytes`` bytes in ``column``.

    Workers are reused, so unused pool memory left by earlier tasks is released first.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    for batch in batches:
        starts = counts_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for begin, end in pairwise([*run_starts(starts // block_bytes), len(batch)]):
            yield batch.slice(begin, end - begin)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``items``, split at element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets * items.itemsize),
        pa.py_buffer(items.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(items: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``items`` into consecutive lists with lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), items
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``offsets``, which must span the whole array."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any span. Spans may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    lengths = stops - starts
    counts = (lengths + 7) >> 3
    offsets = concat_ranges(0, counts) << 3
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    excess_bits = np.maximum(offsets + 8 - np.repeat(lengths, counts), 0) << 3
    chunks = uint64_view[np.repeat(starts, counts) + offsets] << excess_bits.view(
        np.uint64
    )
    totals = np.cumsum(mix64(chunks + offsets.view(np.uint64) * BASES[0]))[
        np.cumsum(counts) - 1
    ]
    return mix64(np.diff(totals, prepend=np.uint64(0)) + lengths.view(np.uint64))


class RollingHash:
    """Karp-Rabin rolling hash over a sequence of 64-bit hashes, with O(1) range queries."""

    def __init__(self, hashes: np.ndarray, base: int = BASES[0]) -> None:
        powers = np.cumprod(np.full(len(hashes), base, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64)
        )
        self._prefixes = np.append(np.uint64(0), np.cumsum(hashes * powers))

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the hash of each ``[start, stop)`` range."""
        return mix64(
            (self._prefixes[stops] - self._prefixes[starts]) * self._inverses[starts]
        )


class Words:
    """A block of texts tokenised into words: maximal runs of bytes set in ``word_byte_mask``.

    Attributes:
        data, text_bounds: The concatenated bytes of all texts, and each text's byte offsets.
        starts, stops: Each word's start and end offset in ``data``.
        bounds, counts: Each text's offsets into the sequence of all words, and its word count.
    """

    def __init__(self, texts: pa.Array, word_byte_mask: np.ndarray = NOT_SPACE) -> None:
        self.data, self.text_bounds = flatten_bytes(texts)
        in_word = word_byte_mask.take(self.data)
        is_continuation = np.zeros(len(in_word) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[self.text_bounds] = False
        self.starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        self.stops = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        return hash_spans(self.data, self.starts, self.stops)

    def windows(self, width: int, or_whole: bool = False) -> tuple[np.ndarray, ...]:
        """Return the text index and start/stop word indices of each ``width``-word sliding window.

        Windows never cross text boundaries. With ``or_whole``, a text with at least one word but
        fewer than ``width`` yields a single window.
        """
        counts = np.maximum(self.counts - width + 1, or_whole & (self.counts > 0))
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = concat_ranges(self.bounds[:-1], counts)
        return (
            text_indices,
            starts,
            starts + np.repeat(np.minimum(self.counts, width), counts),
        )
