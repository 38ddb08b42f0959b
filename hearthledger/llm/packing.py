"""Pack documents into fixed-length training sequences with little padding.

:func:`chunk_documents` splits documents into chunks, :func:`pack` assigns the chunks to sequences,
and :func:`assemble_sequences` concatenates and pads them. Only a length histogram is collected to
the driver for the solver. Chunks stay intact if their lengths pack well enough. Otherwise, such as
when most are just over half a window, the chunks of the least-filled sequences are concatenated
and split at sequence boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthledger.llm.corpus import prepare_texts, workbench
from hearthledger.llm.packing_plan import (
    Pattern,
    unpack_underfilled_sequences,
    plan_packing,
)
from hearthledger.llm.tokenizer import BLOCK_BYTES, Tokenizer
from hearthledger.llm.words import (
    to_binary_array,
    iter_blocks,
    counts_to_offsets,
    concat_ranges,
)
from hearthledger.operators.skew import prefilter_by_keys

WINDOW = 2048

_CHUNKS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_CHUNK_COLUMNS = ("doc_id", "start", "length")
_PLACEMENT_COLUMNS = ("_skipped", "_taken", "sequence_id", "offset")
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "together",
    "first_token",
    "stride",
)
_ID_BYTES = 4


def chunk_documents(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds the window.

    Each chunk has its ``start`` offset within the document's ``doc_tokens``, its ``length``, its
    ``ids`` as little-endian uint32 values, and their checksum ``ids_crc32``. An empty or null text
    yields one chunk containing only ``eos_id``.
    """
    load_encoder = tokenizer.loader(docs.sparkSession)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder()
        for block in iter_blocks(batches, BLOCK_BYTES):
            encoded = encode(block["text"])
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(token_counts - 1), eos_id
            )
            chunk_counts = -(-token_counts // window)
            starts = concat_ranges(0, chunk_counts) * window
            doc_tokens = np.repeat(token_counts, chunk_counts)
            lengths = np.minimum(doc_tokens - starts, window)
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(block["doc_id"].to_numpy(), chunk_counts),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens,
                    "ids": to_binary_array(
                        ids.astype("<u4", copy=False), counts_to_offsets(lengths)
                    ),
                }
            )

    return (
        prepare_texts(docs)
        .mapInArrow(chunk_batches, _CHUNKS_SCHEMA)
        .withColumn("ids_crc32", F.crc32("ids"))
    )


def pack(
    chunks: DataFrame, window: int = WINDOW, **placement_options: float
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    Chunks are keyed by ``doc_id`` and ``start``; their other columns are shuffled once. A split
    chunk becomes two rows, each with its own start, length, ids and checksum. The result is
    independent of input order and partitioning. ``placement_options`` are forwarded to
    :func:`compute_placements`.
    """
    with workbench(chunks.sparkSession, "pieces") as checkpoint:
        chunks = checkpoint(chunks.drop(*_PLACEMENT_COLUMNS))
    return _apply_placements(
        chunks, compute_placements(chunks, window, **placement_options)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    window: int = WINDOW,
    **placement_options: float,
) -> DataFrame:
    """Chunk documents and pack them like :func:`pack`, without storing or shuffling token ids.

    Only documents with a split chunk are tokenized a second time, to recompute the checksums.
    """
    with workbench(docs.sparkSession, "layout") as checkpoint:
        chunks = checkpoint(
            chunk_documents(docs, tokenizer, eos_id, window).drop("ids")
        )
        placements = checkpoint(compute_placements(chunks, window, **placement_options))
    is_split = F.col("_taken") < F.col("length")
    intact_chunks = _apply_placements(chunks, placements.filter(~is_split))
    split_placements = placements.filter(is_split)
    if split_placements.isEmpty():
        return intact_chunks
    texts = prefilter_by_keys(
        prepare_texts(docs), split_placements.select("doc_id")
    ).join(split_placements, "doc_id", "left_semi")
    return intact_chunks.unionByName(
        _apply_placements(
            chunk_documents(texts, tokenizer, eos_id, window), split_placements
        ).drop("ids")
    )


def compute_placements(
    chunks: DataFrame,
    window: int = WINDOW,
    max_padding: float = 0.005,
    step: int = 4,
    depth: int = 3,
    lanes: int = 1024,
) -> DataFrame:
    """Assign a sequence and offset to each chunk slice (``_taken`` tokens from ``_skipped``).

    For any length distribution, padding is at most a ``max_padding`` fraction of the tokens plus
    part of one window; at 1, no chunk is split. The solver combines at most ``depth`` lengths, each
    rounded up to a multiple of ``step``. Chunks of equal length are ranked in ``lanes`` salt
    buckets to avoid skew, since a third of all chunks may be full windows or duplicates.
    """
    if window % step or max_padding < 0:
        raise ValueError(
            "step must divide the window, and max_padding must not be negative"
        )
    patterns = plan_packing(_compute_length_histogram(chunks, window), depth, step)
    slots = _build_slots(
        chunks.sparkSession,
        *unpack_underfilled_sequences(patterns, window, max_padding),
        window,
    )
    rank = F.col("rank")
    first_rank = F.col("first_rank")
    length = F.col("length")
    token_offset = F.col("first_token") + _div(
        rank - first_rank, F.col("together")
    ) * F.col("stride")
    sequence_id = _div(token_offset, F.lit(window))
    capacity = window - token_offset % window
    head = (F.lit(0), F.least(length, capacity), sequence_id)
    tail = (capacity, length - capacity, sequence_id + 1)
    slices = (
        F.struct(*(c.alias(name) for c, name in zip(fields, _PLACEMENT_COLUMNS)))
        for fields in (head, tail)
    )
    # Safe to broadcast: the plan has a few patterns per length, so the window bounds the slot count.
    placements = (
        _rank_by_length(chunks, lanes)
        .join(F.broadcast(slots), "length")
        .filter((rank >= first_rank) & (rank < F.col("end_rank")))
        .select(*_CHUNK_COLUMNS, F.inline(F.array(*slices)))
        .filter(F.col("_taken") > 0)
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("_taken"), "doc_id", "start"
    )
    running_total = F.sum("_taken").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return placements.withColumn("offset", running_total - F.col("_taken"))


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to the window, ``n_tokens`` and ``pieces``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    pad_hex = F.lit(pad_id.to_bytes(4, "little").hex())
    padding = F.unhex(F.repeat(pad_hex, (window - F.col("n_tokens")).cast("int")))
    token_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
            F.concat(token_ids, padding).alias("ids"),
        )
    )


def _apply_placements(chunks: DataFrame, placements: DataFrame) -> DataFrame:
    """Join chunks to their placements and trim each row to its assigned slice."""
    slice_start = F.col("_skipped")
    slice_length = F.col("_taken")
    updates = {"start": F.col("start") + slice_start, "length": slice_length}
    if "ids" in chunks.columns:
        ids = F.substring("ids", _ID_BYTES * slice_start + 1, _ID_BYTES * slice_length)
        updates |= {"ids": ids, "ids_crc32": F.crc32(ids)}
    elif "ids_crc32" in chunks.columns:
        updates["ids_crc32"] = F.when(
            slice_length == F.col("length"), F.col("ids_crc32")
        )
    joined_df = chunks.join(placements.hint("merge"), list(_CHUNK_COLUMNS))
    return joined_df.withColumns(updates).drop("_skipped", "_taken")


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _compute_length_histogram(chunks: DataFrame, window: int) -> np.ndarray:
    histogram = np.zeros(window + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, window), F.col("length"))
    for length, count in chunks.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"every piece must have a length from 1 to {window}")
        histogram[length] = count
    return histogram


def _rank_by_length(chunks: DataFrame, lanes: int) -> DataFrame:
    """Assign zero-based ranks to the chunks of each length, using salt buckets to avoid skew."""
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.lit(lanes))
    salted_df = chunks.select(*_CHUNK_COLUMNS, salt.alias("lane"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offset = (running_count - F.col("count")).alias("before")
    offsets = (
        salted_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", bucket_offset)
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy("doc_id", "start")
    rank = F.col("before") + F.row_number().over(bucket_window) - 1
    return salted_df.join(offsets, ["length", "lane"]).select(
        *_CHUNK_COLUMNS, rank.alias("rank")
    )


def _build_slots(
    spark: SparkSession,
    patterns: list[tuple[Pattern, int]],
    unpacked_counts: Counter[int],
    window: int,
) -> DataFrame:
    """Build a lookup from each length's rank ranges to global token offsets across all sequences.

    Starting at ``first_token``, a group of ``together`` chunks is placed every ``stride`` tokens.
    """
    rows, next_rank, token_offset = [], Counter(), 0
    runs = [(pattern, repeats, window) for pattern, repeats in patterns]
    runs += [
        ((length,), count, length) for length, count in sorted(unpacked_counts.items())
    ]
    for pattern, repeats, stride in runs:
        for length, occurrences in Counter(pattern).items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + occurrences * repeats,
            )
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    occurrences,
                    token_offset,
                    stride,
                )
            )
        token_offset += repeats * stride
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
