"""Detect documents that leak benchmark items, even when the passages are reordered.

Seeds are short token n-grams. Documents and items are joined on shared seeds, and greedy string
tiling measures how much of the item the document covers. Every tile consists of shared seeds, so
one pass with a bitmap filter of the items' seeds reduces each document to the excerpt that could
match, which avoids shuffling full texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.corpus import deduplicate_by_key, prepare_texts, workbench
from hearthledger.llm.tiling import greedy_string_tiling
from hearthledger.llm.words import (
    RollingHash,
    Words,
    iter_blocks,
    coverage_mask,
    to_list_array,
    concat_ranges,
    segment_sums,
)
from hearthledger.operators.skew import lookup
from hearthledger.sources.workspace import materialise

_IS_TOKEN_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Latin-1 and general punctuation: no-break spaces, curly quotes, dashes and the like.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
_MAX_FILTER_BITS = 1 << 27
_EXCERPT_SCHEMA = (
    "doc_id bigint, tokens array<bigint>, positions array<bigint>, seeds array<bigint>"
)
_TILE_TYPE = pa.struct(dict.fromkeys(["item_start", "doc_start", "length"], pa.int64()))
_TILED_SCHEMA = (
    "doc_id bigint, item_id bigint, item_tokens bigint, needed bigint,"
    " tiles array<struct<item_start:bigint, doc_start:bigint, length:bigint>>"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for deciding whether a document leaks a benchmark item.

    Tokens are lowercased alphanumeric runs, so punctuation and whitespace are ignored. Tiles of at
    least ``min_tile`` tokens must cover ``percent`` of the item's tokens, and at least
    ``min_tokens`` (or the whole item, if shorter). An item shorter than one tile never matches.
    """

    min_tile: int = 4
    percent: int = 50
    min_tokens: int = 8

    def __post_init__(self) -> None:
        if self.min_tile < 1 or not 0 < self.percent <= 100:
            raise ValueError("min_tile must be positive, and percent 1 to 100")


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return a ``contaminated`` flag and the number of leaked items, ``n_items``, per document.

    ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, with ties
    broken by lowest id. A clean document, such as one with a null or empty text, has coverage 0 and
    null ``item_id`` and ``tiles``.
    """
    best_match = F.min_by(
        F.struct("item_id", "tiles"), F.struct(-F.col("coverage"), "item_id")
    )
    matches_by_doc = leaks(docs, benchmark, config).groupBy("doc_id")
    matches_by_doc = matches_by_doc.agg(
        F.count("*").alias("n_items"),
        F.max("coverage").alias("coverage"),
        best_match.alias("best"),
    )
    scored_docs = (
        prepare_texts(docs)
        .select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .fillna(0)
    )
    is_contaminated = (F.col("n_items") > 0).alias("contaminated")
    return scored_docs.select(
        "doc_id", is_contaminated, "n_items", "coverage", "best.*"
    )


def leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per ``doc_id`` and leaked ``item_id``, with ``coverage`` and ``tiles``.

    Tile offsets are token positions. The ``benchmark`` has ``item_id`` and ``text`` columns, follows
    the same input conventions as a corpus, and may be of any size.
    """
    items = deduplicate_by_key(benchmark.select("item_id", "text"), "item_id")
    items = prepare_texts(items.withColumnRenamed("item_id", "doc_id"))
    item_length = F.size("item").cast("bigint")
    required_tokens = F.greatest(
        F.ceil(item_length * config.percent / 100),
        F.least(item_length, F.lit(config.min_tokens)),
    )
    with workbench(docs.sparkSession, "leaks") as save_result:
        items = _extract_excerpts(items, config.min_tile, np.full(1, 0xFF, np.uint8))
        items = items.select("doc_id", "tokens", "seeds").toDF(
            "item_id", "item", "seeds"
        )
        items = materialise(items.withColumn("needed", required_tokens), "items")
        excerpts = _extract_excerpts(
            prepare_texts(docs), config.min_tile, _build_seed_filter(items)
        )
        excerpts = materialise(excerpts, "excerpts")
        doc_seeds = excerpts.select(
            "doc_id", F.explode(F.array_distinct("seeds")).alias("seed")
        )
        signature_seeds = _select_signature_seeds(
            items, doc_seeds, config.min_tile
        ).hint("merge")
        candidate_pairs = (
            lookup(doc_seeds, signature_seeds, ["seed"], "inner")
            .select("doc_id", "item_id")
            .distinct()
        )
        candidate_pairs = lookup(
            candidate_pairs, items.drop("seeds"), ["item_id"], "inner"
        )
        candidate_pairs = lookup(
            candidate_pairs, excerpts.drop("seeds").hint("merge"), ["doc_id"], "inner"
        )
        covered_tokens = F.aggregate(
            "tiles.length", F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        matches = _tile_pairs(candidate_pairs, config.min_tile).filter(
            covered_tokens >= F.col("needed")
        )
        coverage = (covered_tokens / F.col("item_tokens")).alias("coverage")
        return save_result(matches.select("doc_id", "item_id", coverage, "tiles"))


def _build_seed_filter(items: DataFrame) -> np.ndarray:
    """Build a bitmap of the items' seeds, capped at 16 MB. Saturation only adds false positives."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    num_bits = min(1 << (1024 * seeds.count() + 63).bit_length(), _MAX_FILTER_BITS)
    word_masks = (
        seeds.select(F.col("seed").bitwiseAND(num_bits - 1).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("mask"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[word_masks["cell"].to_numpy()] = word_masks["mask"].to_numpy()
    return bitmap.view(np.uint8)


def _extract_excerpts(
    texts: DataFrame, width: int, seed_filter: np.ndarray
) -> DataFrame:
    """Extract the seeds that pass the filter and the tokens they cover, dropping texts with none."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(seed_filter)

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            cleaned_text = pc.replace_substring_regex(
                block["text"], _UNICODE_PUNCTUATION, " "
            )
            words = Words(pc.utf8_lower(cleaned_text), _IS_TOKEN_BYTE)
            doc_indices, starts, stops = words.windows(width)
            tokens = words.hashes()
            seeds = RollingHash(tokens).of(starts, stops).view(np.int64)
            bit_indices = seeds & (8 * len(broadcast_filter.value) - 1)
            hit_indices = np.flatnonzero(
                broadcast_filter.value[bit_indices >> 3] >> (bit_indices & 7) & 1
            )
            is_covered = coverage_mask(
                starts[hit_indices], stops[hit_indices], len(tokens)
            )
            covered_counts = segment_sums(is_covered, words.bounds)
            columns = {
                "doc_id": block["doc_id"],
                "tokens": to_list_array(
                    tokens[is_covered].view(np.int64), covered_counts
                ),
                "positions": to_list_array(
                    concat_ranges(0, words.counts)[is_covered], covered_counts
                ),
                "seeds": to_list_array(
                    seeds[hit_indices],
                    np.bincount(doc_indices[hit_indices], minlength=len(block)),
                ),
            }
            yield pa.record_batch(columns).filter(covered_counts > 0)

    return texts.mapInArrow(extract_from_batches, _EXCERPT_SCHEMA)


def _select_signature_seeds(
    items: DataFrame, doc_seeds: DataFrame, width: int
) -> DataFrame:
    """Select seeds for each item such that any document leaking it must contain at least one.

    Seeds are pruned in descending document frequency while the pruned seeds together cover too few
    tokens to count as a leak. This keeps a common phrase from pairing all items with all documents.
    """
    item_seeds = items.select(
        "item_id", "needed", F.posexplode("seeds").alias("start", "seed")
    )
    seeds_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "start", "seed")), asc=False
    )
    seeds_by_item = (
        lookup(
            item_seeds,
            doc_seeds.groupBy("seed").count().hint("merge"),
            ["seed"],
            "inner",
        )
        .groupBy("item_id", "needed")
        .agg(seeds_by_frequency.alias("seeds"))
    )

    @F.arrow_udf("int")
    def count_prunable_udf(starts: pa.Array, needed: pa.Array) -> pa.Array:
        pairs = zip(starts.to_pylist(), needed.to_pylist())
        return pa.array(
            [_count_prunable_seeds(*pair, width) for pair in pairs], pa.int32()
        )

    signature_seeds = F.slice(
        "seeds", count_prunable_udf("seeds.start", "needed") + 1, F.size("seeds")
    )
    return seeds_by_item.select(
        "item_id", F.explode(F.array_distinct(signature_seeds["seed"])).alias("seed")
    )


def _count_prunable_seeds(starts: list[int], needed: int, width: int) -> int:
    covered_positions: set[int] = set()
    for count, start in enumerate(starts):
        covered_positions.update(range(start, start + width))
        if len(covered_positions) >= needed:
            return count
    return len(starts)


def _tile_pairs(pairs: DataFrame, min_tile_length: int) -> DataFrame:
    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["item"], batch["tokens"], batch["positions"])
            tiles = [
                _tile_excerpt(*(value.as_py() for value in row), min_tile_length)
                for row in rows
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "item_id": batch["item_id"],
                    "item_tokens": batch["item"].value_lengths().cast(pa.int64()),
                    "needed": batch["needed"],
                    "tiles": pa.array(tiles, pa.list_(_TILE_TYPE)),
                }
            )

    return pairs.mapInArrow(tile_batches, _TILED_SCHEMA)


def _tile_excerpt(
    item_tokens: list[int],
    tokens: list[int],
    positions: list[int],
    min_tile_length: int,
) -> list[tuple[int, int, int]]:
    """Tile an excerpt against an item, inserting a sentinel at each gap so no tile spans one."""
    excerpt_tokens, doc_positions = [], []
    for token, position in zip(tokens, positions):
        if doc_positions and position != doc_positions[-1] + 1:
            excerpt_tokens.append(None)
            doc_positions.append(None)
        excerpt_tokens.append(token)
        doc_positions.append(position)
    return sorted(
        (item_start, doc_positions[excerpt_start], length)
        for item_start, excerpt_start, length in greedy_string_tiling(
            item_tokens, excerpt_tokens, min_tile_length
        )
    )
