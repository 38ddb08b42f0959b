"""An exact Jaccard self-join on word shingles, using vertical partitioning.

Shingles are range-partitioned into fragments by their 64-bit hash. A document's shingle set is
stored as one segment per fragment. The overlap of two documents is counted independently in each
fragment and summed per pair (Rong et al., "Fast and Scalable Distributed Set Similarity Joins for
Big Data Analytics", 2017). Four filters prune the work without introducing false negatives:

1. A shingle unique to one document counts toward its set size but is not stored. A document with
   too many unique shingles cannot match any other.
2. Matching documents with the same size and stored shingles also match the same other documents,
   so one represents them all. This collapses exact duplicates and near-duplicates with unique edits.
3. Prefix filter: matching sets share one of the rarest few shingles of each, so only those are
   indexed.
4. Positional filter: a shared shingle's position in the prefix gives an upper bound on the overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.llm.corpus import prepare_texts, workbench
from hearthledger.llm.repeats import (
    flatten_runs,
    estimate_num_buckets,
    find_shared_window_candidates,
    with_runs,
)
from hearthledger.llm.words import (
    RollingHash,
    Words,
    iter_blocks,
    coverage_mask,
    to_list_array,
    mix64,
    run_starts,
)
from hearthledger.operators.list_linking import ListLinkingStrategy
from hearthledger.operators.skew import lookup
from hearthledger.sources.workspace import materialise

_SHINGLE_SETS_SCHEMA = (
    "doc_id bigint, size bigint, stored bigint, segments array<array<bigint>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for deciding whether two documents match.

    A document's set is its distinct n-grams of ``shingle_words`` words, after lowercasing A to Z and
    splitting on ASCII whitespace. A shorter text is one shingle. A text without words has an empty
    set and matches nothing. Two sets match if their intersection is at least ``percent`` of their
    union. The number of ``fragments`` only affects how the work is partitioned.
    """

    shingle_words: int = 5
    percent: int = 80
    fragments: int = 8

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.fragments) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words and fragments must be positive, and percent 1 to 100"
            )

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with these sizes and this overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the lowest id connected to it.

    Documents that are already connected are not compared again, so a large group of near-duplicates
    costs about one comparison per member.
    """
    with workbench(docs.sparkSession, "near-duplicates") as save_result:
        members, segments, prefix_index = _prepare_join_inputs(
            prepare_texts(docs), similarity
        )
        roots = (
            _build_linking_strategy(segments, similarity)
            .components(prefix_index)
            .toDF("representative", "root")
        )
        component_id = F.coalesce("root", "representative").alias("component_id")
        labelled = lookup(members, roots, ["representative"])
        return save_result(labelled.select("doc_id", "n_shingles", component_id))


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of representatives, and the members each one represents.

    The pairs have ``doc_id`` < ``other_id``, their ``overlap`` and ``jaccard``. The members have
    ``doc_id``, ``n_shingles`` and ``representative``; all members of one representative match each
    other and share its matches. Distinct texts that are all mutually similar produce a quadratic
    number of pairs, so use :func:`find_near_duplicate_groups` for deduplication.
    """
    with workbench(docs.sparkSession, "similar-pairs") as save_result:
        members, segments, prefix_index = _prepare_join_inputs(
            prepare_texts(docs), similarity
        )
        matches = _build_linking_strategy(segments, similarity).links(prefix_index)
        return save_result(
            matches.toDF("doc_id", "other_id", "overlap", "jaccard")
        ), save_result(members)


def _prepare_join_inputs(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's representative, plus the candidates' segments and prefix index."""
    shingle_sets = materialise(_build_shingle_sets(texts, similarity), "sets")
    candidate_sets = shingle_sets.filter(F.col("stored") > 0)
    assignments = materialise(
        _assign_representatives(candidate_sets, similarity), "twins"
    )
    members = shingle_sets.join(assignments, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("representative", "doc_id").alias("representative"),
    )
    representatives = assignments.filter(F.col("doc_id") == F.col("representative"))
    segments = candidate_sets.join(representatives, "doc_id", "left_semi").select(
        "doc_id", "size", F.posexplode("segments").alias("fragment", "segment")
    )
    segments = materialise(segments.filter(F.size("segment") > 0), "segments")
    return members, segments, _build_prefix_index(segments, similarity)


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    shared_windows = find_shared_window_candidates(
        texts, similarity.shingle_words, estimate_num_buckets(texts), as_shingles=True
    )

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_segment_shingles(block, similarity) for block in iter_blocks(batches))

    return with_runs(texts, materialise(shared_windows, "shared"), "left").mapInArrow(
        segment_batches, _SHINGLE_SETS_SCHEMA
    )


def _segment_shingles(
    block: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Return each text's set size and its shared shingles by fragment, if it has enough to match."""
    words = Words(pc.ascii_lower(block["text"]))
    num_fragments = similarity.fragments
    doc_indices, starts, stops = words.windows(similarity.shingle_words, or_whole=True)
    shingles = RollingHash(words.hashes()).of(starts, stops)
    dedup_keys = shingles ^ mix64(doc_indices)
    sort_order = np.argsort(dedup_keys)
    distinct_indices = sort_order[run_starts(dedup_keys[sort_order])]
    set_sizes = np.bincount(doc_indices[distinct_indices], minlength=len(block))

    span_rows, span_starts, span_stops = flatten_runs(block["runs"])
    is_shared = coverage_mask(
        words.bounds[span_rows] + span_starts,
        words.bounds[span_rows] + span_stops,
        len(words.starts),
    )
    shared_indices = distinct_indices[is_shared[starts[distinct_indices]]]
    stored_counts = np.bincount(doc_indices[shared_indices], minlength=len(block))
    stored_counts[100 * stored_counts < similarity.percent * set_sizes] = 0
    shared_indices = shared_indices[stored_counts[doc_indices[shared_indices]] > 0]
    shared_indices = shared_indices[
        np.lexsort((shingles[shared_indices], doc_indices[shared_indices]))
    ]

    fragment_ids = ((shingles[shared_indices] >> 32) * num_fragments >> 32).view(
        np.int64
    )
    segment_lengths = np.bincount(
        doc_indices[shared_indices] * num_fragments + fragment_ids,
        minlength=len(block) * num_fragments,
    )
    segments = to_list_array(shingles[shared_indices].view(np.int64), segment_lengths)
    segments = to_list_array(segments, np.full(len(block), num_fragments))
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "size": set_sizes,
            "stored": stored_counts,
            "segments": segments,
        }
    )


def _assign_representatives(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    meets_threshold = similarity.reached(F.col("stored"), F.col("size"), F.col("size"))
    signature = F.struct(
        "size",
        F.xxhash64("segments").alias("digest"),
        F.hash("segments").alias("second_digest"),
        F.when(~meets_threshold, F.col("doc_id")).alias("loner"),
    )
    doc_signatures = shingle_sets.select("doc_id", signature.alias("signature"))
    representatives = doc_signatures.groupBy("signature").agg(
        F.min("doc_id").alias("representative")
    )
    return lookup(doc_signatures, representatives, ["signature"], "inner").drop(
        "signature"
    )


def _build_prefix_index(segments: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build a posting ``list`` per shingle of the documents that have it in their prefix.

    ``rest`` counts a document's shingles from that one onward, in ascending frequency order. Lists
    with identical documents are deduplicated to the first, which has the largest ``rest`` values.
    """
    postings = segments.select("doc_id", "size", F.explode("segment").alias("shingle"))
    doc_frequencies = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    prefixes = (
        lookup(postings, doc_frequencies.hint("merge"), ["shingle"], "inner")
        .withColumn("rest", F.row_number().over(frequency_window).cast("bigint"))
        .filter(100 * F.col("rest") >= similarity.percent * F.col("size"))
    )
    prefixes = materialise(prefixes, "prefixes")
    indexed_shingles = (
        prefixes.groupBy("shingle", "count")
        .agg(
            F.min("doc_id").alias("least"),
            F.max("doc_id").alias("greatest"),
            F.bit_xor(F.xxhash64("doc_id")).alias("digest"),
        )
        .filter(F.col("least") < F.col("greatest"))
        .groupBy("least", "greatest", "digest")
        .agg(F.min(F.struct("count", "shingle"))["shingle"].alias("shingle"))
    )
    entries = lookup(prefixes.drop("count"), indexed_shingles, ["shingle"], "left_semi")
    return entries.withColumnsRenamed({"shingle": "list", "doc_id": "node"})


def _build_linking_strategy(
    segments: DataFrame, similarity: SimilarityConfig
) -> ListLinkingStrategy:
    """Build a linking strategy that prunes candidate pairs with the positional filter.

    The overlap of two sets is at most either one's ``rest`` in their first shared posting list. The
    best pivot is the one that could match the largest set: among near-duplicates, the original.
    """
    max_overlap, size = F.col("rest"), F.col("size")
    return ListLinkingStrategy(
        demand=size,
        can_meet=lambda other_size: similarity.reached(max_overlap, size, other_size),
        best_pivots=[
            similarity.percent * size - (100 + similarity.percent) * max_overlap
        ],
        verify=lambda pairs: _linked(pairs, segments, similarity),
    )


def _linked(
    pairs: DataFrame, segments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Sum each pair's overlap across fragments, and keep the pairs that meet the threshold."""
    # Force a sort-merge join: Spark sizes an array as one element and might broadcast the segments.
    left_segments = segments.toDF("node", "size", "fragment", "segment").hint("merge")
    right_segments = segments.toDF(
        "other", "other_size", "fragment", "other_segment"
    ).hint("merge")
    overlap = F.col("overlap")
    size = F.col("size")
    other_size = F.col("other_size")
    return (
        lookup(
            lookup(pairs, left_segments, ["node"], "inner"),
            right_segments,
            ["other", "fragment"],
            "inner",
        )
        .groupBy("node", "other", "size", "other_size")
        .agg(
            F.sum(F.size(F.array_intersect("segment", "other_segment"))).alias(
                "overlap"
            )
        )
        .filter(similarity.reached(overlap, size, other_size))
        .withColumn("jaccard", overlap / (size + other_size - overlap))
        .drop("size", "other_size")
    )
