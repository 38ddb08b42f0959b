"""Count tokens with a cache, so that each distinct text is encoded only once per tokenizer.

The cache is a table of counts keyed by content digest and tokenizer digest. Each run appends its
cache misses as a new version, which becomes visible to readers only once it is complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.corpus import prepare_texts, workbench
from hearthledger.llm.tokenizer import BLOCK_BYTES, Tokenizer
from hearthledger.llm.words import iter_blocks
from hearthledger.operators.skew import lookup, prefilter_by_keys
from hearthledger.sources.store import VersionedStore
from hearthledger.sources.workspace import materialise

_COUNTS_SCHEMA = "content_digest binary, n_tokens bigint"
_CACHE_SCHEMA = f"{_COUNTS_SCHEMA}, tokenizer_digest string"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_dir: str) -> DataFrame:
    """Return each document's UTF-8 ``n_bytes``, ``n_tokens``, and whether the count was ``cached``.

    Content is normalised only in ways that cannot affect tokenization: a null text is treated as
    empty and has no tokens, and invalid UTF-8 is replaced by U+FFFD. Cache misses are deduplicated
    before encoding; only digests are shuffled to find them. ``cache_dir`` is created on first use
    and can be shared by any number of tokenizers, but does not support concurrent runs.
    """
    texts = prepare_texts(docs)
    cache = VersionedStore(docs.sparkSession, cache_dir)
    n_bytes = F.octet_length("text").cast("bigint").alias("n_bytes")
    with workbench(docs.sparkSession, "token-counts") as persist_result:
        digests = materialise(
            texts.select("doc_id", n_bytes, _content_digest()), "digests"
        )
        counts = _read_cached_counts(cache, tokenizer).withColumn("cached", F.lit(True))
        distinct_digests = digests.groupBy("content_digest").agg(
            F.min("doc_id").alias("doc_id")
        )
        misses = distinct_digests.join(counts, "content_digest", "left_anti").select(
            "doc_id"
        )
        misses = materialise(misses, "misses")
        if not misses.isEmpty():
            # Misses tend to cluster in a few new files; the join's shuffle spreads them across tasks.
            uncached_texts = prefilter_by_keys(texts, misses).join(
                misses.hint("merge"), "doc_id", "left_semi"
            )
            encoded = _encode(uncached_texts, tokenizer)
            with cache.new_version() as version:
                new_counts = cache.write("counts", version, encoded)
            counts = counts.unionByName(new_counts.withColumn("cached", F.lit(False)))
        doc_counts = lookup(digests, counts, ["content_digest"])
        return persist_result(
            doc_counts.select("doc_id", "n_bytes", "n_tokens", "cached")
        )


def _content_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("content_digest")


def _read_cached_counts(cache: VersionedStore, tokenizer: Tokenizer) -> DataFrame:
    if not cache.versions:
        return cache.spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
    cached_counts = cache.history(
        "counts", cache.spark.read.schema(_CACHE_SCHEMA).format("parquet")
    )
    return cached_counts.filter(F.col("tokenizer_digest") == tokenizer.digest).drop(
        "version"
    )


def _encode(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    get_encoder = tokenizer.loader(texts.sparkSession)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = get_encoder()
        for block in iter_blocks(batches, BLOCK_BYTES):
            lengths = encode(block["text"]).value_lengths().cast(pa.int64())
            yield pa.record_batch(
                {"content_digest": block["content_digest"], "n_tokens": lengths}
            )

    counts = texts.select(_content_digest(), "text").mapInArrow(
        count_batch_tokens, _COUNTS_SCHEMA
    )
    return counts.withColumn("tokenizer_digest", F.lit(tokenizer.digest))
