"""Queries that run each operator on the tables in a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.llm import language_id, language_model, packing, quality_classifier
from hearthledger.llm.corpus import assign_fold, read
from hearthledger.llm.decontamination import detect_contamination
from hearthledger.llm.jaccard_join import find_near_duplicate_groups
from hearthledger.llm.quality_rules import apply_rules
from hearthledger.llm.substring_dedup import remove_duplicate_substrings
from hearthledger.llm.text_statistics import compute_text_statistics
from hearthledger.llm.token_counts import count_tokens
from hearthledger.llm.tokenizer import Tokenizer
from hearthledger.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from hearthledger.sources.workspace import materialise, new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
MIN_QUALITY_SCORE = 0.7
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens per document. Without a ``cache_dir``, the cache starts empty."""
    tokenizer = Tokenizer(COUNTING_TOKENIZER, tokenizer_dir, wordwise=True)
    cache_dir = cache_dir or new_scratch_path(spark, "token-cache")
    counts = count_tokens(read(spark, data_dir, "documents"), tokenizer, cache_dir)
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cached")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its path template."""
    return filter_urls(read(spark, data_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group (five-word shingles, Jaccard threshold 0.8)."""
    return find_near_duplicate_groups(read(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of documents from training."""
    docs = read(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    predictions = language_id.predict(docs, language_id.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood, holding out 10% of documents from training."""
    docs = read(spark, data_dir, "documents")
    held_out = assign_fold(10) == 0
    scores = language_model.score(docs, language_model.fit(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the best-matching item."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return detect_contamination(docs, benchmark).drop("tiles")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Training uses only positive labels and a 25% holdout."""
    statistics = compute_text_statistics(read(spark, data_dir, "documents"))
    statistics = materialise(statistics, "text-statistics")
    held_out = assign_fold(4) == 2
    train = statistics.filter(~held_out)
    positive_ids = (
        read(spark, data_dir, "labels").filter(F.col("quality") == 1).select("doc_id")
    )
    score = quality_classifier.fit(
        train.join(positive_ids, "doc_id", "left_semi"), train
    ).score()
    scored = statistics.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the quality rules for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    results = apply_rules(read(spark, data_dir, "documents"))
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "scope", failed_rules
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word windows and return word counts and a digest of each remaining text."""
    single_spaced = F.regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    digest = F.sha2(F.trim(single_spaced), 256).alias("kept_sha256")
    deduplicated = remove_duplicate_substrings(read(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's sequence and offset."""
    tokenizer = Tokenizer(PACKING_TOKENIZER, tokenizer_dir, wordwise=True)
    return packing.pack_documents(
        read(spark, data_dir, "documents"), tokenizer, END_ID
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split ``docs`` into chunks for packing, each with its token ids and their checksum."""
    tokenizer = Tokenizer(PACKING_TOKENIZER, tokenizer_dir, wordwise=True)
    return packing.chunk_documents(docs, tokenizer, END_ID)
