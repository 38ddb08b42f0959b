"""Detect alternate spellings of a merchant name, which would otherwise split its totals."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.text import extract_statement_prefix, trigrams
from hearthledger.operators.components import connected_components
from hearthledger.operators.skew import lookup, rank_within_groups
from hearthledger.sources.workspace import materialise

_PARTITION_SCHEME_COLUMNS = ("shape", "size", "bitmap", "parts", "is_host")


def group_merchant_aliases(
    ledger: DataFrame, max_merchants_per_prefix: int = 20
) -> DataFrame:
    """Cluster merchant names linked by statement prefixes; the most frequent name is canonical.

    A prefix shared by more than ``max_merchants_per_prefix`` names, such as a payment processor's,
    does not identify a merchant and creates no edges.
    """
    prefix_counts = materialise(
        ledger.filter((F.col("amount") < 0) & (F.col("merchant") != ""))
        .groupBy(
            "merchant", extract_statement_prefix("original_statement").alias("stem")
        )
        .count(),
        "merchant-stems",
    )
    # One name over the limit is enough to detect a generic prefix, so avoid shuffling the rest.
    edges = (
        rank_within_groups(
            prefix_counts.filter(F.col("stem") != ""),
            ["stem"],
            ["merchant"],
            max_merchants_per_prefix + 1,
        )
        .groupBy("stem")
        .agg(F.collect_list("merchant").alias("names"))
        .filter(F.size("names").between(2, max_merchants_per_prefix))
        .select(F.array_min("names").alias("hub"), F.explode("names").alias("merchant"))
    )
    components = connected_components(edges).withColumnRenamed("node", "merchant")
    members = (
        prefix_counts.groupBy("merchant")
        .agg(F.sum("count").alias("txn_count"))
        .join(components, "merchant", "left")
        .withColumn("root", F.coalesce("root", "merchant"))
    )
    groups = members.groupBy("root").agg(
        F.min_by("merchant", F.struct(-F.col("txn_count"), "merchant")).alias(
            "canonical"
        ),
        F.count("*").alias("group_size"),
    )
    return lookup(members, groups, ["root"], "inner").select(
        "merchant", "canonical", "group_size", "txn_count"
    )


def find_similar_names(
    ledger: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all merchant name pairs with a trigram Jaccard similarity of at least ``threshold``.

    The join is exact, by the pigeonhole principle (Deng et al., "An Efficient Partition Based
    Method for Exact Set Similarity Joins", 2015). If trigrams are hashed into more partitions than
    two similar sets can differ in, at least one partition is identical and its digest serves as a
    join key. Names are deduplicated by trigram set (``shape``) before comparison, and a bitmap
    filter prunes most candidate pairs during the join.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("the threshold must be above 1/2 and at most 1")
    names = materialise(
        ledger.select("merchant")
        .distinct()
        .withColumn("grams", trigrams(F.col("merchant")))
        .withColumn("shape", F.unhex(F.sha2(F.array_join("grams", ""), 224))),
        "merchant-trigrams",
    ).filter(F.array_size("grams") > 0)
    trigram_sets = materialise(
        names.select("shape", "grams").distinct(), "trigram-sets"
    )
    self_pairs = trigram_sets.select("shape", "shape", F.lit(1.0)).toDF(
        "shape_a", "shape_b", "similarity"
    )
    pairs = _find_similar_sets(trigram_sets, threshold).unionByName(self_pairs)
    for side in "ab":
        side_names = names.select("shape", "merchant").toDF(
            f"shape_{side}", f"merchant_{side}"
        )
        pairs = lookup(pairs, side_names, [f"shape_{side}"], "inner")
    merchant_a = F.col("merchant_a")
    merchant_b = F.col("merchant_b")
    return pairs.filter(
        (F.col("shape_a") != F.col("shape_b")) | (merchant_a < merchant_b)
    ).select(
        F.least(merchant_a, merchant_b).alias("merchant_a"),
        F.greatest(merchant_a, merchant_b).alias("merchant_b"),
        "similarity",
    )


def _build_partition_schemes(trigram_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and partition count (``parts``) needed to find its matches.

    Two sets are joined using the partition count of the larger one, whose row is flagged
    ``is_host``. Counts are rounded up to three significant bits, so each set needs only a few.
    """
    numerator, denominator = threshold.as_integer_ratio()
    size = F.size("grams")

    def get_partition_count(larger_size: Column) -> Column:
        return (
            F.floor(
                2 * (denominator - numerator) * larger_size / (denominator + numerator)
            )
            + 1
        )

    def round_up(partition_count: Column) -> Column:
        step = F.pow(2, F.greatest(F.length(F.bin(partition_count)) - 3, F.lit(0)))
        return (F.ceil(partition_count / step) * step).cast("int")

    def set_bit(acc: Column, gram: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(gram), F.lit(64))
        )
        return acc.bitwiseOR(bit)

    partition_counts = F.sequence(
        get_partition_count(size),
        get_partition_count(F.floor(size * denominator / numerator)),
    )
    bitmap = F.aggregate("grams", F.lit(0).cast("bigint"), set_bit)
    return (
        trigram_sets.withColumns({"size": size, "bitmap": bitmap})
        .withColumn(
            "parts",
            F.explode(F.array_distinct(F.transform(partition_counts, round_up))),
        )
        .withColumn("is_host", F.col("parts") == round_up(get_partition_count(size)))
    )


def _hash_set_partitions(schemes: DataFrame, seed: int) -> DataFrame:
    """Hash-partition each set using ``seed`` and digest every partition, including empty ones."""

    def hash_trigram(gram: Column) -> Column:
        hash_code = F.xxhash64(F.lit(seed), gram)
        return F.struct(
            F.pmod(hash_code, "parts").alias("part"), hash_code.alias("code")
        )

    def build_placeholder(partition_id: Column) -> Column:
        return F.struct(partition_id.alias("part"), F.lit(0).alias("code"))

    placeholders = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), build_placeholder
    )
    return (
        schemes.select(
            *_PARTITION_SCHEME_COLUMNS,
            F.inline(F.concat(F.transform("grams", hash_trigram), placeholders)),
        )
        .groupBy(*_PARTITION_SCHEME_COLUMNS, "part")
        .agg(F.xxhash64("parts", "part", F.bit_xor("code")).alias("digest"))
        .drop("part")
    )


def _build_signatures(trigram_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the signatures used as join keys for candidate generation.

    A key is skewed if it would produce more pairs than splitting it produces rows. Its sets are
    then partitioned with a new seed and must also match on one of the new partitions. This repeats
    while the group size at least halves; sets that stay together are very similar and must be
    compared.
    """
    schemes = _build_partition_schemes(trigram_sets, threshold)
    final_batches = []
    entries = _hash_set_partitions(schemes, 0).withColumnRenamed("digest", "signature")
    entries = entries.withColumn("crowd", F.lit(None).cast("bigint"))
    group_size = F.count("*")
    is_skewed = F.count_if("is_host") * (group_size - 1) > F.sum("parts")
    was_halved = F.coalesce(2 * group_size <= F.max("crowd"), F.lit(True))
    while True:
        entries = materialise(entries, "signatures")
        skewed_keys = entries.groupBy("signature").agg(
            F.when(is_skewed & was_halved, group_size)
        )
        skewed_keys = materialise(
            skewed_keys.toDF("signature", "crowd").dropna(), "crowds"
        )
        entries = lookup(entries.drop("crowd"), skewed_keys, ["signature"])
        final_batches.append(entries.filter(F.col("crowd").isNull()))
        if skewed_keys.isEmpty():
            return reduce(DataFrame.unionByName, final_batches)
        entries = entries.filter(F.col("crowd").isNotNull())
        rehashed = _hash_set_partitions(
            schemes.join(entries, ["shape", "parts"], "left_semi"), len(final_batches)
        )
        entries = entries.join(rehashed.hint("merge"), list(_PARTITION_SCHEME_COLUMNS))
        entries = entries.withColumn(
            "signature", F.xxhash64("signature", "digest")
        ).drop("digest")


def _find_similar_sets(trigram_sets: DataFrame, threshold: Fraction) -> DataFrame:
    numerator, denominator = threshold.as_integer_ratio()

    def meets_threshold(distance: Column, total_size: Column) -> Column:
        return distance * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    signatures = _build_signatures(trigram_sets, threshold)
    left, right = (
        df.select("signature", F.struct("shape", "size", "bitmap").alias(side))
        for df, side in ((signatures.filter("is_host"), "a"), (signatures, "b"))
    )
    # Each differing bit implies a trigram in only one set: a lower bound on the Hamming distance.
    min_distance = F.bit_count(F.col("a.bitmap").bitwiseXOR(F.col("b.bitmap")))
    candidates = (
        left.join(right, "signature")
        .filter(meets_threshold(min_distance, F.col("a.size") + F.col("b.size")))
        .filter(F.col("a.shape") != F.col("b.shape"))
        .select(F.least("a.shape", "b.shape"), F.greatest("a.shape", "b.shape"))
        .toDF("shape_a", "shape_b")
        .distinct()
    )
    for side in "ab":
        side_sets = trigram_sets.toDF(f"shape_{side}", f"grams_{side}")
        candidates = lookup(candidates, side_sets, [f"shape_{side}"], "inner")
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    total_size = F.size("grams_a") + F.size("grams_b")
    return candidates.filter(
        meets_threshold(total_size - 2 * overlap, total_size)
    ).select(
        "shape_a", "shape_b", (overlap / (total_size - overlap)).alias("similarity")
    )
