"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input columns. Every stage drops rows with a null ``doc_id``, deduplicates on
``doc_id`` by keeping the row with the maximum text value, and returns an empty DataFrame for
empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.llm import language_id
from hearthledger.llm.corpus import deduplicate_by_key, read, workbench
from hearthledger.llm.decontamination import leaks
from hearthledger.llm.jaccard_join import find_near_duplicate_groups
from hearthledger.llm.packing import assemble_sequences, pack
from hearthledger.llm.queries import build_token_chunks
from hearthledger.llm.substring_dedup import remove_duplicate_substrings
from hearthledger.session import build_session
from hearthledger.sources.workspace import materialise, temporary_scratch

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a top language score below ``MIN_LANGUAGE_SCORE``.

    The model is trained on documents with a ``lang`` label and scores all documents, labelled or
    not, by their text. If no document is labelled, all documents are dropped.
    """
    predictions = language_id.predict(docs, language_id.fit(docs))
    return _exclude_rejected(
        docs, predictions.filter(F.col("score") < MIN_LANGUAGE_SCORE)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate group, and all documents with no words."""
    groups = find_near_duplicate_groups(docs)
    return _exclude_rejected(
        docs, groups.filter(F.col("doc_id") != F.col("component_id"))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur under a lower ``doc_id``; drop documents left empty.

    ``n_chars`` is recomputed for modified text. Documents with no removals are left unchanged.
    """
    edits = remove_duplicate_substrings(docs).filter(F.col("n_removed") > 0)
    is_emptied = (F.col("n_removed") == F.col("n_words")).alias("emptied")
    with workbench(spark, "cuts") as persist_result:
        edits = persist_result(edits.select("doc_id", "text", is_emptied))
    doc_structs = deduplicate_by_key(docs).select("doc_id", F.struct("*").alias("row"))
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = F.when(F.col("text").isNull(), F.col("row")).otherwise(updated_row)
    retained_docs = doc_structs.join(edits, "doc_id", "left").filter(
        ~F.col("emptied").eqNullSafe(True)
    )
    return retained_docs.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by the benchmark in ``sf_dir``. Empty documents are kept."""
    return _exclude_rejected(docs, leaks(docs, read(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; an empty document yields only its end token.

    Returns chunks with their ids and positions. ``packing.assemble_sequences`` builds padded rows.
    """
    return pack(build_token_chunks(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output."""
    docs = read(spark, sf_dir, "documents")
    with workbench(spark, "corpus-pipeline") as persist_result:
        for name, stage in STAGES[:-1]:
            docs = materialise(stage(spark, docs, sf_dir), name)
        return persist_result(STAGES[-1][1](spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write a data folder's documents as padded training sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the id that fills sequences up"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session()
    with temporary_scratch(spark):
        assemble_sequences(run(spark, args.data), args.pad_id).write.parquet(
            args.output
        )


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join on rejected ids, materialised so Spark knows their size before shuffling text."""
    with workbench(docs.sparkSession, "rejected") as persist_result:
        rejected_ids = persist_result(rejected.select("doc_id"))
    docs = deduplicate_by_key(docs)
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


if __name__ == "__main__":
    main()
