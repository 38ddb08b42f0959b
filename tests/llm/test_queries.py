"""Tests for the built-in corpus queries against their reference SQL and on empty tables."""

import duckdb
import pytest
from pyspark.sql import functions as F

from hearthledger.llm import queries, sql
from hearthledger.llm.corpus import read, prepare_texts
from hearthledger.sources.tables import table_path
from tests.llm.support import write_data_folder
from tests.support import assert_same_rows, collect_rows

SQL_QUERIES = [
    "url_verdicts",
    "near_duplicates",
    "language_model_scores",
    "substring_dedup",
    "quality_verdicts",
]
OTHER_QUERIES = [
    "token_counts",
    "languages",
    "benchmark_contamination",
    "quality_scores",
    "sequence_packing",
]


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_reference_sql(spark, smallest_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{table_path(smallest_dir, table)}'"
        )
    expected = connection.sql(sql.load_sql(name))
    result_df = getattr(queries, name)(spark, smallest_dir)
    assert_same_rows(collect_rows(result_df, *expected.columns), expected.fetchall())


@pytest.mark.parametrize(
    ("name", "table", "truth", "guess"),
    [
        ("languages", "documents", "lang", "lang_pred"),
        ("quality_scores", "labels", "quality", "predicted"),
    ],
)
def test_held_out_accuracy(spark, sample_dir, name, table, truth, guess):
    held_out_df = getattr(queries, name)(spark, sample_dir).filter("held_out")
    labelled_df = held_out_df.join(read(spark, sample_dir, table), "doc_id")
    (accuracy,) = labelled_df.select(
        F.avg((F.col(truth) == F.col(guess)).cast("int"))
    ).first()
    assert accuracy > 0.95


@pytest.mark.parametrize("name", SQL_QUERIES + OTHER_QUERIES)
def test_empty_tables_produce_empty_result(spark, tmp_path, name):
    assert getattr(queries, name)(spark, write_data_folder(tmp_path)).collect() == []


def test_prepare_texts_replaces_invalid_utf8_and_reports_missing_columns(spark):
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS string) AS text")
    assert collect_rows(prepare_texts(docs)) == [(1, "a\ufffd")]
    with pytest.raises(ValueError, match="lacks the columns: lang"):
        prepare_texts(docs, "lang")
