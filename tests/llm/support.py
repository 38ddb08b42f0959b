"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hearthledger.sources.tables import table_path

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}

# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = (
    "count",
    "row",
    "rank",
    "runs",
    "size",
    "score",
    "n_words",
    "rule",
    "host",
    "_route",
)

SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "an", "ble", "wh", "st"],
    "bb": ["sch", "ung", "keit", "ü", "ei", "ver", "er", "st"],
    "cc": ["ción", "ñ", "os", "que", "ll", "ado", "an", "on"],
    "dd": ["по", "ст", "ов", "ни", "ка", "ть", "ра", "ы"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    " two  words\n",
    "no\xa0break\u2003em\x85next \x1cfile\x00nul",
    "😀 中文 É é İ ΟΔΟΣ e\u0301",
    "12345 !!! ###",
    "before<|endoftext|> after <s> it's",
    "x" * 3000,
    "la " * 300,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_words(rng, count, lang="aa"):
    """Return ``count`` random words built from the syllables of ``lang``."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def replace_random_words(rng, words, num_edits):
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return words


def assign_ids_with_edge_cases(texts, seed=0):
    """Return ``texts`` plus the edge-case texts, keyed by sparse, unordered random IDs."""
    texts = [
        " ".join(text) if isinstance(text, list) else text
        for text in [*texts, *EDGE_CASE_TEXTS]
    ]
    return dict(
        zip(random.Random(seed).sample(range(-(2**61), 2**61), len(texts)), texts)
    )


def table(name, rows):
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )


def make_noisy_df(spark, name, rows):
    """Build a DataFrame from ``rows`` plus noise that must not affect results.

    Adds exact duplicates, duplicate IDs with null values, null IDs and conflicting columns.
    """
    rows = list(rows)
    null_value_rows = [(row[0], None) for row in rows[:5] if row[1]]
    noise_rows = [*rows[:3], *null_value_rows, *((None, *row[1:]) for row in rows[:2])]
    df = spark.createDataFrame(table(name, rows + noise_rows)).coalesce(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def make_corpus(spark, texts):
    return make_noisy_df(spark, "documents", texts.items())


def write_data_folder(folder, **tables):
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), table_path(folder, name))
    return str(folder)


def collect_by_id(df, id_col="doc_id"):
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}
