"""String matching and tokenisation expressions for merchant names and bank statements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(text: Column, substrings: Column) -> Column:
    """Check whether ``text`` contains any of the literal ``substrings``. Nulls never match."""
    return F.exists(substrings, lambda substring: text.contains(substring))


def extract_statement_prefix(statement: Column | str) -> Column:
    """Extract the text before the first ``#`` or digit, where branch and reference numbers begin."""
    return F.trim(F.regexp_extract(statement, "^[^#0-9]*", 0))


def char_ngrams(text: Column, length: int) -> Column:
    """Return the sorted, distinct character n-grams of size ``length``."""
    if length == 0:
        return F.lit([""])
    # The negative lookahead stops an n-gram from starting inside a UTF-16 surrogate pair.
    pattern = rf"(?s)(?![\uDC00-\uDFFF])(?=(.{{{length}}}))"
    return F.sort_array(F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 1)))


def trigrams(name: Column) -> Column:
    """Return the character trigrams of a name, ignoring case and spaces."""
    return char_ngrams(F.replace(F.lower(name), F.lit(" ")), 3)


def extract_words(text: Column) -> Column:
    """Extract the words (sequences of letters) from ``text``, in order."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0)
