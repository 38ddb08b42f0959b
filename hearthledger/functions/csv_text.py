"""Expressions that parse a column of CSV text into records and fields.

Spark's CSV reader needs files that share one header. Each export has its own and may arrive as a
table row, so exports are parsed with built-in regex functions. All quantifiers are possessive, so
matching takes linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each parsed column to its CSV header name.
HEADERS = {
    "date_text": "Date",
    "merchant": "Merchant",
    "category": "Category",
    "account_name": "Account",
    "amount_text": "Amount",
    "original_statement": "Original Statement",
}
REQUIRED_HEADERS = ("Date", "Merchant", "Category", "Account", "Amount")

# Field values that exports use to represent null.
MISSING_MARKERS = ("", "N/A", "n/a", "NA", "NULL", "null", "None", "NaN", "nan")

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_RECORD = rf'(?:"{_QUOTED_CONTENT}"?+[^,\r\n]*+|[^,\r\n]++|,)++'
_CLOSED_RECORD = rf'\A(?:"{_QUOTED_CONTENT}"[^,]*+|[^",][^,]*+|,)*+\z'
# Group 1 captures the content of a quoted field, or the whole field otherwise.
_FIELD = rf'"?((?<="){_QUOTED_CONTENT}(?=",)|(?<!")(?:"{_QUOTED_CONTENT}")?+[^,]*+)"?,'


def split_records(text: Column) -> Column:
    """Split CSV text into records, header first, dropping the byte order mark and empty lines."""
    body = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.regexp_extract_all(body, F.lit(_RECORD), 0)


def has_unclosed_quote(record: Column) -> Column:
    """Check whether the record has an unterminated quoted field that runs to end of file."""
    return record.contains('"') & ~record.rlike(_CLOSED_RECORD)


def split_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes but leaving inner quotes escaped."""
    regex_fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD), 1)
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by :func:`split_fields`."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def parse_field(field: Column) -> Column:
    """Return the unescaped field, or null if it is a missing-value marker."""
    return F.when(~field.isin(*MISSING_MARKERS), field_text(field))
