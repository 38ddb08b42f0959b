"""Expressions that parse dates and amounts in bank exports. Unparseable values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthledger.functions.money import AMOUNT_TYPE

_YEAR = r"(?!0000)\d{4}"
_ISO_PATTERN = rf"{_YEAR}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?"

# Other accepted date formats, in priority order, each paired with a regex the input must match.
DATE_FORMATS = (
    ("M/d/yyyy", rf"\d\d?/\d\d?/{_YEAR}"),
    ("M/d/yy", r"\d\d?/\d\d?/\d\d"),
    ("d/M/yyyy", rf"\d\d?/\d\d?/{_YEAR}"),
    ("yyyy/M/d", rf"{_YEAR}/\d\d?/\d\d?"),
    ("yyyyMMdd", rf"{_YEAR}\d\d\d\d"),
    ("MMM d, yyyy", rf"[A-Za-z]{{3}} \d\d?, {_YEAR}"),
    ("MMMM d, yyyy", rf"[A-Za-z]{{4,9}} \d\d?, {_YEAR}"),
)

_DIGITS = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_SCIENTIFIC = rf"{_DIGITS}[eE][+-]?+0*\d{{1,4}}"
# A zero mantissa, or a negative exponent so large that expanding it would stall the task.
_SCIENTIFIC_ZERO = rf"(?=[^1-9]*[eE]){_DIGITS}[eE][+-]?+\d++|{_DIGITS}[eE]-0*+\d{{5,}}"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_timestamp(value: Column) -> Column:
    """Parse a timestamp with the first matching format, preferring month-first when ambiguous.

    A format is only tried if its regex matches, because each failed parse costs an exception.
    """
    text = F.trim(value)
    candidate_dates = [
        F.when(_matches_pattern(text, pattern), F.try_to_date(text, date_format))
        for date_format, pattern in DATE_FORMATS
    ]
    return F.when(
        _matches_pattern(text, _ISO_PATTERN), text.try_cast("timestamp_ntz")
    ).otherwise(F.coalesce(*candidate_dates).cast("timestamp_ntz"))


def parse_amount(value: Column) -> Column:
    """Parse plain or scientific notation to the cent. ``$5``, ``1,234`` and ``(5)`` become null."""
    text = F.trim(value)
    return (
        F.when(_matches_pattern(text, _DIGITS), text.try_cast(AMOUNT_TYPE))
        .when(_matches_pattern(text, _SCIENTIFIC_ZERO), F.lit(0).cast(AMOUNT_TYPE))
        .when(_matches_pattern(text, _SCIENTIFIC), text.try_cast(AMOUNT_TYPE))
    )
