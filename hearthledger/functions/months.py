"""Calendar expressions. Months are ``yyyy-MM`` strings, and timestamps have no time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def month_of(date_col: Column | str) -> Column:
    """Format a date or timestamp as a ``yyyy-MM`` month."""
    return F.date_format(date_col, "yyyy-MM")


def month_index(month_col: str) -> Column:
    """Convert a month to an integer index that increases by one per calendar month."""
    return F.substring(month_col, 1, 4).cast("int") * 12 + F.substring(
        month_col, 6, 2
    ).cast("int")


def in_years(timestamp_col: str, years: Iterable[int]) -> Column:
    """Check whether a timestamp is in ``years``, using ranges for Parquet predicate pushdown."""
    ts = F.col(timestamp_col)
    range_predicates = (
        (ts >= timestamp_ntz_literal(datetime(year, 1, 1)))
        & (ts < timestamp_ntz_literal(datetime(year + 1, 1, 1)))
        for year in years
    )
    return reduce(or_, range_predicates, F.lit(False))


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert to epoch microseconds without ``unix_micros``, which applies the session time zone."""
    seconds = (timestamp - timestamp_ntz_literal(_EPOCH)).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")
