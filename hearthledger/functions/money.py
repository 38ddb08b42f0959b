"""Exact arithmetic on dollar amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def as_total(value: Column) -> Column:
    """Cast ``value`` to the decimal type used for all reported sums, treating null as zero."""
    return F.coalesce(value, F.lit(0)).cast(TOTAL_TYPE)


def total(column: str, where: Column | None = None) -> Column:
    """Sum ``column`` over the rows matching ``where``, defaulting to zero."""
    value = F.col(column) if where is None else F.when(where, F.col(column))
    return as_total(F.sum(value))


def to_cents(amount: Column) -> Column:
    """Convert a single amount to integer cents."""
    return (amount * 100).cast("bigint")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_to_dollars(value: Column) -> Column:
    """Round to whole dollars, ties toward positive infinity: 12.50 gives 13 and -2.50 gives -2."""
    return F.floor(value + F.lit(Decimal("0.5"))).cast("bigint")


def rounded_percent(part: Column, base: Column) -> Column:
    """Return ``part`` as an integer percentage of non-zero ``base``, rounding ties away from zero.

    Integer division keeps this exact; a decimal quotient would be rounded twice.
    """
    magnitude = F.call_function("div", F.abs(part) * 200 + F.abs(base), F.abs(base) * 2)
    return F.when((part < 0) == (base < 0), magnitude).otherwise(-magnitude)
