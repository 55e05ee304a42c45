"""Rounding, relative change and exact comparison of ratios."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    rint,
    try_divide,
)

WORD_BITS = 64


def to_fraction(number: float) -> Fraction:
    """Convert a decimal literal to an exact fraction: 0.03 becomes 3/100, not the nearest double."""
    return Fraction(str(number))


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back, all in double precision.

    This differs from ``bround``, which rounds the decimal representation: 23/40 is 0.57 here and 0.58 with ``bround``.
    Adding zero normalizes -0.0 to 0.0.
    """
    scale = float(10**decimals)
    return rint(value * scale) / scale + 0.0


def relative_change(current: Column, previous: Column) -> Column:
    """Return the change as a fraction of ``previous``, or null if ``previous`` is null or zero."""
    return try_divide(current - previous, previous)


def change_below(current: Column, previous: Column, threshold: float) -> Column:
    """Check whether the relative change between two counts is strictly below ``threshold``, using exact arithmetic."""
    ratio = 1 + to_fraction(threshold)
    return (
        current.cast("decimal(32,0)") * ratio.denominator
        < previous.cast("decimal(32,0)") * ratio.numerator
    )


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a non-null value to the range [``lower``, ``upper``]."""
    return least(greatest(value, lit(lower)), lit(upper))


def single_bit(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
