"""Numeric expressions: strict text-to-number parsing and pandas-style rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carebook.functions.text import col_

# A plain decimal: optional sign, digits, optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def parse_plain_decimal(c: str | Column) -> Column:
    """Double from text that is a plain decimal number, else null (never NaN or infinite)."""
    c = col_(c)
    v = F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def round_half_even(x: str | Column, places: int = 2) -> Column:
    """Scale, round half to even to a whole number, scale back (``numpy.round``)."""
    scale = float(10 ** places)
    return F.rint(col_(x) * F.lit(scale)) / F.lit(scale)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """``a / b`` that is null for a zero or null divisor, also under ANSI mode."""
    return F.try_divide(col_(a), col_(b))


def sum_or_zero(c: str | Column) -> Column:
    """Sum skipping nulls, 0 when every value is null."""
    return F.coalesce(F.sum(col_(c)), F.lit(0.0))
