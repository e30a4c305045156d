"""Null-safe flags, division and the rounding the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """A flag that is true or false, never NULL: a comparison with a missing value is false."""
    return F.coalesce(condition, F.lit(False))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient, NULL when the denominator is zero or either side is missing."""
    return F.try_divide(numerator, denominator)


def round2(col: Column | str) -> Column:
    """Round a double half to even at 2 decimals by scaling: ``rint(x * 100) / 100``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def percent_label(col: Column | str) -> Column:
    """A number as text followed by ``%``; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(c.cast("string"), F.lit("%"))
