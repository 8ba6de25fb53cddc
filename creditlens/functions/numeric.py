"""Numeric column expressions: ratios and non-finite clearing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_finite(c: Column) -> Column:
    """True for NaN, +Infinity and -Infinity (NULL stays NULL)."""
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def clear_non_finite(c: Column) -> Column:
    """NaN and infinities become NULL; every other value is unchanged."""
    return F.when(~is_non_finite(c), c)


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den`` with IEEE semantics, except a zero divisor gives NULL."""
    return F.when(den != F.lit(0.0), num / den)


def debt_to_equity(debt_ratio: Column) -> Column:
    """``d / (1 - d)``; NULL when ``d`` is 1 or NULL."""
    return safe_divide(debt_ratio, F.lit(1.0) - debt_ratio)


def interest_coverage(operating_margin: Column, debt_ratio: Column) -> Column:
    """``m / d``; NULL when ``d`` is 0 or either input is NULL."""
    return safe_divide(operating_margin, debt_ratio)


def floored_interest_coverage(operating_margin: Column, debt_ratio: Column,
                              floor: float = 0.01) -> Column:
    """``m / max(d, floor)``; NULL when either input is NULL, NaN propagates.

    ``greatest`` would skip a NULL ``d`` and return the floor, so NULL is
    handled first; it would also rank NaN above the floor, which keeps NaN.
    """
    d = debt_ratio
    floored = F.when(F.isnan(d), d).otherwise(F.greatest(d, F.lit(floor)))
    return F.when(d.isNotNull() & operating_margin.isNotNull(), operating_margin / floored)
