"""Numeric column expressions: missing-value cleaning, safe ratios and KPIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """The value, or null when it is NaN or infinite (for doubles; others pass through)."""
    c = col_of(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def finite_or_zero(c) -> Column:
    """NaN, infinities and nulls become 0."""
    return F.coalesce(finite(c), F.lit(0))


def ratio(numerator, denominator, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator``; null when either side is null or the denominator is 0."""
    num = col_of(numerator).cast("double")
    if scale != 1.0:
        num = num * F.lit(scale)
    return F.try_divide(num, col_of(denominator).cast("double"))


def sum_all(cols) -> Column:
    """Sum of the columns with nulls counted as 0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(col_of(c).cast("double"), F.lit(0.0))
    return total
