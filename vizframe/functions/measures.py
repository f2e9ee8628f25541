"""Numeric measures: what counts as present, and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: str | Column) -> Column:
    """True when the value is a finite number; NULL, NaN, +/-infinity and text that is no number are missing."""
    v = as_col(c).try_cast("double")
    return v.isNotNull() & ~F.isnan(v) & (v != F.lit(_INF)) & (v != F.lit(-_INF))


def clean_measure(c: str | Column) -> Column:
    """The value as a double, or NULL when it is missing (see is_present)."""
    v = as_col(c).try_cast("double")
    return F.when(is_present(v), v)


def clean_in_range(c: str | Column, low: float | None = None, high: float | None = None) -> Column:
    """Like clean_measure, but values outside [low, high] also become NULL."""
    v = clean_measure(c)
    if low is not None:
        v = F.when(v >= F.lit(low), v)
    if high is not None:
        v = F.when(v <= F.lit(high), v)
    return v


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    n = as_col(numerator).cast("double")
    d = as_col(denominator).cast("double")
    return F.when(d != F.lit(0.0), n / d)


def count_if(cond: Column) -> Column:
    """Number of rows where cond is true, as a bigint (0 for none)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint"), F.lit(0).cast("bigint"))
