"""Scales that map a measure onto [0, 1], equal-width bins and mark radii."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vizframe.functions.measures import as_col


def unit_position(v: str | Column, lo: Column, hi: Column) -> Column:
    """t = (v - lo) / (hi - lo); 0.5 when hi = lo; NULL when v is NULL."""
    x = as_col(v).cast("double")
    t = (x - lo) / (hi - lo)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.5)).otherwise(t)


def bin_index(t: str | Column, bins: int) -> Column:
    """Zero-based equal-width bin of a unit position: min(floor(bins * t), bins - 1)."""
    u = as_col(t)
    return F.least(F.floor(F.lit(float(bins)) * u), F.lit(bins - 1)).cast("int")


def area_radius(t: str | Column, r_min: float = 1.0, r_max: float = 6.0) -> Column:
    """Radius whose disc area is linear in t: sqrt(r_min^2 + t (r_max^2 - r_min^2))."""
    u = as_col(t)
    return F.sqrt(F.lit(r_min * r_min) + F.lit(r_max * r_max - r_min * r_min) * u)
