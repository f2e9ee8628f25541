"""Projecting one measure against another, and selecting a view."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vizframe.functions.measures import clean_measure, is_present


def xy_points(df: DataFrame, x: str, y: str, keep: Sequence[str] = ()) -> DataFrame:
    """Columns *keep, x, y as doubles, dropping rows where x or y is missing.

    Missing means NULL, NaN or infinite.  Present values pass through unchanged.
    """
    return (
        df.where(is_present(x) & is_present(y))
        .select(*keep, clean_measure(x).alias(x), clean_measure(y).alias(y))
    )


def select_view(df: DataFrame, ranges: Mapping[str, tuple[float, float]] | None = None,
                levels: Mapping[str, Sequence[object]] | None = None) -> DataFrame:
    """Keep rows inside every inclusive range and every set of category levels.

    A missing measure or category fails its condition.  The conditions are
    plain filters, so Spark pushes range bounds into the Parquet scan.
    """
    cond = F.lit(True)
    for name, (low, high) in (ranges or {}).items():
        cond = cond & is_present(name) & F.col(name).between(low, high)
    for name, values in (levels or {}).items():
        cond = cond & F.col(name).isin(*values)
    return df.where(cond)
