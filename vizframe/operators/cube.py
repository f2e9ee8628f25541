"""Least-squares lines merged from those of finer groups: for every combination of filters, or for redrawn points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def moments(points: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """*by and what a line through the points of each group needs: count, means, sums of squares and bounds."""
    sums = {"sxx": F.regr_sxx, "sxy": F.regr_sxy, "syy": F.regr_syy}
    return points.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"),
        *[F.coalesce(f(F.col(y), F.col(x)), F.lit(0.0)).alias(name) for name, f in sums.items()],
        F.min(x).alias("x_min"), F.max(x).alias("x_max"), F.min(y).alias("y_min"), F.max(y).alias("y_max"))


class MergedLines:
    """Lines of larger groups from the `moments` of smaller ones.

    Sums of squares are moved to the overall means before they are added, so
    that large values lose no precision.  `groups` is read three times; save it
    first if it is costly.
    """

    def __init__(self, groups: DataFrame):
        self.groups = groups
        self.x, self.y = (groups.select(F.sum(F.col("n") * F.col(c)) / F.sum("n")).scalar() for c in ("x", "y"))

    def parts(self, *keep: str | Column, times: Column | None = None) -> DataFrame:
        """The groups in the form that `fit` merges, each counted so many times (once by default)."""
        dx, dy, n = F.col("x") - self.x, F.col("y") - self.y, F.col("n")
        sums = {"n": n, "dx": n * dx, "dy": n * dy, "sxx": F.col("sxx") + n * dx * dx,
                "sxy": F.col("sxy") + n * dx * dy, "syy": F.col("syy") + n * dy * dy}
        return self.groups.select(*keep, *[(v if times is None else v * times).alias(k) for k, v in sums.items()],
                                  "x_min", "x_max", "y_min", "y_max")

    def fit(self, merged: GroupedData, by: Sequence[str], *more: Column) -> DataFrame:
        """*by, n, slope, intercept and r2 of each merged group, and more aggregates.

        A line needs two points and two different x; r2 is 1 when y is constant.
        """
        sums = merged.agg(*more, *[F.sum(c).alias(c) for c in ("n", "dx", "dy", "sxx", "sxy", "syy")],
                          (F.min("x_min") < F.max("x_max")).alias("sloped"),
                          (F.min("y_min") == F.max("y_max")).alias("level")).where("n > 0")

        def about_own_mean(total: str, a: str, b: str) -> Column:
            return F.col(total) - F.col(a) * F.col(b) / F.col("n")

        sxx, sxy = about_own_mean("sxx", "dx", "dx"), about_own_mean("sxy", "dx", "dy")
        syy = about_own_mean("syy", "dy", "dy")
        fitted = sums.withColumns({
            "slope": F.when(F.col("sloped"), F.when(F.col("level"), 0.0).otherwise(sxy / sxx)),
            "r2": F.when(F.col("sloped"), F.when(F.col("level"), 1.0).otherwise(sxy * sxy / (sxx * syy)))})
        middle_x, middle_y = self.x + F.col("dx") / F.col("n"), self.y + F.col("dy") / F.col("n")
        return fitted.select(*by, "n", "slope", (middle_y - F.col("slope") * middle_x).alias("intercept"), "r2")


def trend_cube(groups: DataFrame, by: Sequence[str]) -> DataFrame:
    """filters, *by, n, slope, intercept and r2 for every subset of `by`, from the `moments` of the finest groups.

    filters names the columns of the subset, joined by commas; the others are null.
    """
    lines = MergedLines(groups)
    chosen = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by]).alias("filters")
    return lines.fit(lines.parts(*by).cube(*by), ["filters", *by], chosen)
