"""Least-squares trends, values along them, and binned trends.

Every statistic is a built-in aggregate with a fixed-size buffer, so Spark
combines partial results on each executor before shuffling one small row per
group and task.  A group holding a third of all rows therefore costs no more
shuffle than any other group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vizframe.functions.scales import bin_index, unit_position
from vizframe.operators.points import xy_points
from vizframe.sources.io import kept_view

# Rank accuracy of approximate quantiles: the returned value's rank is within n / accuracy of the exact rank.
QUANTILE_ACCURACY = 10_000


def fit_aggregates(x: str, y: str) -> list:
    """count, slope, intercept and r2 of the least-squares line of y on x.

    With fewer than two points or constant x the line is NULL; r2 is 1 when y is constant.
    """
    return [
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_r2(F.col(y), F.col(x)).alias("r2"),
    ]


def fit_trend(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line of y on x, overall or per group: *by, n, slope, intercept, r2.

    Rows missing x or y are dropped; a NULL group key is a group of its own.
    """
    pts = xy_points(df, x, y, keep=by)
    return pts.groupBy(*by).agg(*fit_aggregates(x, y))


def trend_values(df: DataFrame, x: str, y: str, by: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Each point beside its group's line: *keep, *by, x, y, fitted, residual.

    Ungrouped, the line is a one-row aggregate read as scalar subqueries.
    Grouped, the fits (one row per group) are saved first, so that Spark knows
    their size before it plans the join: it sends them to the points and never
    shuffles the points by group, unless there are too many groups to send.
    """
    keep = [c for c in keep if c not in by]
    pts = xy_points(df, x, y, keep=[*keep, *by])
    if not by:
        fit = pts.agg(*fit_aggregates(x, y))
        slope, intercept = fit.select("slope").scalar(), fit.select("intercept").scalar()
        fitted = intercept + slope * F.col(x)
        return pts.select(*keep, x, y, fitted.alias("fitted"), (F.col(y) - fitted).alias("residual"))
    fits = kept_view(pts.groupBy(*by).agg(*fit_aggregates(x, y)), "group_fits")
    return values_along(pts, fits, x, y, by, keep)


def values_along(pts: DataFrame, fits: DataFrame, x: str, y: str, by: Sequence[str],
                 keep: Sequence[str] = ()) -> DataFrame:
    """Join per-group lines (*by, slope, intercept) to their points: *keep, *by, x, y, fitted, residual.

    Group keys match with null-safe equality, so a NULL group finds its own
    line; a point whose line is NULL gets NULL fitted and residual.
    """
    keep = [c for c in keep if c not in by]
    lines = fits.select(*[F.col(b).alias(f"_fit_{b}") for b in by], "slope", "intercept")
    cond = None
    for b in by:
        c = pts[b].eqNullSafe(lines[f"_fit_{b}"])
        cond = c if cond is None else cond & c
    joined = pts.join(lines, cond, "left")
    fitted = F.col("intercept") + F.col("slope") * F.col(x)
    return joined.select(*keep, *by, x, y, fitted.alias("fitted"), (F.col(y) - fitted).alias("residual"))


def with_bins(df: DataFrame, columns: Sequence[str], bins: int, names: Sequence[str]) -> DataFrame:
    """Add equal-width bin columns; each column's bounds span all rows of df.

    The bounds are min/max scalar subqueries, so no row is joined or shuffled to apply them.
    """
    out = df
    for col, name in zip(columns, names):
        lo, hi = df.select(F.min(col)).scalar(), df.select(F.max(col)).scalar()
        out = out.withColumn(name, bin_index(unit_position(F.col(col), lo, hi), bins))
    return out


def binned_trend(df: DataFrame, x: str, y: str, bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Means of x and y in equal-width bins of x: *by, x_bin, n, x_mean, y_mean (empty bins omitted)."""
    pts = with_bins(xy_points(df, x, y, keep=by), [x], bins, ["x_bin"])
    return pts.groupBy(*by, "x_bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("x_mean"), F.avg(y).alias("y_mean"))


def binned_median(df: DataFrame, x: str, y: str, bins: int = 10, by: Sequence[str] = (),
                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median of y in equal-width bins of x: *by, x_bin, n, y_median.

    A robust trend for large tables: the median comes from a mergeable
    quantile sketch, so no bin's rows are gathered in one place.
    """
    pts = with_bins(xy_points(df, x, y, keep=by), [x], bins, ["x_bin"])
    return pts.groupBy(*by, "x_bin").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(y, 0.5, accuracy).alias("y_median"))
