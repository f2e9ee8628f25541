"""Comparing groups and reducing scatters to count grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vizframe.operators.points import xy_points
from vizframe.operators.trend import with_bins


def correlation(x: str, y: str):
    """Pearson r = covariance / sqrt(var x * var y); NULL when n < 2 or a variance is 0."""
    return F.try_divide(F.covar_samp(x, y), F.sqrt(F.var_samp(x) * F.var_samp(y)))


def group_statistics(x: str, y: str) -> list:
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("x_mean"), F.avg(y).alias("y_mean"),
        F.stddev_samp(x).alias("x_sd"), F.stddev_samp(y).alias("y_sd"),
        correlation(x, y).alias("r"),
    ]


def compare_groups(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """y against x for each observed combination of groups: *by, n, x_mean, y_mean, x_sd, y_sd, r.

    Sample standard deviations are NULL below two points.  All statistics
    merge partially on each executor, so a hot group adds no shuffle weight.
    """
    return xy_points(df, x, y, keep=by).groupBy(*by).agg(*group_statistics(x, y))


def density_grid(df: DataFrame, x: str, y: str, bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Counts in a bins-by-bins grid of x and y per group: *by, x_bin, y_bin, n.

    Bin bounds span all groups so grids stay comparable; empty cells are
    omitted, so the result has at most bins * bins rows per group however many
    points are drawn from.
    """
    pts = with_bins(xy_points(df, x, y, keep=by), [x, y], bins, ["x_bin", "y_bin"])
    return pts.groupBy(*by, "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))
