"""How much a least-squares line would change if its points were drawn anew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vizframe.operators.cube import MergedLines, moments
from vizframe.sources.io import kept_view

# Lines that are fitted to redrawn points, per group.
REDRAWS = 1000
# Points are redrawn in so many random parts per group at most; groups with fewer points are redrawn point by point.
PARTS = 4096
# With fewer points than this, redrawn lines say little.
LEAST_POINTS = 30
POSITIONS = 20


def poisson_draw(*key: Column) -> Column:
    """How often something is drawn, once on average: the same number for the same key in every run."""
    chances = accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    uniform = F.pmod(F.xxhash64(*key), F.lit(1 << 40)) / float(1 << 40)
    return sum((F.when(uniform >= chance, 1).otherwise(0) for chance in chances), F.lit(0))


def trend_bands(points: DataFrame, x: str, y: str, by: Sequence[str], key: str, level: float = 0.95) -> DataFrame:
    """The line of each group at 21 places from its lowest to its highest x, with a band of redrawn lines.

    Returns *by, position (0 to 20), n, x, fitted, lower and upper.  Drawing n
    points with replacement gives each point a number of copies that is nearly
    Poisson distributed.  The copies are hashed from `key` (which tells points
    apart), so a second run draws the same.  The points are read once: they are
    gathered in random parts, whose sums are then weighted for all redraws, so
    the work beyond that one pass is the same at any size.
    """
    part = F.pmod(F.xxhash64(F.lit("part"), F.col(key)), F.lit(PARTS))
    parts = kept_view(moments(points.select(*by, x, y, part.alias("part")), x, y, [*by, "part"]), "trend_parts")
    lines = MergedLines(parts)
    whole = lines.fit(lines.parts(*by).groupBy(*by), [*by, "low", "high"], F.min("x_min").alias("low"),
                      F.max("x_max").alias("high")).where("slope is not null")
    step = (F.col("high") - F.col("low")) / POSITIONS
    places = whole.withColumn("position", F.explode(F.sequence(F.lit(0), F.lit(POSITIONS)))).withColumn(
        x, F.when(F.col("position") == POSITIONS, F.col("high")).otherwise(F.col("low") + F.col("position") * step))
    drawn = lines.groups.withColumn("redraw", F.explode(F.sequence(F.lit(1), F.lit(REDRAWS)))).withColumn(
        "times", poisson_draw(F.col("redraw"), F.col("part"), *[F.col(b) for b in by])).where("times > 0")
    lines.groups = drawn
    redrawn = lines.fit(lines.parts(*by, "redraw", times=F.col("times")).groupBy(*by, "redraw"), [*by, "redraw"])
    gathered = redrawn.where("slope is not null").groupBy(*by).agg(
        F.collect_list(F.struct("slope", "intercept")).alias("lines"))
    # At most REDRAWS lines per group, so their values at a place fit in one row.
    same = [F.col(f"own.{b}").eqNullSafe(F.col(f"drawn.{b}")) for b in by]
    beside = places.alias("own").join(gathered.alias("drawn"), same, "left").select("own.*", "lines")
    values = F.array_sort(F.transform("lines", lambda line: line["intercept"] + line["slope"] * F.col(x)))
    enough = F.col("n") >= LEAST_POINTS

    def quantile(share: float) -> Column:
        return F.when(enough, F.get(F.col("values"), F.round((F.size("values") - 1) * share).cast("int")))

    return beside.withColumn("values", values).select(
        *by, "position", "n", x, (F.col("intercept") + F.col("slope") * F.col(x)).alias("fitted"),
        quantile((1 - level) / 2).alias("lower"), quantile((1 + level) / 2).alias("upper"))
