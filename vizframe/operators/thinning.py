"""Reducing dense scatters and long lines to what a chart of a given size can show."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vizframe.functions.keys import wall_clock_micros
from vizframe.functions.scales import bin_index, unit_position
from vizframe.operators.points import xy_points

DEEPEST_LEVEL = 16
MOST_POINTS = 100


def density_tiles(df: DataFrame, x: str, y: str, most: int = MOST_POINTS, deepest: int = DEEPEST_LEVEL) -> DataFrame:
    """level, x_cell, y_cell, n and split: counts of a scatter in cells that get finer only where points are dense.

    Level 0 is one cell; a cell with more than `most` points, not all of them
    equal, is split into four.  Points are counted once, in the finest cells,
    and these counts are added up for the levels above.  A cell that must be
    split lies in cells that must be split too, so whether a cell is wanted
    shows from the points that it shares its parent with.
    """
    points = xy_points(df, x, y)
    bounds = {c: (points.select(F.min(c)).scalar(), points.select(F.max(c)).scalar()) for c in (x, y)}
    fine = [bin_index(unit_position(F.col(c), *bounds[c]), 1 << deepest).alias(name) for c, name in ((x, "fx"), (y, "fy"))]
    edges = [f(c).alias(f"{name}_{c}") for c in (x, y) for f, name in ((F.min, "min"), (F.max, "max"))]
    counted = points.select(*fine, x, y).groupBy("fx", "fy").agg(F.count("*").alias("n"), *edges)
    # Halving a cell number gives that of the cell around it.
    wide = F.pow(F.lit(2), F.lit(deepest) - F.col("level"))
    levels = counted.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(deepest)))).select(
        "*", *[F.floor(F.col(f) / wide).cast("int").alias(c) for f, c in (("fx", "x_cell"), ("fy", "y_cell"))])
    merged = [f(f"{name}_{c}").alias(f"{name}_{c}") for c in (x, y) for f, name in ((F.min, "min"), (F.max, "max"))]
    cells = levels.groupBy("level", "x_cell", "y_cell").agg(F.sum("n").alias("n"), *merged)
    # At most four cells share a parent.
    siblings = Window.partitionBy("level", F.floor(F.col("x_cell") / 2), F.floor(F.col("y_cell") / 2))

    def dense(total, least, greatest) -> Column:
        differ = [least(f"min_{c}") < greatest(f"max_{c}") for c in (x, y)]
        return (total("n") > most) & (differ[0] | differ[1])

    within = dense(*[lambda c, f=f: f(c).over(siblings) for f in (F.sum, F.min, F.max)])
    own = dense(F.col, F.col, F.col) & (F.col("level") < deepest)
    return cells.withColumns({"wanted": (F.col("level") == 0) | within, "split": own}).where("wanted").select(
        "level", "x_cell", "y_cell", "n", "split")


def thinned_lines(steps: DataFrame, by: str, at: str, change: str, pixels: int) -> DataFrame:
    """by, at, pixel and balance: the points that a chart so many pixels wide needs to draw each running total.

    steps has one row per moment of each line, with the change at that moment.
    Of each pixel column the first, the last, the lowest and the highest point
    stay (of equal ones the earliest), so the drawn line is the same.  A line is
    added up by pixel column first and then within each column, so a long one
    is spread over as many tasks as the chart has columns.
    """
    micros = wall_clock_micros(at)
    timed = steps.select(by, at, F.col(change).alias("change"), micros.alias("micros"))
    low, high = (timed.select(f("micros")).scalar() for f in (F.min, F.max))
    share = F.call_function("div", (F.col("micros") - low) * pixels, F.nullif(high - low, F.lit(0)))
    placed = timed.withColumn("pixel", F.coalesce(F.least(share, F.lit(pixels - 1)), F.lit(0)).cast("int"))
    before = Window.partitionBy(by).orderBy("pixel").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(by, "pixel").agg(F.sum("change").alias("change")).select(
        by, "pixel", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("start"))
    upto = Window.partitionBy(by, "pixel").orderBy("micros").rowsBetween(Window.unboundedPreceding, 0)
    line = placed.withColumn("within", F.sum("change").over(upto)).join(starts, [by, "pixel"]).select(
        by, "pixel", at, (F.col("start") + F.col("within")).alias("balance"))
    point = F.struct(at, "balance")
    kept = line.groupBy(by, "pixel").agg(F.array_distinct(F.array(
        F.min(point), F.max(point), F.min_by(point, F.struct("balance", at)),
        F.min_by(point, F.struct(-F.col("balance"), at)))).alias("points"))
    return kept.select(by, "pixel", F.inline("points")).select(by, at, "pixel", "balance")
