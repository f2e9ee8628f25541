"""Visual encodings: colour, size and shape columns scaled over the whole table.

Scales take their bounds and levels from the whole input so that groups drawn
side by side stay comparable.  Bounds are scalar subqueries (a min/max
aggregate with map-side combining), and so are the few levels that have a
shape.  The levels of a colour without a given order may be any number: they
are numbered in a table of their own, which is joined to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vizframe.functions.levels import SHAPES, shape_for_index
from vizframe.functions.measures import clean_measure, is_present
from vizframe.functions.scales import area_radius, unit_position
from vizframe.operators.ranking import with_position
from vizframe.sources.io import read_view, write_view
from vizframe.sources.workspace import new_run_dir


def measure_bounds(df: DataFrame, col: str) -> tuple[Column, Column]:
    """(min, max) over the present values of a measure, as scalar-subquery columns."""
    v = clean_measure(col)
    bounds = df.where(is_present(col))
    return bounds.select(F.min(v)).scalar(), bounds.select(F.max(v)).scalar()


def scaled(df: DataFrame, col: str) -> Column:
    """Unit position of a measure over the whole table (NULL when missing)."""
    lo, hi = measure_bounds(df, col)
    return unit_position(clean_measure(col), lo, hi)


def first_levels(df: DataFrame, col: str, count: int) -> Column:
    """Sorted array of the `count` smallest distinct non-null values, as a scalar subquery."""
    smallest = df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col).limit(count)
    return smallest.select(F.sort_array(F.collect_list(col))).scalar()


def level_index(col: str, order: Sequence[object]) -> Column:
    """Zero-based position of a value in `order`; NULL and values absent from it give NULL."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(col))
    return F.when(pos > 0, (pos - 1).cast("int"))


def numbered_levels(df: DataFrame, col: str) -> DataFrame:
    """Table of the distinct non-null values of a column (_level) and their zero-based sorted position (_index).

    It is saved, so Spark knows its size and broadcasts it only when small.
    """
    distinct = df.where(F.col(col).isNotNull()).select(F.col(col).alias("_level")).distinct()
    levels = with_position(distinct, [F.col("_level")]).select(
        "_level", (F.col("position") - 1).cast("int").alias("_index"))
    return read_view(df.sparkSession, write_view(levels, new_run_dir(df.sparkSession, "levels")), levels.schema)


def size_column(df: DataFrame, col: str, r_min: float = 1.0, r_max: float = 6.0) -> Column:
    """Radius from r_min to r_max whose disc area is linear in the value scaled over df."""
    return area_radius(scaled(df, col), r_min, r_max)


def shape_column(df: DataFrame, col: str, shapes: Sequence[str] = SHAPES,
                 order: Sequence[object] | None = None) -> Column:
    """Shape by level index; levels past the last shape give 'other'; NULL stays NULL."""
    if order is not None:
        return shape_for_index(level_index(col, order), list(shapes))
    levels = first_levels(df, col, len(shapes))
    pos = F.array_position(levels, F.col(col))
    index = (F.when(F.col(col).isNull(), F.lit(None).cast("int"))
             .when(pos > 0, (pos - 1).cast("int"))
             .otherwise(F.lit(len(shapes))))
    return shape_for_index(index, list(shapes))


def encode_colour(df: DataFrame, col: str, discrete: bool, order: Sequence[object] | None = None) -> DataFrame:
    """Add colour_index (discrete levels) or colour_pos (continuous unit position), scaled over df.

    A level's index is its position in `order`, or among the sorted distinct
    values when no order is given; NULL and values absent from `order` give NULL.
    """
    if not discrete:
        return df.withColumn("colour_pos", scaled(df, col))
    if order is not None:
        return df.withColumn("colour_index", level_index(col, order))
    joined = df.join(numbered_levels(df, col), F.col(col) == F.col("_level"), "left")
    return joined.withColumn("colour_index", F.col("_index")).drop("_level", "_index")


def encode_size(df: DataFrame, col: str, r_min: float = 1.0, r_max: float = 6.0) -> DataFrame:
    """Add size, a radius from r_min to r_max whose area is linear in the scaled value."""
    return df.withColumn("size", size_column(df, col, r_min, r_max))


def encode_shape(df: DataFrame, col: str, shapes: Sequence[str] = SHAPES,
                 order: Sequence[object] | None = None) -> DataFrame:
    """Add shape: the level index picks a shape, later levels get 'other', NULL stays NULL."""
    return df.withColumn("shape", shape_column(df, col, shapes, order))


def multivariate_view(df: DataFrame, x: str, y: str, colour: str | None = None, size: str | None = None,
                      shape: str | None = None, keep: Sequence[str] = (), colour_discrete: bool | None = None,
                      colour_order: Sequence[object] | None = None) -> DataFrame:
    """One row per mark: *keep, x, y and the requested colour, size and shape columns.

    Rows missing x or y are dropped first and every scale uses only the rows
    that remain.  Colour is discrete for string and boolean columns unless
    told otherwise; a boolean colour has levels false, true.
    """
    extra = [c for c in dict.fromkeys((colour, size, shape)) if c is not None and c not in (x, y, *keep)]
    base = df.where(is_present(x) & is_present(y)).select(
        *keep, clean_measure(x).alias(x), clean_measure(y).alias(y), *extra)
    types = dict(base.dtypes)
    marks = base
    cols = [F.col(c) for c in (*keep, x, y)]
    if colour is not None:
        discrete = colour_discrete if colour_discrete is not None else types[colour] in ("string", "boolean")
        order = colour_order
        if discrete and order is None and types[colour] == "boolean":
            order = [False, True]
        marks = encode_colour(base, colour, discrete, order)
        cols.append(F.col("colour_index" if discrete else "colour_pos"))
    if size is not None:
        cols.append(size_column(base, size).alias("size"))
    if shape is not None:
        cols.append(shape_column(base, shape).alias("shape"))
    return marks.select(*cols)
