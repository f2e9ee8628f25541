"""Chart tables that say how sure a trend is, or that stay small however many rows lie behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vizframe.functions.measures import ratio
from vizframe.operators.dedup import drop_copies
from vizframe.operators.points import xy_points
from vizframe.operators.shifts import level_shifts
from vizframe.operators.thinning import density_tiles, thinned_lines
from vizframe.operators.uncertainty import trend_bands
from vizframe.plans import sql_parts as q
from vizframe.plans import register, summaries
from vizframe.sources.io import kept_view, read_table
from vizframe.sources.store import TableStore
from vizframe.sources.workspace import new_run_dir

LINE_PIXELS = 300


def trend_uncertainty_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year group's attendance-on-income trend with the band in which 95% of redrawn trends lie."""
    rows = summaries.canonical_summaries(spark, data_dir, ["income", "attendance"])
    points = xy_points(rows, "income", "attendance", keep=["summary_id", "year_group"])
    return trend_bands(points, "income", "attendance", ["year_group"], "summary_id")


def zoomable_density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tiles of attendance against behaviour, finer where points are dense, stored with a directory per level."""
    tiles = density_tiles(summaries.summaries(spark, data_dir, ["behaviour", "attendance"]), "behaviour", "attendance")
    store = TableStore(spark, new_run_dir(spark, "density_tiles"))
    store.publish({"tiles": tiles}, by={"tiles": ["level"]})
    return store.read("tiles")


_LEVELS_SQL = f"""
SELECT level, CAST(least(floor(power(2, level) * tx), power(2, level) - 1) AS INTEGER) AS x_cell,
       CAST(least(floor(power(2, level) * ty), power(2, level) - 1) AS INTEGER) AS y_cell, x, y
FROM (SELECT behaviour AS x, attendance AS y, {q.unit('behaviour', 'x0', 'x1')} AS tx, {q.unit('attendance', 'y0', 'y1')} AS ty
      FROM (SELECT *, min(behaviour) OVER () x0, max(behaviour) OVER () x1, min(attendance) OVER () y0,
                   max(attendance) OVER () y1
            FROM {q.SUMMARIES} WHERE {q.present('behaviour')} AND {q.present('attendance')})),
     (SELECT CAST(range AS INTEGER) AS level FROM range(17))
"""

ZOOMABLE_DENSITY_TILES_SQL = f"""
WITH c AS (SELECT level, x_cell, y_cell, CAST(count(*) AS BIGINT) AS n,
                  level < 16 AND count(*) > 100 AND (min(x) < max(x) OR min(y) < max(y)) AS split
           FROM ({_LEVELS_SQL}) GROUP BY level, x_cell, y_cell)
SELECT c.* FROM c LEFT JOIN c p ON p.level = c.level - 1 AND p.x_cell = c.x_cell // 2 AND p.y_cell = c.y_cell // 2
WHERE c.level = 0 OR p.split
"""


def thinned_behaviour_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each school's running behaviour balance, thinned to what a chart 300 pixels wide needs."""
    events = drop_copies(read_table(spark, data_dir, "behaviour_events").where("points is not null"),
                         ["event_id", "school_id", "occurred_at", "points"])
    steps = events.groupBy("school_id", "occurred_at").agg(F.sum("points").alias("points"))
    return thinned_lines(steps, "school_id", "occurred_at", "points", LINE_PIXELS)


THINNED_BEHAVIOUR_LINES_SQL = f"""
WITH e AS (SELECT school_id, occurred_at, sum(points) AS points
           FROM (SELECT DISTINCT event_id, school_id, occurred_at, points FROM behaviour_events WHERE points IS NOT NULL)
           GROUP BY ALL),
b AS (SELECT min(epoch_us(occurred_at)) lo, max(epoch_us(occurred_at)) hi FROM e),
l AS (SELECT school_id, occurred_at,
             CAST(CASE WHEN hi = lo THEN 0 ELSE least(({LINE_PIXELS} * (epoch_us(occurred_at) - lo)) // (hi - lo),
                                                      {LINE_PIXELS - 1}) END AS INTEGER) AS pixel,
             CAST(sum(points) OVER (PARTITION BY school_id ORDER BY occurred_at) AS BIGINT) AS balance
      FROM e, b),
k AS (SELECT *, row_number() OVER (p ORDER BY occurred_at) AS first, row_number() OVER (p ORDER BY occurred_at DESC) AS last,
             row_number() OVER (p ORDER BY balance, occurred_at) AS low,
             row_number() OVER (p ORDER BY balance DESC, occurred_at) AS high
      FROM l WINDOW p AS (PARTITION BY school_id, pixel))
SELECT school_id, occurred_at, pixel, balance FROM k WHERE 1 IN (first, last, low, high)
"""


def school_attendance_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of school days between which a school's attendance moved to a lastingly different level."""
    counted = register.marks(spark, data_dir).groupBy("school_id", "session_date").agg(*register.session_counts()[:2])
    # One row per school and day.
    days = kept_view(counted.where("possible > 0").select(
        "school_id", "session_date", ratio("present", "possible").alias("rate")), "daily_rates")
    runs = level_shifts(days, "school_id", "session_date", "rate")
    dates = days.groupBy("school_id").agg(F.array_sort(F.collect_list("session_date")).alias("dates"))
    change = F.col("level") - F.lag("level").over(Window.partitionBy("school_id").orderBy("run"))
    return runs.join(dates, "school_id").select(
        "school_id", F.get("dates", F.col("first") - 1).alias("from_date"), F.get("dates", F.col("last") - 1).alias("to_date"),
        (F.col("last") - F.col("first") + 1).cast("int").alias("days"), "level", change.alias("change"))
