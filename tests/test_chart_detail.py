"""Bands, tiles and thinned lines on points made by the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from vizframe.operators.thinning import density_tiles, thinned_lines
from vizframe.operators.trend import trend_values
from vizframe.operators.uncertainty import trend_bands


def test_bands_cover_the_true_line_at_their_rate(spark):
    """200 groups of 60 points around y = 3 + 2x."""
    draw = np.random.default_rng(1)
    x = draw.uniform(0, 10, (200, 60))
    y = 3 + 2 * x + draw.normal(0, 4, x.shape)
    rows = [(g, g * 60 + i, float(x[g, i]), float(y[g, i])) for g in range(200) for i in range(60)]
    bands = trend_bands(spark.createDataFrame(rows, "g int, id int, x double, y double"), "x", "y", ["g"], "id")
    middle = bands.where("position = 10").withColumn("inside", (3 + 2 * F.col("x")).between(F.col("lower"), F.col("upper")))
    assert middle.count() == 200
    assert 0.88 <= middle.select(F.avg(F.col("inside").cast("int"))).first()[0] <= 0.99


def test_bands_equal_plain_redraws(spark):
    """Many points, which are redrawn in parts, against redrawing each of them."""
    draw = np.random.default_rng(2)
    x = draw.gamma(2, 3, 20_000)
    y = x + draw.normal(0, 5, x.size)
    points = spark.createDataFrame([(None, i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))],
                                   "g string, id int, x double, y double")
    band = {r.position: r for r in trend_bands(points, "x", "y", ["g"], "id").collect()}
    assert len(band) == 21 and band[0].x == x.min() and band[20].x == x.max()
    lines = [np.polyfit(x[i], y[i], 1) for i in (draw.integers(0, x.size, x.size) for _ in range(400))]
    for position in (0, 10, 20):
        values = np.array([slope * band[position].x + intercept for slope, intercept in lines])
        assert band[position].n == 20_000
        assert band[position].upper - band[position].lower == pytest.approx(3.92 * values.std(), rel=0.2)
        assert band[position].lower < band[position].fitted < band[position].upper


def test_few_points_have_no_band(spark):
    rows = [("few", i, float(i), float(i % 3)) for i in range(29)] + [("flat", i, 1.0, float(i)) for i in range(50)]
    found = trend_bands(spark.createDataFrame(rows, "g string, id int, x double, y double"), "x", "y", ["g"], "id").collect()
    assert len(found) == 21 and {(r.g, r.lower, r.upper) for r in found} == {("few", None, None)}


def test_tiles_add_up(spark):
    draw = np.random.default_rng(3)
    rows = [tuple(map(float, p)) for p in draw.normal(0, 1, (3000, 2))] + [(0.5, 0.5)] * 400 + [(None, 1.0), (9.0, 9.0)]
    tiles = density_tiles(spark.createDataFrame(rows, "x double, y double"), "x", "y").collect()
    cells = {(t.level, t.x_cell, t.y_cell): t for t in tiles}
    assert len(cells) == len(tiles)
    assert sum(t.n for t in tiles if not t.split) == cells[0, 0, 0].n == 3401
    below = {}
    for t in tiles:
        if t.level:
            parent = (t.level - 1, t.x_cell // 2, t.y_cell // 2)
            below[parent] = below.get(parent, 0) + t.n
    assert below == {key: t.n for key, t in cells.items() if t.split}
    # The 400 equal points are alone in the last cell that holds them.
    assert max(t.n for t in tiles if not t.split) == 400
    assert density_tiles(spark.createDataFrame([], "x double, y double"), "x", "y").count() == 0


def test_thinned_line_draws_the_same(spark):
    draw = np.random.default_rng(4)
    start = dt.datetime(2024, 9, 2)
    moments = np.sort(draw.choice(1_000_000, 2000, replace=False))
    rows = [(1, start + dt.timedelta(seconds=int(s)), int(c)) for s, c in zip(moments, draw.integers(-5, 6, 2000))]
    kept = thinned_lines(spark.createDataFrame(rows, "line int, at timestamp_ntz, change int"), "line", "at", "change", 20)
    points = sorted((r["at"], r.pixel, r.balance) for r in kept.collect())
    balance = dict(zip((r[1] for r in rows), np.cumsum([r[2] for r in rows]).tolist()))
    assert all(balance[at] == value for at, _, value in points)
    span = moments[-1] - moments[0]
    for pixel in range(20):
        own = [(at, b) for at, b in balance.items()
               if min(20 * ((at - start).total_seconds() - moments[0]) // span, 19) == pixel]
        shown = [(at, b) for at, p, b in points if p == pixel]
        assert (shown[0], shown[-1]) == (own[0], own[-1]) and len(shown) <= 4
        assert {min(b for _, b in shown), max(b for _, b in shown)} == {min(b for _, b in own), max(b for _, b in own)}
