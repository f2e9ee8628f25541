"""Lines of every filter set, merged from the finest groups, on hand-written points."""

import numpy as np
import pytest

from vizframe.operators.cube import moments, trend_cube


@pytest.fixture(scope="module")
def lines(spark):
    # x lies far from zero, where sums of plain squares would lose all precision.
    points = [("a", 1, 1e9 + 1, 2.0), ("a", 1, 1e9 + 2, 4.0), ("a", None, 1e9 + 4, 1.0), ("b", 1, 1e9 + 7, 5.0),
              ("b", 1, 1e9 + 8, 5.0), ("c", 2, 1e9, 1.0), ("c", 2, 1e9, 3.0), (None, 3, 1e9 + 3, 9.0)]
    df = spark.createDataFrame(points, "g string, h int, x double, y double")
    rows = trend_cube(moments(df, "x", "y", ["g", "h"]), ["g", "h"]).collect()
    return points, {(r.filters, r.g, r.h): r for r in rows}


def test_every_set_covers_all_points(lines):
    points, found = lines
    for filters in ("", "g", "h", "g,h"):
        assert sum(r.n for key, r in found.items() if key[0] == filters) == len(points)
    assert len(found) == 1 + 4 + 4 + 5


def test_lines_equal_direct_fits(lines):
    points, found = lines
    for key, own in {("", None, None): points, ("g", "a", None): [p for p in points if p[0] == "a"],
                     ("h", None, 1): [p for p in points if p[1] == 1]}.items():
        x, y = np.array([p[2] - 1e9 for p in own]), np.array([p[3] for p in own])
        slope, intercept = np.polyfit(x, y, 1)
        assert found[key].slope == pytest.approx(slope, rel=1e-6)
        assert found[key].intercept + found[key].slope * 1e9 == pytest.approx(intercept, abs=1e-5)
        assert found[key].r2 == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2, rel=1e-6)


def test_lines_without_slope(lines):
    found = lines[1]
    assert tuple(found["g,h", "b", 1])[3:] == (2, 0.0, 5.0, 1.0)
    for key in [("g", "c", None), ("g", None, None), ("g,h", "a", None)]:
        assert tuple(found[key])[4:] == (None, None, None)


def test_no_points(spark):
    empty = spark.createDataFrame([], "g string, x double, y double")
    assert trend_cube(moments(empty, "x", "y", ["g"]), ["g"]).count() == 0
