"""Jobs and operators without reference SQL, checked against brute-force answers, exact rank bounds or held-out accuracy.

The input rows are made up for the tests; each set includes missing, NaN or
infinite values and a NULL group, which the operators must drop or keep.
"""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tests.conftest import data_root
from vizframe.operators import models, trend
from vizframe.plans import register, summaries

RNG_SEED = 5


def _rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def _rank_ok(values: np.ndarray, v: float, p: float, slack: float) -> bool:
    """v is a quantile p of values when its rank range [count(<v), count(<=v)] meets p*n within slack*n + 1."""
    n = len(values)
    below, upto = int((values < v).sum()), int((values <= v).sum())
    target = p * n
    return below - (slack * n + 1) <= target <= upto + (slack * n + 1)


def test_binned_median_is_a_median_of_each_bin(spark):
    rng = np.random.default_rng(RNG_SEED)
    xs = rng.uniform(0, 100, 600)
    ys = xs * 0.3 + rng.normal(0, 5, 600)
    rows = [(float(x), float(y)) for x, y in zip(xs, ys)]
    rows += [(None, 1.0), (float("nan"), 2.0), (3.0, float("inf")), (4.0, None)]
    df = _rows(spark, rows, "x double, y double")
    got = {r.x_bin: r for r in trend.binned_median(df, "x", "y", bins=10).collect()}
    lo, hi = xs.min(), xs.max()
    bins = np.minimum(np.floor(10 * (xs - lo) / (hi - lo)), 9).astype(int)
    assert sum(r.n for r in got.values()) == 600
    for b in range(10):
        in_bin = ys[bins == b]
        assert got[b].n == len(in_bin)
        assert _rank_ok(in_bin, got[b].y_median, 0.5, 1e-4)


def test_approx_income_quantiles_ranks_on_odd_tables(spark):
    folder = os.path.join(data_root(), "odd")
    got = summaries.approx_income_quantiles(spark, folder).collect()
    con = duck(folder)
    exact = con.execute("SELECT academic_year, income FROM (SELECT DISTINCT * FROM pupil_summaries) "
                        "WHERE income IS NOT NULL AND isfinite(income)").fetchall()
    by_year: dict = {}
    for year, income in exact:
        by_year.setdefault(year, []).append(income)
    assert {r.academic_year for r in got} == set(by_year)
    for r in got:
        values = np.array(by_year[r.academic_year])
        for p in (10, 25, 50, 75, 90):
            assert _rank_ok(values, getattr(r, f"p{p}"), p / 100, 1e-4)


def test_approx_distinct_pupils_close_to_exact(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = {r.school_id: r.pupils for r in register.approx_distinct_pupils_by_school(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        "SELECT school_id, count(DISTINCT pupil_id) FROM attendance_marks GROUP BY school_id").fetchall())
    assert set(got) == set(exact)
    for school, n in exact.items():
        assert abs(got[school] - n) <= max(2, 0.05 * n)


def test_robust_line_ignores_gross_outliers(spark):
    rng = np.random.default_rng(RNG_SEED)
    xs = rng.uniform(10, 50, 400)
    ys = 2.0 * xs + 1.0 + rng.normal(0, 0.5, 400)
    xs_bad = xs.copy()
    xs_bad[:20] *= 1000.0                       # values a thousand times too large
    rows = [(float(x), float(y)) for x, y in zip(xs_bad, ys)] + [(None, 3.0), (float("nan"), 1.0)]
    out = models.robust_line(_rows(spark, rows, "x double, y double"), "x", "y").collect()[0]
    assert out.n == 400
    assert out.kept == 380
    clean_slope, clean_intercept = np.polyfit(xs[20:], ys[20:], 1)
    assert out.slope == pytest.approx(clean_slope, abs=0.05)
    assert out.intercept == pytest.approx(clean_intercept, abs=1.0)
    ols_slope = np.polyfit(xs_bad, ys, 1)[0]
    assert abs(ols_slope - 2.0) > 1.0           # plain least squares is pulled far away


def test_robust_line_keeps_points_with_very_low_y(spark):
    rng = np.random.default_rng(RNG_SEED)
    rows = [(float(x), float(90 + 0.1 * x + rng.normal(0, 0.5))) for x in rng.uniform(10, 50, 400)]
    rows += [(float(x), 5.0) for x in range(20, 30)]
    out = models.robust_line(_rows(spark, rows, "x double, y double"), "x", "y").collect()[0]
    assert (out.n, out.kept) == (410, 410)
    assert out.slope == pytest.approx(0.1, abs=0.03)


def test_smoothed_curve_matches_brute_force_kernel(spark):
    rng = np.random.default_rng(RNG_SEED)
    groups = ["a", "b", None]
    rows = []
    for g in groups:
        for x in rng.uniform(0, 20, 150):
            rows.append((g, float(x), float(math.sin(x / 3) + rng.normal(0, 0.1))))
    rows += [("a", float("inf"), 1.0), ("b", 2.0, float("nan")), (None, None, 1.0)]
    df = _rows(spark, rows, "g string, x double, y double")
    grid, bandwidth = 12, 1.5
    got = {(r.g, r.x_bin): r for r in models.smoothed_curve(df, "x", "y", by=["g"], grid=grid,
                                                             bandwidth=bandwidth).collect()}
    good = [(g, x, y) for g, x, y in rows if x is not None and math.isfinite(x) and math.isfinite(y)]
    lo, hi = min(x for _, x, _ in good), max(x for _, x, _ in good)
    reach = math.ceil(3 * bandwidth)
    for g in groups:
        pts = [(x, y) for gg, x, y in good if gg == g]
        bins = [min(int(math.floor(grid * (x - lo) / (hi - lo))), grid - 1) for x, _ in pts]
        n = np.bincount(bins, minlength=grid).astype(float)
        s = np.bincount(bins, weights=[y for _, y in pts], minlength=grid)
        for target in range(grid):
            w = [(math.exp(-0.5 * ((target - b) / bandwidth) ** 2), b) for b in range(grid)
                 if abs(target - b) <= reach and n[b] > 0]
            if not w:
                assert (g, target) not in got
                continue
            support = sum(wt * n[b] for wt, b in w)
            expected = sum(wt * s[b] for wt, b in w) / support
            r = got[(g, target)]
            assert r.support == pytest.approx(support, rel=1e-9)
            assert r.y_smooth == pytest.approx(expected, rel=1e-9, abs=1e-12)
            assert r.x == pytest.approx(lo + (target + 0.5) * (hi - lo) / grid, rel=1e-12)


def test_sample_per_group_keeps_small_groups_and_is_reproducible(spark):
    rows = [("big", i) for i in range(20000)] + [("small", 100000 + i) for i in range(40)]
    rows += [(None, 200000 + i) for i in range(25)]
    df = _rows(spark, rows, "g string, id long")
    sample = models.sample_per_group(df, ["g"], 500, key="id")
    got = sample.collect()
    small = [r for r in got if r.g == "small"]
    nulls = [r for r in got if r.g is None]
    big = [r for r in got if r.g == "big"]
    assert len(small) == 40 and all(r.weight == 1.0 for r in small)
    assert len(nulls) == 25 and all(r.weight == 1.0 for r in nulls)
    assert 380 <= len(big) <= 620
    assert sum(r.weight for r in big) == pytest.approx(20000, rel=0.25)
    again = models.sample_per_group(df.repartition(7), ["g"], 500, key="id")
    assert sorted(r.id for r in again.collect()) == sorted(r.id for r in got)


def test_kmeans_separates_clear_blobs(spark):
    rng = np.random.default_rng(RNG_SEED)
    centres = {0: (0.0, 0.0), 1: (50.0, 0.0), 2: (0.0, 50.0)}
    rows = []
    for label, (cx, cy) in centres.items():
        for _ in range(60):
            rows.append((len(rows), label, float(cx + rng.normal()), float(cy + rng.normal())))
    rows.append((len(rows), 9, None, 50.0))      # missing feature: the other one decides
    df = _rows(spark, rows, "id long, label int, a double, b double")
    got = models.kmeans_clusters(df, ["a", "b"], k=3).collect()
    assert len(got) == 181
    assert {r.cluster for r in got if r.label == 9} == {r.cluster for r in got if r.label == 2}
    pairs = {(r.label, r.cluster) for r in got if r.label != 9}
    assert len(pairs) == 3
    assert len({c for _, c in pairs}) == 3


def test_logistic_scores_predict_held_out_rows(spark):
    rng = np.random.default_rng(RNG_SEED)
    rows = []
    for i in range(1500):
        x1, x2 = float(rng.normal()), float(rng.normal())
        group = ["g1", "g2", None][i % 3]
        label = int(x1 + 0.5 * x2 + (0.8 if group == "g1" else 0.0) + rng.normal(0, 0.3) > 0.4)
        rows.append((i, x1, x2, group, label))
    rows.append((5000, None, 1.0, "g1", 1))      # missing feature: scored all the same
    df = _rows(spark, rows, "id long, x1 double, x2 double, grp string, label int")
    scored = models.logistic_scores(df, "label", ["x1", "x2"], ["grp"], key="id")
    test = scored.where(F.col("split") == "test").select("label", "prediction").collect()
    assert scored.count() == 1501
    assert 0.15 * 1500 <= len(test) <= 0.25 * 1500
    accuracy = sum(r.label == r.prediction for r in test) / len(test)
    base = max(np.mean([r.label for r in test]), 1 - np.mean([r.label for r in test]))
    assert accuracy >= 0.85 and accuracy > base + 0.2
    again = models.logistic_scores(df.repartition(5), "label", ["x1", "x2"], ["grp"], key="id")
    assert sorted(r.id for r in again.where(F.col("split") == "test").collect()) == sorted(
        r.id for r in scored.where(F.col("split") == "test").collect())


def test_least_squares_matches_numpy_and_refuses_collinear(spark):
    rng = np.random.default_rng(RNG_SEED)
    x1, x2 = rng.normal(size=200), rng.normal(size=200)
    y = 3.0 + 1.5 * x1 - 2.0 * x2 + rng.normal(0, 0.1, 200)
    rows = [(float(a), float(b), float(c)) for a, b, c in zip(y, x1, x2)] + [(1.0, None, 2.0)]
    df = _rows(spark, rows, "y double, x1 double, x2 double")
    got = {r.term: r for r in models.least_squares(df, "y", ["x1", "x2"]).collect()}
    expected = np.linalg.lstsq(np.column_stack([np.ones(200), x1, x2]), y, rcond=None)[0]
    for term, value in zip(["intercept", "x1", "x2"], expected):
        assert got[term].coefficient == pytest.approx(value, rel=1e-9)
        assert got[term].n == 200
    collinear = df.withColumn("x3", F.col("x1") * 2)
    assert all(r.coefficient is None for r in models.least_squares(collinear, "y", ["x1", "x3"]).collect())


def test_principal_axes_are_those_of_the_singular_values(spark):
    rng = np.random.default_rng(RNG_SEED)
    common = rng.normal(size=400)
    table = np.column_stack([30_000 + 9_000 * common + rng.normal(size=400) * 4_000, common + rng.normal(size=400),
                             rng.normal(size=400) - 0.3 * common, np.full(400, 3.0)])
    names = ["a", "b", "c", "never_varies"]
    rows = _rows(spark, [tuple(map(float, r)) for r in table], ", ".join(f"{n} double" for n in names))
    loadings = models.principal_axes(rows, names)
    found = np.array([(r.axis_1, r.axis_2) for r in models.axis_positions(rows, loadings).collect()])
    z = (table[:, :3] - table[:, :3].mean(0)) / table[:, :3].std(0, ddof=1)
    _, _, axes = np.linalg.svd(z, full_matrices=False)
    axes = np.array([a * np.sign(a[np.argmax(np.abs(a))]) for a in axes[:2]])
    assert np.allclose([[axis[n] for n in names[:3]] for axis in loadings], axes, atol=1e-9)
    assert np.allclose(np.sort(found, axis=0), np.sort(z @ axes.T, axis=0), atol=1e-8)
    one = rows.limit(1)
    assert models.axis_positions(one, models.principal_axes(one, names)).first().axis_1 == 0
    none = rows.where("false")
    assert models.axis_positions(none, models.principal_axes(none, names)).count() == 0
