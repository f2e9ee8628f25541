"""Level shifts against trying every set of cuts, planted shifts and steady series."""

from itertools import combinations

import numpy as np
import pytest

from vizframe.operators.shifts import level_shifts


def runs(spark, series, shortest=10):
    rows = [(name, i, float(v)) for name, values in series.items() for i, v in enumerate(values)]
    found = {}
    for r in level_shifts(spark.createDataFrame(rows, "name string, day int, y double"), "name", "day", "y", shortest).orderBy(
            "name", "run").collect():
        found.setdefault(r.name, []).append((r.first, r.last, r.level))
    return found


def plain_runs(values, shortest):
    n, values = len(values), np.array(values)
    charge = 4 * (np.diff(values) ** 2).sum() / (2 * (n - 1)) * np.log(n)
    options = []
    for c in range(n // shortest):
        for cuts in combinations(range(shortest, n - shortest + 1), c):
            parts = np.split(values, cuts)
            if all(len(p) >= shortest for p in parts) or not cuts:
                options.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + charge * c, 9), c, cuts))
    cuts = min(options)[2]
    return [(a + 1, b, pytest.approx(values[a:b].mean())) for a, b in zip((0, *cuts), (*cuts, n))]


def test_runs_equal_trying_every_cut(spark):
    draw = np.random.default_rng(1)
    series = {f"s{i}": np.round(draw.normal(0, 1, 14) + np.repeat(draw.normal(0, 4, 7), 2), 3) for i in range(25)}
    found = runs(spark, series, shortest=3)
    assert found == {name: plain_runs(values, 3) for name, values in series.items()}
    assert len({len(r) for r in found.values()}) > 1


def test_planted_shifts_are_found_and_steady_series_have_none(spark):
    draw = np.random.default_rng(2)
    noise = lambda n: draw.normal(0, 0.01, n)
    found = runs(spark, {
        "shift": np.concatenate([0.95 + noise(120), 0.90 + noise(70)]), "steady": 0.95 + noise(190),
        "constant": np.full(190, 0.93), "short": [0.1] * 9 + [0.9] * 10, "one": [0.5]})
    assert [r[:2] for r in found["shift"]] == [(1, 120), (121, 190)]
    assert [len(found[name]) for name in ("steady", "constant", "short", "one")] == [1, 1, 1, 1]
