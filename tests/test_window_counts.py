"""Counts in windows against a test of every point with every window."""

import numpy as np
import pytest

from hotcube.operators import window_counts


@pytest.mark.parametrize("strip", [150, 1_000_000])
def test_windows_of_any_size_equal_a_plain_comparison(spark, monkeypatch, strip):
    monkeypatch.setattr(window_counts, "STRIP_POSITIONS", strip)
    rng = np.random.default_rng(8)
    points = np.concatenate([rng.normal(0, 1, (900, 2)).round(1), np.tile([[0.5, 0.5]], (100, 1)), rng.uniform(-90, 90, (50, 2))])
    days = rng.integers(1, 3, len(points))
    a, b = rng.normal(0, 1.5, (2, 300, 2)).round(1)
    low, high = np.minimum(a, b), np.maximum(a, b)
    low[:40], high[40:80] = -1e6, 1e6
    high[80:90] = low[80:90]
    asked = rng.integers(1, 4, len(low))
    pdf = spark.createDataFrame([(*map(float, p), int(t)) for p, t in zip(points, days)], "x double, y double, t int")
    wdf = spark.createDataFrame([(i, *map(float, (*p, *q)), int(t)) for i, (p, q, t) in enumerate(zip(low, high, asked))], "window_id long, x1 double, y1 double, x2 double, y2 double, t int")
    got = {r.window_id: r.n for r in window_counts.count_in_windows(pdf, wdf).collect() if r.n}
    inside = (points >= low[:, None]).all(2) & (points <= high[:, None]).all(2) & (days == asked[:, None])
    assert got == {i: int(n) for i, n in enumerate(inside.sum(1)) if n}
