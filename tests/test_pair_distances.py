"""Pairs by distance against a comparison of all made-up points with all."""

import math

import numpy as np

from hotcube.operators.pair_distances import pair_distances


def test_pairs_are_close_to_a_full_comparison(spark):
    rng = np.random.default_rng(1)
    places = rng.normal((-73.98, 40.75), (0.01, 0.012), (5000, 2))
    x = np.concatenate([places, rng.uniform((-74.25, 40.5), (-73.7, 40.9), (1500, 2)), np.full((700, 2), (-73.981, 40.752)), places[:300]])
    got = {r.k: r for r in pair_distances(spark.createDataFrame([tuple(p) for p in x.tolist()], "lon double, lat double")).collect()}
    want = np.zeros(12, np.int64)
    for i in range(len(x)):
        apart = x[i + 1 :] - x[i]
        want += np.bincount(np.minimum(np.ceil(np.sqrt((apart * apart).sum(1)) / 0.001 - 1e-12).astype(int), 11), minlength=12)
    assert got[0].pairs == want[0] and got[0].ratio is None and len(got) == 11
    for k in range(1, 11):
        assert abs(got[k].pairs / want[k] - 1) < 0.02, (k, got[k].pairs, want[k])
        even = len(x) * (len(x) - 1) / 2 * math.pi * (2 * k - 1) * 1e-6 / 0.22
        assert math.isclose(got[k].ratio, got[k].pairs / even, rel_tol=1e-9)


def test_few_points_have_no_pairs(spark):
    for rows in ([], [(-74.0, 40.7)]):
        found = pair_distances(spark.createDataFrame(rows, "lon double, lat double")).collect()
        assert sorted(r.k for r in found) == list(range(11)) and {(r.pairs, r.ratio) for r in found} == {(0.0, None)}
