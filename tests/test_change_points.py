"""Cuts of made-up series against all possible cuts."""

import math
import random
from itertools import combinations

from hotcube.operators.change_points import best_cuts, change_points


def plain_cuts(series):
    size, options = len(series), []
    for k in range(size):
        for cuts in combinations(range(1, size), k):
            edges = [0, *cuts, size]
            sums = [(sum(series[a:b]), b - a) for a, b in zip(edges, edges[1:])]
            options.append((2 * math.log(size) * k - sum(2 * s * math.log(s / n) for s, n in sums if s), k, cuts))
    least = min(options)[0]
    return min(o[1:] for o in options if o[0] <= least + 1e-6)[1]


def test_cuts_equal_exhaustive_search():
    rng = random.Random(1)
    series = [[rng.choice([0, 1, 2, 20, 21]) for _ in range(rng.randrange(1, 10))] for _ in range(150)]
    series += [[0] * 8, [5] * 8, [0, 0, 0, 0, 9, 9, 9, 9], [9, 0, 9, 0, 9, 0]]
    assert [best_cuts(s) for s in series] == [plain_cuts(s) for s in series]
    assert best_cuts([0, 0, 0, 0, 9, 9, 9, 9]) == (4,)


def test_levels_on_either_side(spark):
    rows = [(0, 0, t, 10 if t < 4 else 30) for t in range(1, 9)] + [(1, 0, t, 7) for t in range(1, 9)] + [(2, 1, 6, 40)]
    counts = spark.createDataFrame(rows, "cx int, cy int, t int, n long")
    found = sorted(tuple(r) for r in change_points(counts, 8).collect())
    assert found == [(0, 0, 4, 10.0, 30.0), (2, 1, 6, 0.0, 40.0), (2, 1, 7, 40.0, 0.0)]
    assert change_points(counts.limit(0), 8).count() == 0
