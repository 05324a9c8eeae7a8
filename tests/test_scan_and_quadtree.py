"""Boxes, local Moran's I and quadtree counts against plain loops on small grids with made-up counts."""

import math
from itertools import combinations_with_replacement, product

import numpy as np

from hotcube.grid import GridSpec
from hotcube.operators import quadtree, scan

SPEC = GridSpec(x0=0.0, x1=5.0, y0=0.0, y1=4.0, size=1.0, steps=4)


def cube_counts(spark, cube):
    rows = [(*map(int, (cx, cy, t + 1)), int(n)) for (cx, cy, t), n in np.ndenumerate(cube) if n]
    return spark.createDataFrame(rows, "cx int, cy int, t int, n long")


def plain_boxes(cube, k):
    total, found = cube.sum(), []
    boxes = []
    for (x1, x2), (y1, y2), (t1, t2) in product(*(combinations_with_replacement(range(s), 2) for s in cube.shape)):
        c = cube[x1 : x2 + 1, y1 : y2 + 1, t1 : t2 + 1].sum()
        e = cube[x1 : x2 + 1, y1 : y2 + 1].sum() * cube[:, :, t1 : t2 + 1].sum() / max(1, total)
        if c > e:
            llr = c * math.log(c / e) + ((total - c) * math.log((total - c) / (total - e)) if c < total else 0)
            boxes.append((-round(llr, 6), (x2 - x1 + 1) * (y2 - y1 + 1) * (t2 - t1 + 1), x1, y1, t1 + 1, x2, y2, t2 + 1, int(c), e))
    for box in sorted(boxes):
        x1, y1, t1, x2, y2, t2 = box[2:8]
        if len(found) < k and all(x1 > b[5] or x2 < b[2] or y1 > b[6] or y2 < b[3] or t1 > b[7] or t2 < b[4] for b in found):
            found.append(box)
    return [(i, b[2], b[5], b[3], b[6], b[4], b[7], b[8], round(b[9], 6), -b[0]) for i, b in enumerate(found)]


def test_boxes_equal_exhaustive_search(spark):
    rng = np.random.default_rng(1)
    for cube in (rng.poisson(3, (5, 4, 4)) + 9 * (rng.random((5, 4, 4)) > 0.9), np.eye(5)[:, :4, None] * np.array([0, 4, 0, 4]), np.ones((5, 4, 4))):
        got = scan.unusual_boxes(cube_counts(spark, cube), SPEC).collect()
        assert [(*r[:8], round(r[8], 6), round(r[9], 6)) for r in got] == plain_boxes(cube.astype(int), 10)
    assert scan.unusual_boxes(cube_counts(spark, cube).limit(0), SPEC).count() == 0


def test_local_moran_matches_a_permutation_loop(spark):
    rng = np.random.default_rng(2)
    cube = rng.poisson(2, (5, 4, 4)) + np.where(np.arange(5)[:, None, None] < 2, 12, 0)
    cube[4, 3] = 15
    x = cube.sum(2)
    rows = scan.local_moran(spark, cube_counts(spark, cube), SPEC).collect()
    assert len(rows) == 20 and rows == scan.local_moran(spark, cube_counts(spark, cube), SPEC).collect()
    for r in rows:
        near = [x[i, j] for i in range(5) for j in range(4) if max(abs(i - r.cx), abs(j - r.cy)) == 1]
        others = np.delete(x.ravel(), r.cx * 4 + r.cy)
        drawn = np.array([rng.choice(others, len(near), replace=False).sum() for _ in range(4000)])
        d, lag = x[r.cx, r.cy] - x.mean(), np.mean(near) - x.mean()
        p = (drawn >= sum(near)).mean() if lag > 0 else (drawn <= sum(near)).mean()
        assert abs(r.p - p) < 0.04 and math.isclose(r.moran_i, d * lag / x.var()) and r.x == x[r.cx, r.cy]
        assert r.label == ("none" if r.p > 0.05 else f"{'high' if d > 0 else 'low'}-{'high' if lag > 0 else 'low'}")
    assert {r.label for r in rows} >= {"none", "high-high"}
    even = scan.local_moran(spark, cube_counts(spark, np.ones((5, 4, 4))), SPEC).collect()
    assert {(r.moran_i, r.p, r.label) for r in even} == {(None, 1.0, "none")}


def plain_quadtree(points, box, most, deepest, depth=0, ix=0, iy=0):
    x1, y1, x2, y2 = box
    if len(points) <= most or depth == deepest:
        return [(depth, ix, iy, *box, len(points))]
    xm, ym, out = (x1 + x2) / 2, (y1 + y2) / 2, []
    for i, j in product((0, 1), repeat=2):
        part = [p for p in points if (p[0] >= xm) == bool(i) and (p[1] >= ym) == bool(j)]
        quarter = ((x1, xm)[i], (y1, ym)[j], (xm, x2)[i], (ym, y2)[j])
        out += plain_quadtree(part, quarter, most, deepest, depth + 1, 2 * ix + i, 2 * iy + j)
    return out


def test_quadtree_equals_recursion(spark):
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.random((400, 2)) * (5, 4), rng.normal(1, 0.05, (300, 2)), np.full((50, 2), 2.5), [[5, 4], [0, 0], [2.5, 2]]]).tolist()
    df = spark.createDataFrame([tuple(p) for p in points], "lon double, lat double")
    got = sorted(tuple(r) for r in quadtree.adaptive_counts(df, SPEC, 20, 6).collect())
    want = sorted(plain_quadtree(points, (0.0, 0.0, 5.0, 4.0), 20, 6))
    assert got == want and sum(r[-1] for r in got) == len(points) and max(r[-1] for r in got) >= 50
    assert [tuple(r) for r in quadtree.adaptive_counts(df.limit(0), SPEC).collect()] == [(0, 0, 0, 0.0, 0.0, 5.0, 4.0, 0)]
