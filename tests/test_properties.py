"""Property tests against brute-force Python on small random inputs (made-up points)."""

import itertools
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hotcube.grid import GridSpec
from hotcube.operators import stats
from hotcube.operators.spatial_join import count_points_in_rects, weighted_points
from hotcube.plans import analyses
from tests.conftest import trip_rows

SPEC = GridSpec(0.0, 1.0, 0.0, 0.5, 0.1, 4)
coords = st.sampled_from([0.0, 0.05, 0.1, 0.2, 0.3, 0.35, 0.5, 0.7, 0.99, 1.0, 1.2, -0.1])
points = st.lists(st.tuples(coords, coords, st.integers(1, 6)), min_size=0, max_size=25)


def brute_scores(pts, spec):
    counts = {}
    for x, y, t in pts:
        if spec.x0 <= x <= spec.x1 and spec.y0 <= y <= spec.y1 and 1 <= t <= spec.steps:
            cx = min(math.floor((x - spec.x0) / spec.size), spec.nx - 1)
            cy = min(math.floor((y - spec.y0) / spec.size), spec.ny - 1)
            counts[(cx, cy, t)] = counts.get((cx, cy, t), 0) + 1
    n = spec.total_cells
    total = sum(counts.values())
    sq = sum(v * v for v in counts.values())
    m = total / n
    sd = math.sqrt(max(sq / n - m * m, 0.0))
    out = {}
    for cx, cy, t in itertools.product(range(spec.nx), range(spec.ny), range(1, spec.steps + 1)):
        s = w = 0
        for dx, dy, dt in itertools.product((-1, 0, 1), repeat=3):
            a, b, c = cx + dx, cy + dy, t + dt
            if 0 <= a < spec.nx and 0 <= b < spec.ny and 1 <= c <= spec.steps:
                w += 1
                s += counts.get((a, b, c), 0)
        z = (s - m * w) / (sd * math.sqrt((n * w - w * w) / (n - 1))) if sd > 0 else None
        out[(cx, cy, t)] = (s, w, z)
    return counts, out


def rows_of(pts):
    return [(f"2015-01-{t:02d} 12:00:00", repr(x), repr(y)) for x, y, t in pts]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(points)
def test_sparse_and_dense_match_brute_force(spark, pts):
    counts_bf, scores_bf = brute_scores(pts, SPEC)
    counts = analyses.point_counts(analyses.trip_points(trip_rows(spark, rows_of(pts))), SPEC)
    assert {(r.cx, r.cy, r.t): r.n for r in counts.collect()} == counts_bf
    dense = {(r.cx, r.cy, r.t): (r.s, r.w, r.z) for r in stats.dense_scores(spark, counts, SPEC).collect()}
    assert dense.keys() == scores_bf.keys()
    for k, (s, w, z) in scores_bf.items():
        assert dense[k][:2] == (s, w)
        assert (z is None and dense[k][2] is None) or math.isclose(dense[k][2], z, rel_tol=1e-9, abs_tol=1e-12)
    sparse = {(r.cx, r.cy, r.t): (r.s, r.w, r.z) for r in stats.gi_star_scores(counts, SPEC).collect()}
    assert sparse == {k: v for k, v in dense.items() if v[0] > 0}


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(points, st.lists(st.tuples(coords, coords, coords, coords), min_size=1, max_size=6))
def test_bucketed_join_equals_theta_join(spark, pts, boxes):
    rects = [(i, min(a, b), min(c, d), max(a, b), max(c, d)) for i, (a, b, c, d) in enumerate(boxes)]
    want = {}
    for x, y, t in pts:
        for i, x1, y1, x2, y2 in rects:
            if x1 <= x <= x2 and y1 <= y <= y2:
                want[(i, t)] = want.get((i, t), 0) + 1
    pdf = spark.createDataFrame([(float(x), float(y), t) for x, y, t in pts], "lon double, lat double, t int")
    rdf = spark.createDataFrame(rects, "rid int, x1 double, y1 double, x2 double, y2 double")
    got = count_points_in_rects(weighted_points(pdf), rdf, ("rid",), (0.0, 0.0), 0.1)
    assert {(r.rid, r.t): r.n for r in got.collect()} == want


def test_results_do_not_depend_on_partitioning(spark):
    pts = [(0.05 * (i % 20), 0.03 * (i % 17), 1 + i % 4) for i in range(300)]
    df = trip_rows(spark, rows_of(pts))
    a = analyses.hotspots_sparse(analyses.point_counts(analyses.trip_points(df), SPEC), SPEC).collect()
    b = analyses.hotspots_sparse(analyses.point_counts(analyses.trip_points(df.repartition(7).orderBy("pickup_latitude")), SPEC), SPEC).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(st.floats(-0.5, 1.5), st.floats(-0.5, 1.5), st.integers(1, 3)), min_size=1, max_size=60),
    st.lists(st.tuples(st.floats(-0.4, 1.4), st.floats(-0.4, 1.4), st.floats(-0.4, 1.4), st.floats(-0.4, 1.4)), min_size=1, max_size=5),
)
def test_wide_rectangles_use_blocks_exactly(spark, pts, boxes):
    """Rectangles spanning up to ~180 buckets of 0.01: interior blocks at several levels."""
    rects = [(i, min(a, b), min(c, d), max(a, b), max(c, d)) for i, (a, b, c, d) in enumerate(boxes)]
    pts = pts + [(r[1], r[2], 1) for r in rects] + [(r[3], r[4], 2) for r in rects]
    want = {}
    for x, y, t in pts:
        for i, x1, y1, x2, y2 in rects:
            if x1 <= x <= x2 and y1 <= y <= y2:
                want[(i, t)] = want.get((i, t), 0) + 1
    pdf = spark.createDataFrame([(float(x), float(y), t) for x, y, t in pts], "lon double, lat double, t int")
    rdf = spark.createDataFrame(rects, "rid int, x1 double, y1 double, x2 double, y2 double")
    got = count_points_in_rects(weighted_points(pdf), rdf, ("rid",), (-0.3, 0.2), 0.01)
    assert {(r.rid, r.t): r.n for r in got.collect()} == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(points)
def test_grid_arithmetic_equals_rectangle_join(spark, pts):
    from hotcube.operators.spatial_join import grid_rect_counts, grid_rectangles

    pts = pts + [(0.1 * i, 0.1 * j, 1) for i in range(0, 11, 3) for j in range(0, 6, 2)]
    pdf = spark.createDataFrame([(float(x), float(y), t) for x, y, t in pts], "lon double, lat double, t int")
    rects = grid_rectangles(spark, SPEC).drop("ring")
    want = count_points_in_rects(weighted_points(pdf), rects, ("cx", "cy"), (SPEC.x0, SPEC.y0), SPEC.size)
    got = grid_rect_counts(pdf, SPEC)
    assert {(r.cx, r.cy, r.t): r.n for r in got.collect()} == {(r.cx, r.cy, r.t): r.n for r in want.collect()}


def test_shuffled_rectangle_join_equals_broadcast(spark, monkeypatch):
    from hotcube.operators import spatial_join
    from hotcube.operators.spatial_join import xy_points

    pts = [(0.013 * i % 1.2, 0.007 * i % 0.9, 1 + i % 3) for i in range(400)] + [(0.5, 0.5, 1)] * 50
    pdf = spark.createDataFrame([(float(x), float(y), t) for x, y, t in pts], "lon double, lat double, t int")
    rdf = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 0.5), (2, 0.25, 0.1, 0.75, 0.8), (3, 0.5, 0.5, 0.5, 0.5)], "rid int, x1 double, y1 double, x2 double, y2 double")
    broadcast = {tuple(r) for r in count_points_in_rects(xy_points(pdf), rdf, ("rid",), (0.0, 0.0), 0.01).collect()}
    monkeypatch.setattr(spatial_join, "BROADCAST_ROW_LIMIT", 0)
    shuffled = {tuple(r) for r in count_points_in_rects(xy_points(pdf), rdf, ("rid",), (0.0, 0.0), 0.01).collect()}
    assert broadcast == shuffled and len(broadcast) > 0
