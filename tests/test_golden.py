"""Small hand-checked cases on the default grid (55 x 40 x 31)."""

import math

from pyspark.sql import functions as F

from hotcube.grid import DEFAULT_GRID, GridSpec
from hotcube.operators import cube, stats
from hotcube.plans import analyses
from tests.conftest import trip_rows


def counts_of(spark, rows, spec=DEFAULT_GRID):
    return analyses.point_counts(analyses.trip_points(trip_rows(spark, rows)), spec)


def test_grid_shape():
    assert (DEFAULT_GRID.nx, DEFAULT_GRID.ny, DEFAULT_GRID.total_cells) == (55, 40, 68200)
    fine = GridSpec(size=0.0002)
    assert (fine.nx, fine.ny, fine.total_cells) == (2750, 2000, 170_500_000)


def test_weight_distribution(spark):
    w = stats.neighbour_weights(spark).groupBy("w").count().collect()
    assert {r.w: r["count"] for r in w} == {27: 58406, 18: 9306, 12: 480, 8: 8}


def test_one_interior_point(spark):
    counts = counts_of(spark, [("2015-01-15 10:00:00", "-73.985", "40.755")])
    assert [tuple(r) for r in counts.collect()] == [(26, 25, 15, 1)]
    scores = stats.gi_star_scores(counts).collect()
    assert len(scores) == 27
    assert all(math.isclose(r.z, 50.24864103561335, rel_tol=1e-12) for r in scores)
    sparse = analyses.hotspots_sparse(counts).orderBy("rank").collect()
    assert len(sparse) == 27
    assert (sparse[0].lon, sparse[0].lat, sparse[0].time_step) == (25 * 0.01 + -74.25, 24 * 0.01 + 40.5, 13)
    dense = analyses.hotspots_dense(spark, counts).orderBy("rank").collect()
    assert len(dense) == 50
    assert math.isclose(dense[27].z, -0.010831242503598114, rel_tol=1e-9)


def test_corner_point(spark):
    counts = counts_of(spark, [("2015-01-01 00:00:00", "-74.25", "40.5")])
    by_w = {}
    for r in stats.gi_star_scores(counts).collect():
        by_w.setdefault(r.w, set()).add(round(r.z, 9))
    assert by_w == {8: {round(92.32551110067033, 9)}, 12: {round(75.3812531955614, 9)},
                    18: {round(61.54582755060565, 9)}, 27: {round(50.24864103561335, 9)}}


def test_mixed_boundary_case(spark):
    rows = ([("2015-01-15 08:00:00", "-73.985", "40.755")] * 3 + [("2015-01-16 08:00:00", "-73.975", "40.755")] * 2
            + [("2015-01-01 08:00:00", "-74.25", "40.5"), ("2015-01-31 08:00:00", "-73.7", "40.9"),
               ("2015-01-02 08:00:00", "-74.23", "40.51"), ("2015-01-15 08:00:00", "0.0", "0.0"),
               ("2015-01-15 08:00:00", "-73.699999", "40.755")])
    counts = counts_of(spark, rows)
    cells = {(r.cx, r.cy, r.t): r.n for r in counts.collect()}
    assert cells == {(26, 25, 15): 3, (27, 25, 16): 2, (0, 0, 1): 1, (54, 39, 31): 1, (1, 0, 2): 1}
    m = stats.global_moments(counts).first()
    assert math.isclose(m.m, 0.00011730205278592375, rel_tol=1e-12)
    assert math.isclose(m.sd, 0.015316342441988548, rel_tol=1e-12)
    assert cube.candidate_count(counts).first().candidates == 68
    top = analyses.hotspots_sparse(counts).orderBy("rank").collect()
    assert sum(1 for r in top if math.isclose(r.z, 62.79725672450592, rel_tol=1e-12)) == 12
    assert (round((top[0].lon + 74.25) / 0.01), round((top[0].lat - 40.5) / 0.01), top[0].time_step + 1) == (26, 24, 15)


def test_exact_quotient_grid_clamps(spark):
    spec = GridSpec(0.0, 1.0, 0.0, 1.0, 0.25, 1)
    assert (spec.nx, spec.ny) == (4, 4)
    counts = counts_of(spark, [("2015-01-01 00:00:00", "1", "1")], spec)
    assert [(r.cx, r.cy, r.t) for r in counts.collect()] == [(3, 3, 1)]


def test_no_points_and_flat_counts_give_no_rows(spark):
    empty = counts_of(spark, [("2015-01-01 00:00:00", "0", "0")])
    assert analyses.hotspots_sparse(empty).count() == 0
    assert analyses.hotspots_dense(spark, empty).count() == 0
    m = stats.global_moments(empty).first()
    assert (m.total, m.total_sq, m.m, m.sd) == (0, 0, 0.0, 0.0)
    spec = GridSpec(0.0, 1.0, 0.0, 1.0, 1.0, 1)
    flat = counts_of(spark, [("2015-01-01 00:00:00", "0.5", "0.5")], spec)
    assert analyses.hotspots_sparse(flat, spec).count() == 0


def test_huge_grid_does_not_overflow(spark):
    spec = GridSpec(size=0.0002)
    counts = counts_of(spark, [("2015-01-15 10:00:00", "-73.985", "40.755"), ("2015-01-15 10:00:00", "-73.985", "40.755")], spec)
    z = [r.z for r in stats.gi_star_scores(counts, spec).collect()]
    assert len(z) == 27 and all(v is not None and v > 0 for v in z)
    n = spec.total_cells
    m = 2 / n
    sd = math.sqrt(4 / n - m * m)
    expected = (2 - m * 27) / (sd * math.sqrt((n * 27 - 27 * 27) / (n - 1)))
    assert math.isclose(z[0], expected, rel_tol=1e-12)


def test_same_day_of_month_folds(spark):
    counts = counts_of(spark, [("2015-01-15 10:00:00", "-73.985", "40.755"), ("2015-02-15 10:00:00", "-73.985", "40.755")])
    assert [r.n for r in counts.collect()] == [2]


def test_cell_daily_series(spark):
    counts = counts_of(spark, [("2015-01-03 10:00:00", "-73.985", "40.755")] * 2 + [("2015-01-31 10:00:00", "-73.985", "40.755")])
    row = cube.cell_daily_series(counts).first()
    assert row.counts[2] == 2 and row.counts[30] == 1 and row.total == 3 and len(row.counts) == 31
    assert sum(row.counts) == 3


def test_space_time_cube_and_zero_fill(spark):
    c = cube.space_time_cube(spark)
    assert c.count() == 68200
    assert c.agg(F.min("t"), F.max("t"), F.max("cx"), F.max("cy")).first() == (1, 31, 54, 39)
    counts = counts_of(spark, [("2015-01-03 10:00:00", "-73.985", "40.755")])
    filled = cube.zero_fill_counts(c, counts)
    assert filled.agg(F.sum("n"), F.count(F.lit(1))).first() == (1, 68200)


def test_study_areas_count_their_own_points(spark):
    from hotcube.plans import analyses as an

    rows = [("2015-01-15 10:00:00", "-73.985", "40.755")] * 3 + [("2015-01-16 10:00:00", "-73.975", "40.745")]
    pts = an.trip_points(trip_rows(spark, rows))
    areas = spark.createDataFrame(
        [(1, "a", -74.25, -73.7, 40.5, 40.9, 0.01, 31), (2, "b", -74.0, -73.9, 40.7, 40.8, 0.025, 31), (3, "c", 0.0, 1.0, 0.0, 1.0, 0.5, 3)],
        "area_id bigint, area_name string, x0 double, x1 double, y0 double, y1 double, cell_size double, steps int",
    )
    found = {}
    for r in an.hotspots_by_area(pts, areas).collect():
        found.setdefault(r.area_id, []).append((r.rank, r.lat, r.lon, r.time_step, r.z))
    assert set(found) == {1, 2}
    spec = GridSpec(-74.25, -73.7, 40.5, 40.9, 0.01, 31)
    alone = an.hotspots_sparse(an.point_counts(pts, spec), spec)
    assert sorted(found[1]) == sorted((r.rank, r.lat, r.lon, r.time_step, r.z) for r in alone.collect())


def test_moments_do_not_overflow(spark):
    # Counts far beyond any real month, to check the sum of squares stays exact.
    counts = spark.createDataFrame([(0, 0, t, 3_000_000_000) for t in range(1, 32)], "cx int, cy int, t int, n bigint")
    m = stats.global_moments(counts).first()
    n = DEFAULT_GRID.total_cells
    total, total_sq = 31 * 3_000_000_000, 31 * 3_000_000_000 ** 2
    assert m.total == total and m.total_sq is None
    assert math.isclose(m.sd, math.sqrt(total_sq / n - (total / n) ** 2), rel_tol=1e-12)
