"""Self-tuned hot spots, the table laid out by place, and long-run zone shares against plain computations."""

import glob
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from hotcube.grid import GridSpec
from hotcube.operators import planar, points, zones
from hotcube.operators.validation import autocorrelation_by_distance
from hotcube.plans import analyses, place_table
from tests.conftest import trip_rows

SMALL = GridSpec(x0=0.0, x1=12.0, y0=0.0, y1=9.0, size=1.0, steps=2)


def plain_scores(x, reach):
    """Gi* of every cell of a two-dimensional array."""
    n, m = x.size, x.mean()
    sd, z = math.sqrt((x**2).mean() - m * m), {}
    for i, j in np.ndindex(*x.shape):
        near = x[max(0, i - reach) : i + reach + 1, max(0, j - reach) : j + reach + 1]
        z[i, j] = (near.sum() - m * near.size) / (sd * math.sqrt((n * near.size - near.size**2) / (n - 1)))
    return z


def test_self_tuned_hotspots_equal_a_plain_search(spark):
    rng = np.random.default_rng(5)
    x = rng.poisson(3, (SMALL.nx, SMALL.ny))
    x[2:5, 2:5] += 40
    rows = [(i, j, t, int(x[i, j]) // 2 + (t == 2) * (int(x[i, j]) % 2)) for i, j in np.ndindex(*x.shape) for t in (1, 2)]
    counts = spark.createDataFrame([r for r in rows if r[3]], "cx int, cy int, t int, n long")
    r = max(autocorrelation_by_distance(spark, counts, SMALL).where("z is not null").collect(), key=lambda row: (row.z, -row.r)).r
    z = plain_scores(x.astype(float), r)
    p = {cell: math.erfc(abs(v) / math.sqrt(2)) for cell, v in z.items()}
    limit = max((v for v in p.values() if v <= 0.05 * sum(o <= v for o in p.values()) / len(p)), default=-1.0)
    want = sorted(((-round(z[c], 9), c) for c in z if p[c] <= limit))
    got = planar.hotspots_self_tuned(spark, counts, SMALL).orderBy("rank").collect()
    assert want and [(-round(g.z, 9), (int(g.lon), int(g.lat))) for g in got] == want
    assert {g.r for g in got} == {r} and all((g.z > 0) == (g.kind == "hot") for g in got)
    assert [g["rank"] for g in got] == list(range(len(want)))


@pytest.mark.parametrize("rows", [[], [(i, j, 1, 4) for i in range(12) for j in range(9)]], ids=["empty", "all equal"])
def test_nothing_stands_out(spark, rows):
    assert planar.hotspots_self_tuned(spark, spark.createDataFrame(rows, "cx int, cy int, t int, n long"), SMALL).count() == 0


def curve_number(lon, lat):
    steps = [min(max(math.floor(v * 1048576), 0), 1048575) for v in ((lon + 180) / 360, (lat + 90) / 180)]
    return sum((steps[axis] >> bit & 1) << (2 * bit + axis) for bit in range(20) for axis in (0, 1))


def test_table_by_place_skips_what_a_window_does_not_touch(spark, scratch_dir):
    rng = np.random.default_rng(1)
    spots = [(float(a), float(b)) for a, b in zip(rng.uniform(-74.2, -73.8, 2000), rng.uniform(40.5, 40.9, 2000))]
    spots += [(-73.95, 40.75)] * 1000 + [(0.0, 0.0), (200.0, -95.0), (-180.0, 90.0)]
    trips = trip_rows(spark, [("2015-01-15 10:00:00", str(a), str(b)) for a, b in spots] + [("bad", "1", "1"), (None, None, None)])
    path = os.path.join(scratch_dir, "places")
    for _ in range(2):
        place_table.write_by_place(trips, path)
    table = place_table.read_by_place(spark, path)
    rows = table.collect()
    assert sorted((r.pickup_longitude, r.pickup_latitude) for r in rows) == sorted(spots)
    assert all(r.place == curve_number(r.pickup_longitude, r.pickup_latitude) for r in rows)
    files = [[r.place for r in rows if r.file == f] for f in range(max(r.file for r in rows) + 1)]
    assert all(files) and max(map(len, files)) <= len(rows) / 4
    assert all(max(a) <= min(b) for a, b in zip(files, files[1:]))

    window = (-74.1, -74.05, 40.6, 40.65)
    found = points.spatial_range_query(points.make_points(place_table.place_points(table)), *window)
    want = points.spatial_range_query(points.make_points(analyses.trip_points(trips)), *window)
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect())) != []
    assert "PushedFilters: [IsNotNull(pickup_longitude)" in found._jdf.queryExecution().executedPlan().toString()
    touched = 0
    for name in glob.glob(f"{path}/file=*/*.parquet"):
        group = pq.ParquetFile(name).metadata.row_group(0)
        lon, lat = (group.column(c).statistics for c in (1, 2))
        touched += lon.min <= window[1] and lon.max >= window[0] and lat.min <= window[3] and lat.max >= window[2]
    assert 0 < touched <= len(files) / 2


def test_long_run_shares_solve_their_equation(spark):
    # Zone 4 is only an end, zone 5 only a start, zones 6 and 7 exchange trips with each other alone.
    flows = [(1, 2, 5), (2, 1, 1), (2, 3, 4), (3, 1, 2), (3, 3, 7), (1, 4, 1), (5, 1, 3), (6, 7, 2), (7, 6, 9)]
    f = np.zeros((7, 7))
    for a, b, n in flows:
        f[a - 1, b - 1] = n
    out, share = f.sum(1), f.sum(1) / f.sum()
    step = np.where(out[:, None] > 0, f / np.maximum(out, 1)[:, None], share)
    want = np.linalg.solve(np.eye(7) - 0.85 * step.T, 0.15 * share)
    got = zones.zone_circulation(spark.createDataFrame(flows, "from_zone long, to_zone long, trips long")).orderBy("zone_id").collect()
    assert [r.zone_id for r in got] == list(range(1, 8))
    np.testing.assert_allclose([r.pickup_share for r in got], share)
    np.testing.assert_allclose([r.long_run_share for r in got], want, rtol=1e-4)


def test_no_flows_give_no_shares(spark):
    assert zones.zone_circulation(spark.createDataFrame([], "from_zone long, to_zone long, trips long")).count() == 0
