"""The command-line analyses on a small CSV folder built by the test (made-up trip rows)."""

import math
import os

import pytest

from hotcube.grid import GridSpec
from hotcube.plans import analyses
from hotcube.plans.programs import run_dense, run_sparse, run_spatial_join
from hotcube.sources.trips import read_trip_csv

HEADER = "vendor_id,pickup_longitude,tpep_pickup_datetime,extra,pickup_latitude"
LINES = [
    "1,-73.985,2015-01-15 10:00:00,0,40.755",
    "1,-73.985,2015-01-15 10:00:00,0,40.755",
    "2,-73.975,2015-01-16 11:00:00,0,40.755",
    "2,-74.23,2015-01-02 08:00:00,0,40.51",
    "1,-74.25,2015-01-01 00:00:00,0,40.5",
]
BAD = "1,x,2015-01-15 10:00:00,0,40.755"


def write_csv(folder, lines):
    os.makedirs(folder)
    with open(os.path.join(folder, "part-1.csv"), "w") as f:
        f.write("\n".join([HEADER] + lines) + "\n")
    return folder


def read_lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            out += open(os.path.join(folder, name)).read().splitlines()
    return out


def test_sparse_program(spark, scratch_dir):
    src = write_csv(os.path.join(scratch_dir, "in"), LINES + [BAD])
    report = run_sparse(spark, src, os.path.join(scratch_dir, "out"), on_error="drop")
    assert report["rows_read"] == 6 and report["rows_dropped"] == 1
    ranking = read_lines(os.path.join(scratch_dir, "out", "ranking"))
    top = read_lines(os.path.join(scratch_dir, "out", "top"))
    assert len(ranking) == report["scored_cells"] and len(top) == min(50, len(ranking))
    zs = [float(line.strip("()").split(",")[3]) for line in ranking]
    assert zs == sorted(zs, reverse=True)
    assert top == ranking[: len(top)]


def test_strict_mode_stops_at_bad_row(spark, scratch_dir):
    src = write_csv(os.path.join(scratch_dir, "in"), LINES + [BAD])
    with pytest.raises(Exception, match="bad trip row"):
        run_sparse(spark, src, os.path.join(scratch_dir, "out"), on_error="fail")


def test_dense_program_reports_moments(spark, scratch_dir):
    src = write_csv(os.path.join(scratch_dir, "in"), LINES)
    report = run_dense(spark, src, os.path.join(scratch_dir, "out"), on_error="fail")
    assert report["rows_dropped"] == 0
    assert math.isclose(report["mean"], 5 / 68200, rel_tol=1e-12)
    top = read_lines(os.path.join(scratch_dir, "out", "top"))
    assert len(top) == 50 and all(len(line.split(", ")) == 4 for line in top)


def test_spatial_join_program(spark, scratch_dir):
    src = write_csv(os.path.join(scratch_dir, "in"), LINES)
    top, report = run_spatial_join(spark, src, on_error="fail")
    assert report["points_in_envelope"] == 5
    totals = {t: (cells, matches) for t, cells, matches in report["per_day"]}
    # -74.23 lies on a grid line in floating point terms, so it can touch two rectangles.
    assert totals[None][1] >= 5 and len(top) == 50


def test_many_csv_files_are_read_by_their_own_headers(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "many [1]")
    os.makedirs(folder)
    names = ["trips[0].csv", "a b.csv", "50%25.csv", "{x}.csv", "ü*.csv", *(f"{i}.csv" for i in range(40))]
    for i, name in enumerate(names):
        columns = ["tpep_pickup_datetime", "pickup_longitude", "pickup_latitude", f"extra{i % 3}"]
        columns = columns[i % 4 :] + columns[: i % 4]
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n" * (i % 2) + ",".join(columns) + "\n" + ",".join(f" {c} {i}" for c in columns) + "\n")
    open(os.path.join(folder, "empty.csv"), "w").close()
    spark.sparkContext.setJobGroup("csv", "jobs of the headers")
    rows = read_trip_csv(spark, os.path.join(scratch_dir, "many ?1?"))
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("csv"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(tuple, rows.collect())) == sorted((f" tpep_pickup_datetime {i}", f" pickup_longitude {i}", f" pickup_latitude {i}") for i in range(len(names)))
    assert jobs < len(names)  # they depend on the 12 different headers alone
    with pytest.raises(ValueError, match="pickup_latitude"):
        with open(os.path.join(folder, "short.csv"), "w") as f:
            f.write("tpep_pickup_datetime,pickup_longitude\n1,2\n")
        read_trip_csv(spark, os.path.join(scratch_dir, "many ?1?"))


def test_point_on_a_shared_edge_counts_on_both_sides(spark):
    # A 4 x 1 grid of unit cells with one step: points at 0.5, on the edge 1.0 and at 2.5.
    spec = GridSpec(x0=0.0, x1=4.0, y0=0.0, y1=1.0, size=1.0, steps=1)
    points = spark.createDataFrame([(0.5, 0.5, 1), (1.0, 0.5, 1), (2.5, 0.5, 1)], "lon double, lat double, t int")
    counts = {r.cx: r.n for r in analyses.rectangle_counts(spark, points, spec).collect()}
    assert counts == {0: 2, 1: 1, 2: 1}
    # The mean is 1 and the deviation sqrt(6/4 - 1); each cell has its sum s and w neighbours, itself included.
    scores = {r.lon: (r["rank"], r.z) for r in analyses.hotspots_spatial_join(spark, points, spec).collect()}
    for lon, rank, s, w in ((0.0, 1, 3, 2), (1.0, 0, 4, 3), (2.0, 3, 2, 3), (3.0, 2, 1, 2)):
        z = (s - w) / (math.sqrt(0.5) * math.sqrt((4 * w - w * w) / 3))
        assert scores[lon][0] == rank and math.isclose(scores[lon][1], z, rel_tol=1e-12)
