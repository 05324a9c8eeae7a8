"""Command-line analyses over a folder of trip CSV files.

Each program reads the trip files (columns found by header name), parses them
in ``fail`` mode (the first bad row stops the job) or ``drop`` mode (bad rows
are left out and counted), runs one analysis and writes or returns its result.
Row counts are gathered with ``DataFrame.observe`` during the same pass that
computes the cell counts, so reporting them costs no extra scan.
"""

from __future__ import annotations

import argparse
import json
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hotcube.functions.cells import cell_corner
from hotcube.grid import DEFAULT_GRID, GridSpec
from hotcube.operators import points as point_ops
from hotcube.operators import ranking, stats
from hotcube.operators.spatial_join import daily_join_totals
from hotcube.plans import analyses
from hotcube.session import materialize
from hotcube.sources import text
from hotcube.sources.trips import read_trip_csv


def _observed_points(trips: DataFrame, on_error: str) -> tuple[DataFrame, Observation, Observation]:
    read = Observation("rows_read")
    parsed = Observation("rows_parsed")
    pts = analyses.trip_points(trips.observe(read, F.count(F.lit(1)).alias("rows")), on_error=on_error)
    return pts.observe(parsed, F.count(F.lit(1)).alias("rows")), read, parsed


def _row_counts(read: Observation, parsed: Observation) -> dict[str, int]:
    rows = int(read.get["rows"])
    kept = int(parsed.get["rows"])
    return {"rows_read": rows, "rows_parsed": kept, "rows_dropped": rows - kept}


def _located(scores: DataFrame, spec: GridSpec) -> DataFrame:
    return scores.withColumns(
        {
            "lon": cell_corner(F.col("cx"), spec.x0, spec.size),
            "lat": cell_corner(F.col("cy"), spec.y0, spec.size),
            "time_step": (F.col("t") - 1).cast("int"),
        }
    )


def run_sparse(spark: SparkSession, input_path: str, output_dir: str, on_error: str = "fail", spec: GridSpec = DEFAULT_GRID, k: int = 50) -> dict[str, Any]:
    """Score cells near data; write the full ranking and the top ``k`` as ``(lon,lat,time_step,z)`` lines."""
    pts, read, parsed = _observed_points(read_trip_csv(spark, input_path), on_error)
    counts = materialize(analyses.point_counts(pts, spec))
    report = _row_counts(read, parsed)
    scores = materialize(stats.gi_star_scores(counts, spec).where(F.col("z").isNotNull()))
    report["scored_cells"] = scores.count()
    located = _located(scores, spec)
    text.write_sorted_lines(located, ranking.score_order(), text.hotspot_tuple(), f"{output_dir}/ranking")
    top = ranking.to_hotspots(ranking.rank_cells(scores, k), spec)
    text.write_short_ranking(top, text.hotspot_tuple(), f"{output_dir}/top")
    return report


def run_dense(spark: SparkSession, input_path: str, output_dir: str, on_error: str = "fail", spec: GridSpec = DEFAULT_GRID, k: int = 50) -> dict[str, Any]:
    """Score every cube cell; write the top ``k`` as ``lat, lon, time_step, z`` lines; report the moments."""
    pts, read, parsed = _observed_points(read_trip_csv(spark, input_path), on_error)
    counts = materialize(analyses.point_counts(pts, spec))
    report = _row_counts(read, parsed)
    moments = stats.global_moments(counts, spec).first()
    report.update(mean=moments["m"], standard_deviation=moments["sd"])
    top = analyses.hotspots_dense(spark, counts, spec, k)
    text.write_short_ranking(top, text.hotspot_line(), f"{output_dir}/top")
    return report


def run_spatial_join(spark: SparkSession, input_path: str, on_error: str = "fail", spec: GridSpec = DEFAULT_GRID, k: int = 50) -> tuple[list, dict[str, Any]]:
    """Counts from the closed-rectangle join; returns the top ``k`` rows and a report (no file)."""
    pts = materialize(analyses.trip_points(read_trip_csv(spark, input_path), on_error=on_error))
    in_envelope = point_ops.range_count(point_ops.envelope_filter(pts, spec)).first()["points"]
    rect_counts = materialize(analyses.rectangle_counts(spark, pts, spec))
    per_day = [(r["t"], r["cells"], r["matches"]) for r in daily_join_totals(rect_counts).orderBy(F.col("t").asc_nulls_last()).collect()]
    top = analyses.hotspots_dense(spark, rect_counts, spec, k).orderBy("rank").collect()
    return top, {"points_in_envelope": in_envelope, "per_day": per_day}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hotcube", description="Gi* hot-spot analysis of trip CSV files")
    parser.add_argument("analysis", choices=("sparse", "dense", "spatial-join"))
    parser.add_argument("input", help="folder or file of header CSV trip data")
    parser.add_argument("output", nargs="?", help="output folder (sparse and dense)")
    parser.add_argument("--on-error", choices=("fail", "drop"), default="fail")
    parser.add_argument("--cell-size", type=float, default=DEFAULT_GRID.size)
    parser.add_argument("--top", type=int, default=50)
    args = parser.parse_args(argv)
    spec = GridSpec(size=args.cell_size)
    spark = SparkSession.builder.appName(f"hotcube-{args.analysis}").getOrCreate()
    if args.analysis == "spatial-join":
        top, report = run_spatial_join(spark, args.input, args.on_error, spec, args.top)
        for r in top:
            print(f"{r['lat']}, {r['lon']}, {r['time_step']}, {r['z']}")
    else:
        if not args.output:
            parser.error("an output folder is required")
        run = run_sparse if args.analysis == "sparse" else run_dense
        report = run(spark, args.input, args.output, args.on_error, spec, args.top)
    print(json.dumps(report, default=str))


if __name__ == "__main__":
    main()
