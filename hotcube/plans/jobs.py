"""Table-level jobs: each takes a Spark session and a folder of Parquet tables.

The folder holds ``trips.parquet`` (raw trip rows, all text), and for some jobs
``study_areas.parquet``, ``zones.parquet`` or ``query_windows.parquet``.  Every
job covers the whole input.  Jobs that read an intermediate table more than once
write it as soon as they are called; only bounded values reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.functions.cells import cell_corner
from hotcube.grid import DEFAULT_GRID, GridSpec
from hotcube.operators import cube, points, ranking, stats
from hotcube.plans import analyses
from hotcube.sources.trips import project_trips as _project


def trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/trips.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def area_spec(spark: SparkSession, data_dir: str, area_id: int = 1) -> GridSpec:
    """The grid of one ``study_areas`` row (a one-row lookup in a small reference table)."""
    rows = table(spark, data_dir, "study_areas").where(F.col("area_id") == area_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"study area {area_id} not found exactly once")
    r = rows[0]
    return GridSpec(float(r["x0"]), float(r["x1"]), float(r["y0"]), float(r["y1"]), float(r["cell_size"]), int(r["steps"]))


def pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.trip_points(trips_table(spark, data_dir))


def pickup_counts(spark: SparkSession, data_dir: str, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    return analyses.point_counts(pickup_points(spark, data_dir), spec)


def pickup_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.gi_star_scores(pickup_counts(spark, data_dir))


def pickup_dense_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.dense_scores(spark, pickup_counts(spark, data_dir))


# ---- scans, parsing and points -----------------------------------------------------------


def project_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup time, longitude and latitude text of every trip row."""
    return _project(trips_table(spark, data_dir))


def parse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``lon, lat, t`` of every trip row whose three pickup fields parse."""
    return pickup_points(spark, data_dir)


def make_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``t, point`` values of the parsed pickups."""
    return points.make_points(pickup_points(spark, data_dir))


def envelope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed pickups inside the closed study envelope."""
    return points.envelope_filter(pickup_points(spark, data_dir))


def spatial_range_query(spark: SparkSession, data_dir: str, window: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Point values in a closed window ``(x1, x2, y1, y2)``, the study envelope by default."""
    g = DEFAULT_GRID
    x1, x2, y1, y2 = window or (g.x0, g.x1, g.y0, g.y1)
    return points.spatial_range_query(points.make_points(pickup_points(spark, data_dir)), x1, x2, y1, y2)


def time_slice(spark: SparkSession, data_dir: str, day: int = 15) -> DataFrame:
    """Envelope points of one day of month."""
    return points.time_slice(points.envelope_filter(pickup_points(spark, data_dir)), day)


def assign_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope points with their grid cell."""
    return analyses.grid_points(pickup_points(spark, data_dir)).select("lon", "lat", "t", "cx", "cy")


def range_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pickups inside the study envelope."""
    return points.range_count(points.envelope_filter(pickup_points(spark, data_dir)))


def daily_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope pickups per day of month, every day listed."""
    g = DEFAULT_GRID
    return points.step_counts(spark, points.envelope_filter(pickup_points(spark, data_dir)), g.steps)


# ---- grid and cube -------------------------------------------------------------------------


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every planar cell of study area 1."""
    return cube.grid_cells(spark, area_spec(spark, data_dir))


def grid_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed rectangle and outline ring of every cell of study area 1."""
    from hotcube.operators.spatial_join import grid_rectangles

    return grid_rectangles(spark, area_spec(spark, data_dir))


def space_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cube cell of study area 1."""
    return cube.space_time_cube(spark, area_spec(spark, data_dir))


def neighbour_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """``w`` of every cube cell of study area 1."""
    return stats.neighbour_weights(spark, area_spec(spark, data_dir))


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per cell and day."""
    return pickup_counts(spark, data_dir)


def cell_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """South-west corner and zero-based step of each occupied cell."""
    g = DEFAULT_GRID
    return pickup_counts(spark, data_dir).select(
        "cx",
        "cy",
        "t",
        cell_corner(F.col("cx"), g.x0, g.size).alias("lon"),
        cell_corner(F.col("cy"), g.y0, g.size).alias("lat"),
        (F.col("t") - 1).cast("int").alias("time_step"),
    )


def cell_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-bounds neighbours of each occupied cell."""
    return cube.cell_neighbours(pickup_counts(spark, data_dir))


def neighbourhood_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """3 x 3 x 3 neighbourhood sums of cells with ``s > 0``."""
    return cube.neighbourhood_sum(pickup_counts(spark, data_dir))


def candidate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells within one step of an occupied cell."""
    return cube.candidate_cells(pickup_counts(spark, data_dir))


def candidate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of candidate cells."""
    return cube.candidate_count(pickup_counts(spark, data_dir))


def zero_fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every cube cell, 0 where empty."""
    return cube.zero_fill_counts(cube.space_time_cube(spark, DEFAULT_GRID), pickup_counts(spark, data_dir))


def union_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell counts computed one day at a time and appended.

    The points are first written once as a table partitioned by day (in the
    session's checkpoint folder); each day's slice then reads only its own
    partition, so the slices together scan the points once.
    """
    from hotcube.plans.ingest import write_points_by_step
    from hotcube.session import run_folder

    g = DEFAULT_GRID
    folder = write_points_by_step(analyses.grid_points(pickup_points(spark, data_dir)), run_folder(spark, "day-slices"))
    stored = spark.read.schema("lon double, lat double, cx int, cy int, t int").parquet(folder)
    slices = [cube.cell_counts(stored.where(F.col("t") == d)) for d in range(1, g.steps + 1)]
    return cube.union_slices(slices)


def cell_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each occupied planar cell's month of daily counts as an array."""
    return cube.cell_daily_series(pickup_counts(spark, data_dir), DEFAULT_GRID.steps)


# ---- statistics and ranking ----------------------------------------------------------------


def global_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell total, sums, mean and population deviation over the whole cube."""
    return stats.global_moments(pickup_counts(spark, data_dir))


def gi_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gi* of every candidate cell."""
    return pickup_scores(spark, data_dir)


def dense_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gi* of every cube cell."""
    return pickup_dense_scores(spark, data_dir)


def top_k(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` best-scoring candidate cells."""
    return ranking.top_k(pickup_scores(spark, data_dir), k).select("cx", "cy", "t", "z")


def rank_cells(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Candidate cells ranked from 0, ranks below ``k``."""
    return ranking.rank_cells(pickup_scores(spark, data_dir), k).select("rank", "cx", "cy", "t", "z")


def sort_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored candidate cell with its position in descending score order."""
    scored = pickup_scores(spark, data_dir).where(F.col("z").isNotNull()).select("cx", "cy", "t", "z")
    return ranking.with_global_position(scored, ranking.score_order()).select("position", "cx", "cy", "t", "z")


def significant_cells(spark: SparkSession, data_dir: str, z0: float = 1.96) -> DataFrame:
    """Cube cells whose Gi* reaches ``z0``."""
    return pickup_dense_scores(spark, data_dir).where(F.col("z") >= z0).select("cx", "cy", "t", "z")


def persistent_hotspots(spark: SparkSession, data_dir: str, z0: float = 1.96, min_days: int = 7) -> DataFrame:
    """Planar cells that are hot (``z >= z0``) on at least ``min_days`` days."""
    scores = pickup_dense_scores(spark, data_dir)
    per_cell = scores.groupBy("cx", "cy").agg(
        F.count(F.when(F.col("z") >= z0, 1)).cast("bigint").alias("hot_days"), F.max("z").alias("max_z")
    )
    return per_cell.where(F.col("hot_days") >= min_days)


# ---- end-to-end analyses -------------------------------------------------------------------


def hotspots_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 cells by Gi*, scoring only cells near pickups."""
    return analyses.hotspots_sparse(pickup_counts(spark, data_dir))


def hotspots_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 cells by Gi*, scoring every cube cell."""
    return analyses.hotspots_dense(spark, pickup_counts(spark, data_dir))


def coldspots_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 lowest Gi* cells of the whole cube."""
    return analyses.hotspots_dense(spark, pickup_counts(spark, data_dir), ascending=True)


def hotspots_spatial_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 by Gi* with counts from the closed-rectangle join."""
    return analyses.hotspots_spatial_join(spark, pickup_points(spark, data_dir))


def point_in_rect_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per closed grid rectangle and day."""
    return analyses.rectangle_counts(spark, pickup_points(spark, data_dir))


def daily_join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day (and in total) the non-empty rectangles and matched points of the join."""
    from hotcube.operators.spatial_join import daily_join_totals as totals

    return totals(analyses.rectangle_counts(spark, pickup_points(spark, data_dir)))


def cumulative_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of non-empty rectangle rows, day by day."""
    from hotcube.operators.spatial_join import cumulative_cells as running
    from hotcube.operators.spatial_join import daily_join_totals as totals

    return running(spark, totals(analyses.rectangle_counts(spark, pickup_points(spark, data_dir))), DEFAULT_GRID.steps)


def hotspots_by_study_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse top 50 for every grid in ``study_areas``."""
    return analyses.hotspots_by_area(pickup_points(spark, data_dir), table(spark, data_dir, "study_areas"))


def hotspots_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse top 50 with day of week (Monday = 1) as the step."""
    from hotcube.functions.steps import day_of_week

    spec = DEFAULT_GRID.with_steps(7)
    pts = analyses.trip_points(trips_table(spark, data_dir), step=day_of_week)
    return analyses.hotspots_sparse(analyses.point_counts(pts, spec), spec)


def hotspots_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse top 50 with hour of the month as the step (744 steps)."""
    from hotcube.functions.steps import hour_of_month

    spec = DEFAULT_GRID.with_steps(744)
    pts = analyses.trip_points(trips_table(spark, data_dir), step=hour_of_month)
    return analyses.hotspots_sparse(analyses.point_counts(pts, spec), spec)


def hotspots_by_date(spark: SparkSession, data_dir: str, start: str = "2015-01-01", steps: int = 31) -> DataFrame:
    """Sparse top 50 with calendar dates from ``start`` as steps; other months drop out."""
    from hotcube.functions.steps import days_since

    spec = DEFAULT_GRID.with_steps(steps)
    pts = analyses.trip_points(trips_table(spark, data_dir), step=days_since(start))
    return analyses.hotspots_sparse(analyses.point_counts(pts, spec), spec)


def hotspots_fine_grid(spark: SparkSession, data_dir: str, size: float = 0.0002) -> DataFrame:
    """Sparse top 50 on a grid of side ``size`` (170.5 million cube cells by default)."""
    spec = GridSpec(size=size)
    return analyses.hotspots_sparse(analyses.point_counts(pickup_points(spark, data_dir), spec), spec)


def hotspots_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse top 50 of drop-off places and days."""
    pts = analyses.trip_points(trips_table(spark, data_dir), fields=analyses.DROPOFF_FIELDS)
    return analyses.hotspots_sparse(analyses.point_counts(pts))


def daily_hotspot_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of-day sparse top-10 reports for every day of the month."""
    return analyses.daily_hotspot_reports(pickup_counts(spark, data_dir))


def hotspot_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's pickups that fall into the 50 hottest places of the days before."""
    from hotcube.operators import validation

    return validation.hotspot_backtest(spark, pickup_counts(spark, data_dir))


def autocorrelation_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moran's I of pickups per grid cell for neighbourhoods of 1 to 10 cells."""
    from hotcube.operators import validation

    return validation.autocorrelation_by_distance(spark, pickup_counts(spark, data_dir))


def hotspots_self_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hot and cold places over the month, with a neighbourhood size found from the data and few false finds."""
    from hotcube.operators import planar

    return planar.hotspots_self_tuned(spark, pickup_counts(spark, data_dir))


def hotspot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 boxes in space and time, of any size, with most pickups beyond what their place and their days explain."""
    from hotcube.operators.scan import unusual_boxes

    return unusual_boxes(pickup_counts(spark, data_dir))


def local_moran(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid cell marked as part of a busy area, part of a quiet one, or an exception to its surroundings."""
    from hotcube.operators import scan

    return scan.local_moran(spark, pickup_counts(spark, data_dir))


def cell_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a grid cell's usual number of pickups shifts, with its level before and after."""
    from hotcube.operators.change_points import change_points

    return change_points(pickup_counts(spark, data_dir))


def pickup_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of pickups at each distance below a grid cell's width, compared with an even spread."""
    from hotcube.operators.pair_distances import pair_distances

    return pair_distances(points.envelope_filter(pickup_points(spark, data_dir)))


def adaptive_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups on a grid that is cut finer wherever a rectangle holds more than 100."""
    from hotcube.operators.quadtree import adaptive_counts

    return adaptive_counts(points.envelope_filter(pickup_points(spark, data_dir)))


# ---- ingestion and data quality ------------------------------------------------------------


def trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pickup table (partitioned by day) written and read back; rejects go to quarantine.

    Every run writes a new folder under the checkpoint folder, so an earlier
    result stays readable while and after another input is ingested.
    """
    from hotcube.plans.ingest import ingest_trips, read_typed
    from hotcube.session import run_folder

    root = run_folder(spark, "trip-ingest")
    typed_path, _ = ingest_trips(trips_table(spark, data_dir), f"{root}/pickups", f"{root}/quarantine")
    return read_typed(spark, typed_path)


def trips_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pickup table sorted along a space-filling curve, so that range queries skip most of it."""
    from hotcube.plans.place_table import read_by_place, write_by_place
    from hotcube.session import run_folder

    return read_by_place(spark, write_by_place(trips_table(spark, data_dir), run_folder(spark, "trips-by-place")))


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected trip rows with the reason of their first failing check, written as a table of their own and read back."""
    from hotcube.operators.quality import quarantine
    from hotcube.session import run_folder

    rejected, path = quarantine(trips_table(spark, data_dir)), run_folder(spark, "trip-quarantine")
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def trip_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows per parsing and envelope outcome."""
    from hotcube.operators.quality import parse_outcomes

    return parse_outcomes(trips_table(spark, data_dir))


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows occurring more than once, with their number of copies."""
    from hotcube.operators.quality import duplicate_rows
    from hotcube.sources.trips import TRIP_COLUMNS

    return duplicate_rows(trips_table(spark, data_dir).select(*TRIP_COLUMNS))


# ---- text sinks ------------------------------------------------------------------------------


def sink_hotspot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense top 50 written as ``lat, lon, time_step, z`` lines, then read back."""
    from hotcube.session import run_folder
    from hotcube.sources import text

    path = text.write_short_ranking(hotspots_dense(spark, data_dir), text.hotspot_line(), run_folder(spark, "hotspot-lines"))
    return text.parse_hotspot_lines(text.read_lines_in_order(spark, path))


def sink_hotspot_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse top 50 written as ``(lon,lat,time_step,z)`` lines, then read back."""
    from hotcube.session import run_folder
    from hotcube.sources import text

    path = text.write_short_ranking(hotspots_sparse(spark, data_dir), text.hotspot_tuple(), run_folder(spark, "hotspot-tuples"))
    return text.parse_hotspot_tuples(text.read_lines_in_order(spark, path))


def sink_full_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored candidate cell written best first as tuples, then read back with positions."""
    from hotcube.session import run_folder
    from hotcube.sources import text

    g = DEFAULT_GRID
    scored = pickup_scores(spark, data_dir).where(F.col("z").isNotNull()).select(
        "cx",
        "cy",
        "t",
        "z",
        cell_corner(F.col("cx"), g.x0, g.size).alias("lon"),
        cell_corner(F.col("cy"), g.y0, g.size).alias("lat"),
        (F.col("t") - 1).alias("time_step"),
    )
    path = text.write_sorted_lines(scored, ranking.score_order(), text.hotspot_tuple(), run_folder(spark, "full-ranking"))
    return text.parse_hotspot_tuples(text.read_lines_in_order(spark, path), position="position")


# ---- zones and range queries ---------------------------------------------------------------

# Bucket side (degrees) for joining points to zones.
RECT_BUCKET = 0.01
RECT_ORIGIN = (DEFAULT_GRID.x0, DEFAULT_GRID.y0)


def zone_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed pickups per zone and day by closed point-in-rectangle test (overlaps count in each)."""
    from hotcube.operators.spatial_join import count_points_in_rects, xy_points

    zones = table(spark, data_dir, "zones").select("zone_id", "x1", "y1", "x2", "y2")
    pts = xy_points(pickup_points(spark, data_dir))
    return count_points_in_rects(pts, zones, ("zone_id",), RECT_ORIGIN, RECT_BUCKET).select("zone_id", "t", "n")


def zone_daily_top(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per day, the ``k`` zones with the most pickups (ties by zone id), ranked from 1."""
    from hotcube.functions.parsing import strip_blank

    counts = zone_point_counts(spark, data_dir)
    top = ranking.rank_within(counts, ("t",), k, start=1, order=[F.col("n").desc(), F.col("zone_id").asc()])
    names = table(spark, data_dir, "zones").select("zone_id", strip_blank("zone_name").alias("zone_name"))
    return top.join(names, "zone_id", "left").select("t", "rank", "zone_id", "zone_name", "n")


def zone_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gi* of every named zone and day, zones being neighbours where their rectangles touch."""
    from hotcube.functions.parsing import strip_blank
    from hotcube.operators import zones

    named = table(spark, data_dir, "zones").withColumn("zone_name", strip_blank("zone_name"))
    return zones.zone_hotspots(zone_point_counts(spark, data_dir), named, DEFAULT_GRID.steps)


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips from each named zone to each named zone."""
    from hotcube.operators import zones

    return zones.zone_flows(trips_table(spark, data_dir), table(spark, data_dir, "zones"))


def zone_circulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of taxis in each zone in the long run if each next trip starts where the last one ended."""
    from hotcube.operators import zones

    return zones.zone_circulation(zone_flows(spark, data_dir))


def window_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per query window and requested day (null day: any day); 0 when none match."""
    return _window_counts(spark, data_dir, "query_windows")


def window_range_counts_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per window and requested day, for windows that reach far beyond the study area."""
    return _window_counts(spark, data_dir, "wide_windows")


def _window_counts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    from hotcube.operators.spatial_join import xy_points
    from hotcube.operators.window_counts import count_in_windows

    windows = table(spark, data_dir, name)
    return _per_window(windows, count_in_windows(xy_points(pickup_points(spark, data_dir)), _daily(windows)))


def _daily(windows: DataFrame) -> DataFrame:
    """Windows once per day ``t`` they ask for; those without a day ask for each, so that all can be joined by day."""
    days = F.when(F.col("day").isNull(), F.sequence(F.lit(1), F.lit(31))).otherwise(F.array("day"))
    return windows.select("window_id", "x1", "y1", "x2", "y2", F.explode(days).alias("t"))


def _per_window(windows: DataFrame, matched: DataFrame) -> DataFrame:
    """``window_id, points`` of every window, 0 where nothing matched."""
    per_window = matched.groupBy("window_id").agg(F.sum("n").alias("points"))
    return windows.select("window_id").join(per_window, "window_id", "left").select(
        "window_id", F.coalesce("points", F.lit(0)).cast("bigint").alias("points")
    )


# ---- clusters, trends, forecasts and sketches -----------------------------------------------


def hotspot_clusters(spark: SparkSession, data_dir: str, z0: float = 2.58) -> DataFrame:
    """Connected space-time clusters of cube cells with ``z >= z0``."""
    from hotcube.operators.clusters import connected_clusters

    hot = pickup_dense_scores(spark, data_dir).where(F.col("z") >= z0).select("cx", "cy", "t")
    return connected_clusters(hot)


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup hubs of any shape: density clusters of the positions inside the study envelope, all days together."""
    from hotcube.operators.density import density_clusters

    return density_clusters(points.envelope_filter(pickup_points(spark, data_dir)))


def emerging_hotspot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Kendall trend of each occupied planar cell's daily Gi* over the month."""
    from hotcube.operators.trends import mann_kendall
    from hotcube.session import materialize

    counts = materialize(pickup_counts(spark, data_dir))
    occupied = counts.select("cx", "cy").distinct()
    scores = stats.dense_scores(spark, counts).join(occupied, ["cx", "cy"], "left_semi")
    return mann_kendall(scores)


def cell_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pickups per cell for days 25..31, learned from days 1..24."""
    from hotcube.operators.trends import weekly_median_forecast

    return weekly_median_forecast(pickup_counts(spark, data_dir), train_steps=24, horizon_end=DEFAULT_GRID.steps)


def approx_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of occupied cube cells (HyperLogLog++)."""
    from hotcube.operators.sketches import approx_distinct_cells as estimate

    return estimate(analyses.grid_points(pickup_points(spark, data_dir)))


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of pickups per occupied cell."""
    from hotcube.operators.sketches import approx_count_quantiles as quantiles

    return quantiles(pickup_counts(spark, data_dir))


def approx_heavy_cells(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    """Cells holding at least about ``phi`` of the envelope pickups (Misra-Gries)."""
    from hotcube.operators.sketches import approx_heavy_cells as heavy

    return heavy(analyses.grid_points(pickup_points(spark, data_dir)), phi)


def hotspots_sampled(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Sparse Gi* top 50 estimated from a Bernoulli sample of the trip rows.

    Gi* is unchanged when every count is scaled by the same factor, so the
    sample's scores estimate the full table's without rescaling.
    """
    sample = trips_table(spark, data_dir).sample(fraction=fraction, seed=seed)
    return analyses.hotspots_sparse(analyses.point_counts(analyses.trip_points(sample)))


def hotspot_cluster_summary(spark: SparkSession, data_dir: str, z0: float = 2.58) -> DataFrame:
    """Per connected cluster of hot cells: size, first and last day, peak cell and score, pickups inside."""
    from hotcube.operators.clusters import cluster_summary, connected_clusters
    from hotcube.session import materialize

    counts = materialize(pickup_counts(spark, data_dir))
    scores = materialize(stats.dense_scores(spark, counts).where(F.col("z") >= z0).select("cx", "cy", "t", "z"))
    return cluster_summary(connected_clusters(scores.select("cx", "cy", "t")), scores, counts)


def hotspots_sparse_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse top 50 computed from the typed pickup table that ``trip_ingest`` writes.

    The typed table is built from the trips with Spark (parsed once, partitioned
    by day); the analysis then reads doubles, with the envelope filter pushed
    into the Parquet scan.  The result equals ``hotspots_sparse``.
    """
    from hotcube.plans.ingest import ingest_trips, typed_points
    from hotcube.session import run_folder

    root = run_folder(spark, "ingested")
    typed, _ = ingest_trips(trips_table(spark, data_dir), f"{root}/pickups", f"{root}/quarantine")
    return analyses.hotspots_sparse(analyses.point_counts(typed_points(spark, typed)))
