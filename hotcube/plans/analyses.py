"""Hot-spot analyses: points -> counts -> Gi* -> ranked cells.

The trip table is scanned once: the cell counts (no larger than the occupied
cells) are checkpointed to the session's checkpoint folder and feed both the
neighbourhood sums and the global moments.  Only the ranked rows leave the
cluster.

* sparse: scores only cells within one step of an occupied cell (every other
  cell has ``s = 0`` and a negative score), so its cost follows the data, not
  the grid; this is the default for fine grids.
* dense: scores every cube cell, so empty cells can enter the ranking when
  fewer than ``k`` cells score at or above zero.
* spatial join: counts come from testing points against the closed grid
  rectangles, so a point on a shared edge counts in every rectangle it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotcube.functions.cells import cell_index
from hotcube.functions.steps import StepRule, day_of_month
from hotcube.grid import DEFAULT_GRID, GridColumns, GridSpec, attach_grid
from hotcube.operators.cube import CELL, cell_counts
from hotcube.operators.points import assign_cell, envelope_filter, parse_points, within_steps
from hotcube.operators.ranking import HOTSPOT_COLUMNS, rank_cells, rank_within, to_hotspots
from hotcube.operators.spatial_join import grid_rect_counts
from hotcube.operators.stats import dense_scores, gi_star_scores, squared
from hotcube.session import materialize
from hotcube.sources.trips import DROPOFF_LAT, DROPOFF_LON, DROPOFF_TIME, PICKUP_LAT, PICKUP_LON, PICKUP_TIME

PICKUP_FIELDS = (PICKUP_TIME, PICKUP_LON, PICKUP_LAT)
DROPOFF_FIELDS = (DROPOFF_TIME, DROPOFF_LON, DROPOFF_LAT)


def trip_points(trips: DataFrame, step: StepRule = day_of_month, on_error: str = "drop", fields=PICKUP_FIELDS) -> DataFrame:
    """Parsed ``lon, lat, t`` of each trip row (pickups by default, or drop-offs)."""
    time_col, lon_col, lat_col = fields
    return parse_points(trips, step=step, on_error=on_error, time_col=time_col, lon_col=lon_col, lat_col=lat_col)


def grid_points(points: DataFrame, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Points inside the envelope and the step range, with their cell ``cx, cy``."""
    return assign_cell(within_steps(envelope_filter(points, spec), spec), spec)


def point_counts(points: DataFrame, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Cell counts ``cx, cy, t, n`` of parsed points on a grid."""
    return cell_counts(grid_points(points, spec))


def hotspots_sparse(counts: DataFrame, spec: GridSpec = DEFAULT_GRID, k: int = 50) -> DataFrame:
    """Top ``k`` by Gi* among cells near data: ``rank, lat, lon, time_step, z``."""
    return to_hotspots(rank_cells(gi_star_scores(counts, spec), k), spec)


def hotspots_dense(spark: SparkSession, counts: DataFrame, spec: GridSpec = DEFAULT_GRID, k: int = 50, ascending: bool = False) -> DataFrame:
    """Top ``k`` by Gi* over every cube cell (``ascending`` gives the cold spots)."""
    return to_hotspots(rank_cells(dense_scores(spark, counts, spec), k, ascending), spec)


def rectangle_counts(spark: SparkSession, points: DataFrame, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Points per closed grid rectangle and step: ``cx, cy, t, n`` for ``n > 0``.

    Points outside the grid's extent cannot match any rectangle and are dropped
    first; a point on a shared edge counts in every rectangle touching it.
    """
    pts = within_steps(envelope_filter(points, spec), spec)
    return grid_rect_counts(pts, spec)


def hotspots_spatial_join(spark: SparkSession, points: DataFrame, spec: GridSpec = DEFAULT_GRID, k: int = 50) -> DataFrame:
    """Top ``k`` by Gi* over every cube cell, with counts from the rectangle join."""
    return hotspots_dense(spark, rectangle_counts(spark, points, spec), spec, k)


# ---- many grids in one job ---------------------------------------------------------------

def area_grids(areas: DataFrame) -> DataFrame:
    """Study areas with their derived shape: ``nx, ny`` (ceil of the double quotient) and ``n_cells``."""
    nx = F.greatest(F.ceil((F.col("x1") - F.col("x0")) / F.col("cell_size")), F.lit(1)).cast("int")
    ny = F.greatest(F.ceil((F.col("y1") - F.col("y0")) / F.col("cell_size")), F.lit(1)).cast("int")
    return areas.select("area_id", "x0", "x1", "y0", "y1", "cell_size", F.col("steps").cast("int").alias("steps")).withColumns(
        {"nx": nx, "ny": ny}
    ).withColumn("n_cells", F.col("nx").cast("bigint") * F.col("ny") * F.col("steps"))


def area_points(points: DataFrame, grids: DataFrame) -> DataFrame:
    """Each point once per study area containing it, with that area's grid columns.

    The areas are rectangles that points join by bucket; see ``points_in_rects``.
    """
    from hotcube.operators.spatial_join import points_in_rects

    fields = ("area_id", "x0", "x1", "y0", "y1", "cell_size", "steps", "nx", "ny", "n_cells")
    rects = grids.select(*fields, F.col("x0").alias("_x1"), F.col("y0").alias("_y1"), F.col("x1").alias("_x2"), F.col("y1").alias("_y2"))
    matched = points_in_rects(points, rects)
    return matched.where(F.col("t") <= F.col("steps")).select("lon", "lat", "t", *fields)


def hotspots_by_area(points: DataFrame, areas: DataFrame, k: int = 50) -> DataFrame:
    """The sparse top ``k`` per study area: ``area_id, rank, lat, lon, time_step, z``.

    Only ``area_id`` travels with the cells through the shuffles; the grid
    columns of the area table are joined back where the bounds, moments and corners need them.
    """
    grids = area_grids(areas)
    g = GridColumns(grids=grids)
    pts = area_points(points, grids)
    cells = pts.select(
        "area_id",
        cell_index(F.col("lon"), F.col("x0"), F.col("cell_size"), F.col("nx")).alias("cx"),
        cell_index(F.col("lat"), F.col("y0"), F.col("cell_size"), F.col("ny")).alias("cy"),
        "t",
    )
    counts = cell_counts(cells, by=g.carry)
    scores = gi_star_scores(counts, g)
    ranked = attach_grid(rank_within(scores, ("area_id",), k), g)
    return ranked.select(
        "area_id",
        "rank",
        (F.col("cy") * F.col("cell_size") + F.col("y0")).alias("lat"),
        (F.col("cx") * F.col("cell_size") + F.col("x0")).alias("lon"),
        (F.col("t") - 1).cast("int").alias("time_step"),
        "z",
    )


# ---- as-of-day reports ---------------------------------------------------------------------


def daily_hotspot_reports(counts: DataFrame, spec: GridSpec = DEFAULT_GRID, k: int = 10) -> DataFrame:
    """For each day ``d``: the sparse top ``k`` using only steps ``1..d`` (``T = d``).

    One pass serves all days.  Each occupied cell sends its count to its
    neighbours tagged with the step offset, so a receiver knows how much of its
    sum came from the step after it.  For report ``d``, a cell at ``t < d`` keeps
    its full sum, and a cell at ``t = d`` drops the part from ``d + 1``; weights
    use ``T = d``.  Moments per ``d`` are running sums of per-step totals.  Each
    scored cell appears in the reports ``d >= t``, at most ``steps`` times.
    """
    from hotcube.functions.cells import gi_star, neighbour_weight
    from hotcube.operators.cube import cell_neighbours

    steps = spec.steps
    counts = materialize(counts)
    sent = cell_neighbours(counts, spec, keep=("n",)).select(
        F.col("ncx").alias("cx"), F.col("ncy").alias("cy"), F.col("nt").alias("t"), (F.col("t") - F.col("nt")).alias("dt"), "n"
    )
    sums = sent.groupBy(*CELL).agg(
        F.sum("n").cast("bigint").alias("s_all"),
        F.coalesce(F.sum(F.when(F.col("dt") == 1, F.col("n"))), F.lit(0)).cast("bigint").alias("s_next"),
    )
    per_step = counts.groupBy(F.col("t").alias("as_of")).agg(
        F.sum("n").alias("tot"), F.sum(squared(F.col("n"))).alias("tot_sq")
    )
    days = counts.sparkSession.range(1, steps + 1, numPartitions=1).select(F.col("id").cast("int").alias("as_of"))
    running = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    moments = (
        days.join(per_step, "as_of", "left")
        .select(
            "as_of",
            F.sum(F.coalesce("tot", F.lit(0))).over(running).cast("bigint").alias("total"),
            F.sum(F.coalesce("tot_sq", F.lit(0))).over(running).alias("total_sq"),
        )
        .withColumn("cells", F.lit(spec.cells).cast("bigint") * F.col("as_of"))
        .withColumn("m", F.col("total") / F.col("cells"))
        .withColumn("sd", F.sqrt(F.greatest(F.col("total_sq").cast("double") / F.col("cells") - F.col("m") * F.col("m"), F.lit(0.0))))
    )
    reports = sums.withColumn("as_of", F.explode(F.sequence(F.col("t"), F.lit(steps))))
    s = F.when(F.col("t") == F.col("as_of"), F.col("s_all") - F.col("s_next")).otherwise(F.col("s_all"))
    scored = (
        reports.withColumn("s", s)
        .where(F.col("s") > 0)
        .join(F.broadcast(moments.select("as_of", "cells", "m", "sd")), "as_of")
        .withColumn("w", neighbour_weight(F.col("cx"), F.col("cy"), F.col("t"), spec.nx, spec.ny, F.col("as_of")))
        .withColumn("z", gi_star(F.col("s"), F.col("w"), F.col("m"), F.col("sd"), F.col("cells")))
    )
    ranked = rank_within(scored, ("as_of",), k)
    return to_hotspots(ranked, spec, extra=("as_of",))


__all__ = [
    "HOTSPOT_COLUMNS",
    "trip_points",
    "grid_points",
    "point_counts",
    "hotspots_sparse",
    "hotspots_dense",
    "rectangle_counts",
    "hotspots_spatial_join",
    "hotspots_by_area",
    "daily_hotspot_reports",
]
