"""From raw trip text to points: parse, filter, bin.

A point row is ``lon double, lat double, t int``.  Parsing follows the rules of
``hotcube.functions.parsing``; ``on_error`` decides what happens to a row whose
time or position does not parse: ``"drop"`` leaves it out, ``"fail"`` stops the
job at the first such row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.functions.cells import cell_index
from hotcube.functions.parsing import fail_on_null, parse_decimal, parse_timestamp
from hotcube.functions.steps import StepRule, day_of_month
from hotcube.grid import DEFAULT_GRID, GridSpec
from hotcube.sources.trips import PICKUP_LAT, PICKUP_LON, PICKUP_TIME, require_columns

ON_ERROR = ("drop", "fail")


def parse_points(
    trips: DataFrame,
    step: StepRule = day_of_month,
    on_error: str = "drop",
    time_col: str = PICKUP_TIME,
    lon_col: str = PICKUP_LON,
    lat_col: str = PICKUP_LAT,
) -> DataFrame:
    """Parse trip text into ``lon, lat, t``; no position filter.

    ``step`` maps the parsed ``timestamp_ntz`` to the step number (day of month by
    default).  Only the three named columns are read, so a columnar source scans
    nothing else.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")
    require_columns(trips.columns, (time_col, lon_col, lat_col), "trip table")
    ts = parse_timestamp(time_col)
    lon = parse_decimal(lon_col)
    lat = parse_decimal(lat_col)
    if on_error == "fail":
        raw = F.concat_ws(" | ", F.col(time_col), F.col(lon_col), F.col(lat_col))
        ts = fail_on_null(ts, F.concat(F.lit("bad trip row (time): "), raw))
        lon = fail_on_null(lon, F.concat(F.lit("bad trip row (longitude): "), raw))
        lat = fail_on_null(lat, F.concat(F.lit("bad trip row (latitude): "), raw))
    # The parsed values come out of a one-element generator.  Filters written
    # later (envelope, steps, nulls) then test the parsed columns; on a plain
    # projection Catalyst would push each filter below it and repeat the text
    # parsing inside every predicate.
    parsed = trips.select(F.inline(F.array(F.struct(lon.alias("lon"), lat.alias("lat"), ts.alias("_ts")))))
    if on_error == "drop":
        parsed = parsed.where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("_ts").isNotNull())
    return parsed.select("lon", "lat", step(F.col("_ts")).cast("int").alias("t"))


def envelope_filter(points: DataFrame, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Keep points inside the closed study envelope (``lon``/``lat`` as doubles)."""
    return points.where(
        F.col("lon").between(spec.x0, spec.x1) & F.col("lat").between(spec.y0, spec.y1)
    )


def within_steps(points: DataFrame, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Keep points whose step lies in ``1..spec.steps``."""
    return points.where(F.col("t").between(1, spec.steps))


def assign_cell(points: DataFrame, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Add the grid cell ``cx, cy`` of each point; apply after ``envelope_filter``."""
    return points.withColumns(
        {
            "cx": cell_index(F.col("lon"), spec.x0, spec.size, spec.nx),
            "cy": cell_index(F.col("lat"), spec.y0, spec.size, spec.ny),
        }
    )


def make_points(points: DataFrame) -> DataFrame:
    """Point values ``t, point struct<x, y>`` from ``lon, lat, t`` rows."""
    return points.select("t", F.struct(F.col("lon").alias("x"), F.col("lat").alias("y")).alias("point"))


def spatial_range_query(point_values: DataFrame, x1: float, x2: float, y1: float, y2: float) -> DataFrame:
    """Point values inside the closed window ``[x1, x2] x [y1, y2]``."""
    if x1 > x2 or y1 > y2:
        raise ValueError("window corners must satisfy x1 <= x2 and y1 <= y2")
    return point_values.where(F.col("point.x").between(x1, x2) & F.col("point.y").between(y1, y2))


def time_slice(points: DataFrame, step: int) -> DataFrame:
    """The points of one time step."""
    return points.where(F.col("t") == F.lit(step))


def range_count(points: DataFrame) -> DataFrame:
    """One row ``points``: the number of point rows, repeats counted."""
    return points.agg(F.count(F.lit(1)).alias("points"))


def step_counts(spark: SparkSession, points: DataFrame, steps: int) -> DataFrame:
    """Points per step ``t`` for every step ``1..steps``, 0 where there are none."""
    per_step = points.groupBy("t").agg(F.count(F.lit(1)).alias("points"))
    all_steps = spark.range(1, steps + 1, numPartitions=1).select(F.col("id").cast("int").alias("t"))
    return all_steps.join(per_step, "t", "left").select(
        "t", F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points")
    )
