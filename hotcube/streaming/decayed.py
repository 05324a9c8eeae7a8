"""Current hot spots of a stream in which a pickup counts less the older it is.

A pickup's weight halves every day.  Weights relative to the latest pickup would
all change whenever a newer one arrives.  The running state therefore holds, for
every cell and calendar day, the sum of weights relative to the start of that day.
Such sums never change with time and may be added up in any order, so late pickups
count like others.  The few powers of one half between the days and the latest
pickup are applied when the hot spots are read off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hotcube.functions.cells import cell_corner
from hotcube.grid import DEFAULT_GRID, GridSpec
from hotcube.operators.planar import planar_scores
from hotcube.operators.points import assign_cell, envelope_filter
from hotcube.plans.ingest import typed_pickups
from hotcube.streaming.counts import latest_rows, start_running, write_latest

DAY_SECONDS = 86_400
WEIGHT_SCHEMA = "cx int, cy int, t int, weight double, last bigint"
HOTSPOT_SCHEMA = "rank int, lat double, lon double, weight double, z double"


def daily_weights(trips: DataFrame, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """``cx, cy, t, weight, last`` per cell and day: days and seconds since 1970, weights relative to the day's start."""
    pickups = typed_pickups(trips).select("pickup_ts", F.col("pickup_longitude").alias("lon"), F.col("pickup_latitude").alias("lat"))
    time = F.col("pickup_ts")
    second = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    cells = assign_cell(envelope_filter(pickups, spec), spec).select("cx", "cy", F.unix_date(F.to_date(time)).alias("t"), second.alias("second"))
    last = F.col("t").cast("bigint") * DAY_SECONDS + F.max("second")
    return cells.groupBy("cx", "cy", "t").agg(F.sum(F.pow(F.lit(2.0), F.col("second") / DAY_SECONDS)).alias("weight"), last.alias("last"))


def decayed_hotspots(spark: SparkSession, weights: DataFrame, spec: GridSpec = DEFAULT_GRID, k: int = 50) -> DataFrame:
    """The ``k`` hottest places at the time of the latest pickup: ``rank, lat, lon, weight, z``.

    Scores equal to 6 decimals tie.  No rows without pickups.
    """
    age = (weights.agg(F.max("last")).scalar() - F.col("t").cast("bigint") * DAY_SECONDS) / DAY_SECONDS
    now = weights.select("cx", "cy", (F.col("weight") * F.pow(F.lit(0.5), age)).alias("x")).groupBy("cx", "cy").agg(F.sum("x").alias("x"))
    scored = planar_scores(spark, now, spec).where("z is not null")
    best = scored.orderBy(F.round("z", 6).desc(), "cx", "cy").limit(k)
    place = F.array_sort(F.collect_list(F.struct((-F.round("z", 6)).alias("order"), "cx", "cy", F.col("x").alias("weight"), "z")))
    ranked = best.agg(place.alias("best")).select(F.posexplode("best").alias("rank", "place")).select("rank", "place.*")
    return ranked.select("rank", cell_corner(F.col("cy"), spec.y0, spec.size).alias("lat"), cell_corner(F.col("cx"), spec.x0, spec.size).alias("lon"), "weight", "z")


def start_decayed(
    trips: DataFrame,
    folder: str,
    checkpoint: str,
    spec: GridSpec = DEFAULT_GRID,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the decayed hot spots of the stream ``trips`` current in ``folder``; see ``read_decayed``."""
    spark = trips.sparkSession

    def refresh(batch_id: int) -> None:
        weights = latest_rows(spark, f"{folder}/weights/snapshot", WEIGHT_SCHEMA)
        write_latest(decayed_hotspots(spark, weights, spec), f"{folder}/top", batch_id)

    return start_running(daily_weights(trips, spec), f"{folder}/weights", checkpoint, refresh, available_now, state_partitions)


def read_decayed(spark: SparkSession, folder: str) -> DataFrame:
    """The hot spots after the latest batch."""
    return latest_rows(spark, f"{folder}/top", HOTSPOT_SCHEMA)
