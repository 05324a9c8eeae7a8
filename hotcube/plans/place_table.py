"""The typed pickup table laid out by place, so that a range query skips most of it.

Positions are numbered along a curve that interleaves the bits of longitude and
latitude.  Files hold consecutive stretches of the curve, each a small region, and
so do the row groups inside them.  Parquet keeps the lowest and highest coordinate
of every row group, and a query window passes over those it does not touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.plans.ingest import TYPED_SCHEMA, typed_pickups

#: Steps of the curve on each axis.
AXIS_STEPS = 1 << 20
#: Rows that a file should hold, and the fewest files of a table.
FILE_ROWS, MIN_FILES = 8_000_000, 16
PLACE_SCHEMA = f"{TYPED_SCHEMA}, place bigint, file int"


def _axis(degrees: Column, low: float, span: float) -> Column:
    """The step of a coordinate on its axis; those beyond the ends take the last step."""
    step = (degrees - F.lit(low)) / F.lit(span) * F.lit(float(AXIS_STEPS))
    return F.floor(F.least(F.greatest(step, F.lit(0.0)), F.lit(AXIS_STEPS - 1.0)))


def _spread(step: Column) -> Column:
    """Put a zero bit above every bit: binary digits read in base 4."""
    return F.conv(F.bin(step), 4, 10).cast("bigint")


def place(lon: Column, lat: Column) -> Column:
    """Number of a position on the curve: longitude in the even bits, latitude in the odd ones."""
    return _spread(_axis(lon, -180.0, 360.0)) + 2 * _spread(_axis(lat, -90.0, 180.0))


def write_by_place(trips: DataFrame, path: str, file_rows: int = FILE_ROWS) -> str:
    """Write the pickups that parse to ``path`` in the order of their places, replacing the table there.

    Rows are sorted by place over all files.  Ties are broken by the row's position
    in the input, so a single crowded place spreads over as many files as it needs.
    """
    files = max(MIN_FILES, -(-trips.count() // file_rows))
    rows = typed_pickups(trips).withColumn("place", place(F.col("pickup_longitude"), F.col("pickup_latitude")))
    spread = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(files, "place", "_row")
    ordered = spread.withColumn("file", F.spark_partition_id()).sortWithinPartitions("file", "place").drop("_row")
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("file").parquet(path)
    return path


def read_by_place(spark: SparkSession, path: str) -> DataFrame:
    """``pickup_ts, pickup_longitude, pickup_latitude, day, place, file`` of a table that ``write_by_place`` wrote."""
    return spark.read.schema(PLACE_SCHEMA).parquet(path)


def place_points(table: DataFrame) -> DataFrame:
    """Points ``lon, lat, t`` of the table; filters on them reach the Parquet scan."""
    return table.select(F.col("pickup_longitude").alias("lon"), F.col("pickup_latitude").alias("lat"), F.col("day").alias("t"))
