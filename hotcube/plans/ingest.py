"""Ingestion jobs: raw trip rows to a typed, day-partitioned pickup table.

Rows whose pickup time or position does not parse go to a quarantine table with
the reason.  Both outputs are written with overwrite semantics, so a rerun, or a
restart after a failure, replaces the output instead of adding a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.functions.parsing import parse_decimal, parse_timestamp
from hotcube.operators.quality import quarantine
from hotcube.sources.trips import PICKUP_LAT, PICKUP_LON, PICKUP_TIME

TYPED_SCHEMA = "pickup_ts timestamp_ntz, pickup_longitude double, pickup_latitude double, day int"


def typed_pickups(trips: DataFrame) -> DataFrame:
    """``pickup_ts, pickup_longitude, pickup_latitude, day`` of rows that parse."""
    parsed = trips.select(
        F.inline(
            F.array(
                F.struct(
                    parse_timestamp(PICKUP_TIME).alias("pickup_ts"),
                    parse_decimal(PICKUP_LON).alias("pickup_longitude"),
                    parse_decimal(PICKUP_LAT).alias("pickup_latitude"),
                )
            )
        )
    )
    return parsed.where(
        F.col("pickup_ts").isNotNull() & F.col("pickup_longitude").isNotNull() & F.col("pickup_latitude").isNotNull()
    ).withColumn("day", F.dayofmonth("pickup_ts"))


def write_typed(typed: DataFrame, path: str) -> str:
    """Write the typed table partitioned by day, replacing what is there.

    The rows are rebalanced by day: a large day is split into several files and
    small ones share a task, so the number of files follows the size of the data.
    """
    typed.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)
    return path


def write_points_by_step(points: DataFrame, path: str) -> str:
    """Write point rows partitioned by step ``t`` so that one step reads one folder."""
    points.hint("rebalance", "t").write.mode("overwrite").partitionBy("t").parquet(path)
    return path


def ingest_trips(trips: DataFrame, typed_path: str, quarantine_path: str) -> tuple[str, str]:
    """Write the typed table and the quarantine table; returns both paths."""
    write_typed(typed_pickups(trips), typed_path)
    quarantine(trips).write.mode("overwrite").parquet(quarantine_path)
    return typed_path, quarantine_path


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TYPED_SCHEMA).parquet(path)


def typed_points(spark: SparkSession, path: str, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """Points ``lon, lat, t`` (day of month) from the typed pickup table.

    Reading the typed table instead of raw text skips parsing; the envelope
    filter on the double columns is pushed into the Parquet scan, and a day range
    prunes whole ``day=`` folders.
    """
    typed = read_typed(spark, path)
    if first_day is not None:
        typed = typed.where(F.col("day") >= first_day)
    if last_day is not None:
        typed = typed.where(F.col("day") <= last_day)
    return typed.select(F.col("pickup_longitude").alias("lon"), F.col("pickup_latitude").alias("lat"), F.col("day").alias("t"))
