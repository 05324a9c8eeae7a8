"""Text output of ranked cells, and reading it back in order.

Two line formats are written, without a header:

* ``lat, lon, time_step, z`` (comma and space), latitude first;
* ``(lon,lat,time_step,z)`` (no spaces), longitude first.

Numbers are written with Spark's double-to-text conversion, which gives the
shortest text that reads back as the same double (plain or exponent form).

A short ranking goes to one file whose lines are in rank order.  A full ranking
is sorted globally: the sort range-partitions the rows, so part files in name
order continue the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _txt(c: str) -> Column:
    return F.col(c).cast("string")


def hotspot_line(lat: str = "lat", lon: str = "lon", step: str = "time_step", z: str = "z") -> Column:
    """``lat, lon, time_step, z``."""
    return F.concat_ws(", ", _txt(lat), _txt(lon), _txt(step), _txt(z))


def hotspot_tuple(lon: str = "lon", lat: str = "lat", step: str = "time_step", z: str = "z") -> Column:
    """``(lon,lat,time_step,z)``."""
    return F.concat(F.lit("("), F.concat_ws(",", _txt(lon), _txt(lat), _txt(step), _txt(z)), F.lit(")"))


def write_short_ranking(ranked: DataFrame, line: Column, path: str, rank_col: str = "rank") -> str:
    """Write a small ranked result (for example a top 50) as one file in rank order."""
    ranked.coalesce(1).sortWithinPartitions(rank_col).select(line.alias("value")).write.mode("errorifexists").text(path)
    return path


def write_sorted_lines(rows: DataFrame, order: Sequence[Column], line: Column, path: str) -> str:
    """Write every row as a line, globally sorted; part files in name order keep the order."""
    rows.orderBy(*order).select(line.alias("value")).write.mode("errorifexists").text(path)
    return path


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text folder with their position from 0, files taken in name order.

    Lines are read as usual, in parallel splits.  Each line records its file,
    the byte offset of its split and a row id that grows line by line within a
    task; these are checkpointed so that every later pass sees the same ids.  A
    table with one row per split (its line count and first id) gives each
    split's offset in the whole folder; no task holds more than its own split.
    """
    from hotcube.session import materialize

    lines = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_name").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
            "value",
        )
    )
    splits = lines.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return lines.join(F.broadcast(offsets), ["_file", "_block"]).select(
        (F.col("_off") + F.col("_id") - F.col("_first")).cast("bigint").alias("position"), "value"
    )


def parse_hotspot_lines(lines: DataFrame) -> DataFrame:
    """``lat, lon, time_step, z`` lines back to columns."""
    p = F.split(F.col("value"), ", ")
    return lines.select(
        F.col("position").cast("int").alias("rank"),
        p[0].cast("double").alias("lat"),
        p[1].cast("double").alias("lon"),
        p[2].cast("int").alias("time_step"),
        p[3].cast("double").alias("z"),
    )


def parse_hotspot_tuples(lines: DataFrame, position: str = "rank") -> DataFrame:
    """``(lon,lat,time_step,z)`` lines back to columns."""
    inner = F.regexp_extract(F.col("value"), r"^\((.*)\)$", 1)
    p = F.split(inner, ",")
    pos = F.col("position").cast("int" if position == "rank" else "bigint").alias(position)
    return lines.select(
        pos,
        p[0].cast("double").alias("lon"),
        p[1].cast("double").alias("lat"),
        p[2].cast("int").alias("time_step"),
        p[3].cast("double").alias("z"),
    )
