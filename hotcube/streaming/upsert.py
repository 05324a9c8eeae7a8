"""Merging batches of trip files into a stored table of cell counts.

The table is a folder of numbered snapshots, ``v=N``, and a log of applied
batches, ``_applied``, with one small entry per batch naming the snapshot it
produced.  A batch is merged by adding its counts to the latest committed
snapshot (a full outer join on the cell key) and writing snapshot ``N + 1``;
the log entry is written last and is the commit.  A batch already in the log
is ignored, and a merge interrupted before its log entry leaves nothing
visible, so applying it again is safe.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.operators.cube import CELL

COUNTS_SCHEMA = "cx int, cy int, t int, n bigint"
APPLIED_SCHEMA = "batch_id string, version bigint"


def _applied(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(APPLIED_SCHEMA).parquet(f"{table}/_applied")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], APPLIED_SCHEMA)


def current_version(spark: SparkSession, table: str) -> int:
    """Latest committed snapshot number, 0 for an empty table."""
    row = _applied(spark, table).agg(F.max("version").alias("v")).first()
    return int(row["v"] or 0)


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """The latest committed snapshot (empty before the first batch)."""
    v = current_version(spark, table)
    if v == 0:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{table}/v={v}")


def merge_counts(spark: SparkSession, table: str, batch_counts: DataFrame, batch_id: str) -> bool:
    """Add ``batch_counts`` (``cx, cy, t, n``) into the table; False if the batch was applied before.

    A table takes one writer at a time.
    """
    applied = _applied(spark, table)
    if applied.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
        return False
    version = current_version(spark, table)
    old = read_counts(spark, table).withColumnRenamed("n", "_old")
    new = batch_counts.select(*CELL, F.col("n").alias("_new"))
    merged = old.join(new, list(CELL), "full_outer").select(
        *CELL, (F.coalesce("_old", F.lit(0)) + F.coalesce("_new", F.lit(0))).cast("bigint").alias("n")
    )
    merged.write.mode("overwrite").parquet(f"{table}/v={version + 1}")
    entry = spark.createDataFrame([(batch_id, version + 1)], APPLIED_SCHEMA)
    entry.write.mode("append").parquet(f"{table}/_applied")
    return True


def merge_trip_files(spark: SparkSession, table: str, path: str, batch_id: str | None = None) -> bool:
    """Count the trip rows of a Parquet file or folder and merge them; the path is the default batch id."""
    from hotcube.plans.analyses import point_counts, trip_points

    counts = point_counts(trip_points(spark.read.parquet(path)))
    return merge_counts(spark, table, counts, batch_id or path)
