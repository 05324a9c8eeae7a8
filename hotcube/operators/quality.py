"""Data-quality operators over raw trip rows: rejects, outcomes and repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.functions.parsing import BAD_LATITUDE, BAD_LONGITUDE, BAD_TIME, parse_decimal, reject_reason
from hotcube.grid import DEFAULT_GRID, GridSpec
from hotcube.sources.trips import PICKUP_LAT, PICKUP_LON, PICKUP_TIME, TRIP_COLUMNS

# Largest number of repeated-row hashes (8 bytes each) sent to every task.
BROADCAST_HASHES = 4_000_000

IN_ENVELOPE = "in_envelope"
OUTSIDE_ENVELOPE = "outside_envelope"
# Every outcome of the ingestion check, in report order.
OUTCOMES = (BAD_TIME, BAD_LONGITUDE, BAD_LATITUDE, IN_ENVELOPE, OUTSIDE_ENVELOPE)


def with_reject_reason(trips: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing pickup check, null for rows that parse."""
    return trips.withColumn("reason", reject_reason(PICKUP_TIME, PICKUP_LON, PICKUP_LAT))


def quarantine(trips: DataFrame, columns: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Rejected rows, unchanged, with the reason of their first failure."""
    return with_reject_reason(trips.select(*columns)).where(F.col("reason").isNotNull())


def parse_outcomes(trips: DataFrame, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Rows per outcome; every outcome is listed, with 0 when no row has it."""
    lon, lat = parse_decimal(PICKUP_LON), parse_decimal(PICKUP_LAT)
    inside = lon.between(spec.x0, spec.x1) & lat.between(spec.y0, spec.y1)
    reason = reject_reason(PICKUP_TIME, PICKUP_LON, PICKUP_LAT)
    outcome = F.coalesce(reason, F.when(inside, F.lit(IN_ENVELOPE)).otherwise(F.lit(OUTSIDE_ENVELOPE)))
    counted = trips.select(outcome.alias("outcome")).groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
    spark = trips.sparkSession
    listed = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return listed.join(counted, "outcome", "left").select(
        "outcome", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def duplicate_rows(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows that occur more than once (all ``columns`` equal, nulls equal), with ``copies``.

    Two passes keep the wide shuffle small: first only a 64-bit hash of each row
    is counted, which finds the hashes seen twice or more; then only rows with
    such a hash are grouped by their full text.  A hash collision can only add a
    candidate, which the exact grouping then drops, so the result is exact.
    Partial aggregation collapses repeated rows before each shuffle, so a row
    repeated millions of times costs one row per task.
    """
    from hotcube.session import materialize

    cols = list(columns or rows.columns)
    # Nulls are tagged so that (null, "a") and ("a", null) hash differently.
    tagged = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n")) for c in cols]
    hashed = rows.select(*cols, F.xxhash64(*tagged).alias("_h"))
    repeated = materialize(hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1).select("_h"))
    # The repeated hashes are broadcast when their number is known to be small;
    # otherwise both sides are shuffled (a very common row is then split by
    # adaptive skew handling, and partial aggregation below collapses its copies).
    if repeated.count() <= BROADCAST_HASHES:
        repeated = F.broadcast(repeated)
    candidates = hashed.join(repeated, "_h", "left_semi")
    return candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
