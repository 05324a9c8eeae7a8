"""Ordering scored cells: top-k, ranks and a global position.

Ties in ``z`` are common (``z`` depends only on ``s`` and ``w``), so every order
is ``z`` descending, then ``cx, cy, t`` ascending, which makes results unique.
Rows with a null ``z`` are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotcube.functions.cells import cell_corner
from hotcube.grid import DEFAULT_GRID, GridSpec

HOTSPOT_COLUMNS = ("rank", "lat", "lon", "time_step", "z")


def score_order(ascending: bool = False, cell: Sequence[str] = ("cx", "cy", "t")) -> list[Column]:
    z = F.col("z").asc() if ascending else F.col("z").desc()
    return [z, *[F.col(c).asc() for c in cell]]


def top_k(scores: DataFrame, k: int = 50, ascending: bool = False) -> DataFrame:
    """The ``k`` best non-null scores (all if fewer).

    ``orderBy`` + ``limit`` plans as a distributed top-k: each task keeps its own
    best ``k`` and only those reach the final merge.
    """
    return scores.where(F.col("z").isNotNull()).orderBy(*score_order(ascending)).limit(k)


def rank_cells(scores: DataFrame, k: int = 50, ascending: bool = False) -> DataFrame:
    """``rank`` from 0 over the top ``k``; the window sees only those ``k`` rows."""
    best = top_k(scores, k, ascending)
    w = Window.orderBy(*score_order(ascending))
    return best.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))


def rank_within(
    scores: DataFrame,
    group: Sequence[str],
    k: int,
    ascending: bool = False,
    start: int = 0,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Top ``k`` per group with ``rank`` from ``start``.

    ``row_number() <= k`` per partition is planned with a partial group limit
    before the shuffle, so no group ships more than ``k`` rows per task.  The
    default order is by score; rows with a null score are left out.
    """
    if order is None:
        scores = scores.where(F.col("z").isNotNull())
        order = score_order(ascending)
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        scores.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .withColumn("rank", (F.col("_rn") - 1 + start).cast("int"))
        .drop("_rn")
    )


def to_hotspots(ranked: DataFrame, spec: GridSpec = DEFAULT_GRID, extra: Sequence[str] = ()) -> DataFrame:
    """Ranked cells as ``rank, lat, lon, time_step, z``: south-west corner, zero-based step."""
    return ranked.select(
        *extra,
        "rank",
        cell_corner(F.col("cy"), spec.y0, spec.size).alias("lat"),
        cell_corner(F.col("cx"), spec.x0, spec.size).alias("lon"),
        (F.col("t") - 1).cast("int").alias("time_step"),
        "z",
    )


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Sort ``df`` globally and number the rows from 0 without a single-task window.

    The sort range-partitions the rows; each row records its partition and its
    index within it.  The sorted rows are checkpointed to the session's reliable
    checkpoint folder so both passes below see the same partitions.  Per-partition
    row counts (one small row per partition) give each partition's offset.
    """
    sorted_df = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sorted_df = sorted_df.checkpoint(eager=True)
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )
