"""Point-in-rectangle counting as a bucketed equi-join.

Spark has no spatial predicate, and a plain range (theta) join plans as a nested
loop.  Instead each point gets one bucket per axis, ``floor((v - origin) /
size)``, unclamped.  Each rectangle is expanded to every bucket it touches,
``sequence(bucket(lo), bucket(hi))`` per axis.  The bucket function is monotone,
so a point inside a rectangle always lies in one of its buckets, and a point has
exactly one bucket, so no match is counted twice.  After the equi-join the
exact closed test decides.

The data side stays small:

* points are first reduced to one weighted row per distinct position (a pickup
  stand holding a large share of all rows becomes a few rows), and then meet the
  rectangles on the bucket key and whatever else both sides share, such as the
  day; a rectangle side under a checked size is broadcast, and adaptive execution
  splits a hot bucket of a larger one;
* only the ring of buckets along a rectangle's edge needs the exact test.  A
  bucket strictly inside on both axes is wholly contained (by monotonicity),
  and the inside of each bucket row is covered by aligned blocks of 1, 2, 4,
  ... buckets answered from precomputed totals, so a large rectangle costs
  rows in proportion to its height times the logarithm of its width.

Regular grids need no join at all: ``grid_rect_counts`` tests each point
against its nine nearest cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotcube.functions.cells import bucket_index

# Largest expanded rectangle side that is broadcast instead of shuffled.
BROADCAST_ROW_LIMIT = 200_000


def weighted_points(points: DataFrame, x: str = "lon", y: str = "lat", extra: Sequence[str] = ("t",)) -> DataFrame:
    """One row per distinct position (and extra keys) with its multiplicity ``n``."""
    return points.groupBy(F.col(x).alias("x"), F.col(y).alias("y"), *extra).agg(F.count(F.lit(1)).alias("n"))


def _bucketed(points: DataFrame, origin: tuple[float, float], size: float) -> DataFrame:
    # The explicit non-null test makes the edge path and the totals path start
    # from the same plan, so Spark computes the weighted points once and reuses them.
    return points.withColumns(
        {"bx": bucket_index(F.col("x"), origin[0], size), "by": bucket_index(F.col("y"), origin[1], size)}
    ).where(F.col("bx").isNotNull() & F.col("by").isNotNull())


def _shl(c: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", c, bits)


def _shr(c: Column | str, bits: Column) -> Column:
    return F.call_function("shiftright", F.col(c) if isinstance(c, str) else c, bits)


def _bucket_edges(origin: tuple[float, float], size: float) -> dict[str, Column]:
    return {
        "bx1": bucket_index(F.col("x1"), origin[0], size),
        "bx2": bucket_index(F.col("x2"), origin[0], size),
        "by1": bucket_index(F.col("y1"), origin[1], size),
        "by2": bucket_index(F.col("y2"), origin[1], size),
    }


def rect_extent(rects: DataFrame, origin: tuple[float, float], size: float) -> tuple[int, int]:
    """(upper bound of the rows the rectangles expand to, highest block level); one small job."""
    b = _bucket_edges(origin, size)
    width = b["bx2"] - b["bx1"] + 1
    height = b["by2"] - b["by1"] + 1
    row = rects.agg(
        F.coalesce(F.max(width), F.lit(1)).alias("w"),
        F.coalesce(F.sum(2 * width + 2 * height), F.lit(0)).alias("ring"),
        F.coalesce(F.sum(height), F.lit(0)).alias("rows"),
    ).first()
    levels = max(1, int(row["w"]).bit_length())
    return int(row["ring"]) + 4 * (levels + 1) * int(row["rows"]), levels


def edge_buckets(rects: DataFrame, keep: Sequence[str], origin: tuple[float, float], size: float) -> DataFrame:
    """The ring of buckets along each rectangle's edges: first and last row, first and last column.

    Only these buckets can hold points outside the rectangle, so only they need
    the exact test.  Enumerated as strips, so the cost follows the perimeter.
    """
    b = rects.select(*keep, "x1", "y1", "x2", "y2", *[v.alias(k) for k, v in _bucket_edges(origin, size).items()])
    rows = b.select(
        *keep, "x1", "y1", "x2", "y2", "by1", "by2",
        F.explode(F.sequence("bx1", "bx2")).alias("bx"),
    ).select(*keep, "x1", "y1", "x2", "y2", "bx", F.explode(F.array_distinct(F.array("by1", "by2"))).alias("by"))
    cols = b.where(F.col("by2") - F.col("by1") >= 2).select(
        *keep, "x1", "y1", "x2", "y2", "by1", "by2",
        F.explode(F.array_distinct(F.array("bx1", "bx2"))).alias("bx"),
    ).select(*keep, "x1", "y1", "x2", "y2", "bx", F.explode(F.sequence(F.col("by1") + 1, F.col("by2") - 1)).alias("by"))
    return rows.unionByName(cols)


def interior_blocks(rects: DataFrame, keep: Sequence[str], origin: tuple[float, float], size: float, levels: int) -> DataFrame:
    """Blocks covering the buckets strictly inside each rectangle, one bucket row at a time.

    Along x, the inner range ``[a, b]`` is split into maximal aligned blocks of
    ``2**level`` buckets: a block belongs to the split when it lies inside and its
    parent block does not, which leaves at most two per level, found among the
    first two and last two candidates.  Every inner bucket row ``by`` gets those
    blocks, so a rectangle costs about ``height * 2 * levels`` rows instead of
    ``width * height``.
    """
    b = rects.select(*keep, *[v.alias(k) for k, v in _bucket_edges(origin, size).items()]).select(
        *keep, (F.col("bx1") + 1).alias("a"), (F.col("bx2") - 1).alias("b"), "by1", "by2"
    ).where((F.col("a") <= F.col("b")) & (F.col("by2") - F.col("by1") >= 2))
    lv = b.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
    level = F.col("level")
    lo = -_shr(-F.col("a"), level)
    hi = _shr(F.col("b") + 1, level) - 1
    cand = lv.withColumn("k", F.explode(F.array_distinct(F.array(lo, lo + 1, hi - 1, hi))))
    k = F.col("k")
    inside = (_shl(k, level) >= F.col("a")) & (_shl(k + 1, level) - 1 <= F.col("b"))
    parent = _shr(k, F.lit(1))
    parent_inside = (_shl(parent, level + 1) >= F.col("a")) & (_shl(parent + 1, level + 1) - 1 <= F.col("b"))
    blocks = cand.where(inside & ~parent_inside)
    return blocks.select(*keep, "level", "k", F.explode(F.sequence(F.col("by1") + 1, F.col("by2") - 1)).alias("by"))


def block_totals(totals: DataFrame, levels: int, point_keys: Sequence[str]) -> DataFrame:
    """Per-bucket totals summed into aligned x-blocks of ``2**level`` buckets, for every level."""
    lv = totals.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
    return lv.groupBy("level", _shr("bx", F.col("level")).alias("k"), "by", *point_keys).agg(F.sum("n").alias("n"))


def count_points_in_rects(
    points: DataFrame,
    rects: DataFrame,
    rect_keys: Sequence[str],
    origin: tuple[float, float],
    size: float,
    point_keys: Sequence[str] = ("t",),
    shared: Sequence[str] = (),
) -> DataFrame:
    """Points per rectangle: ``rect_keys..., point_keys..., n`` for ``n > 0``.

    ``points`` holds ``x, y, point_keys...`` and optionally a weight ``n`` (1 when
    absent); ``rects`` holds ``rect_keys..., x1, y1, x2, y2`` with closed edges.
    ``shared`` names those point keys that ``rects`` has too, for example a
    requested day: a rectangle then counts only points that are equal there.
    """
    if "n" not in points.columns:
        points = points.withColumn("n", F.lit(1).cast("bigint"))
    keep = [*rect_keys, *shared]
    rows, levels = rect_extent(rects, origin, size)
    edges = edge_buckets(rects, keep, origin, size)
    blocks = interior_blocks(rects, keep, origin, size, levels)
    if rows <= BROADCAST_ROW_LIMIT:
        edges, blocks = F.broadcast(edges), F.broadcast(blocks)
    weighted = points.groupBy("x", "y", *point_keys).agg(F.sum("n").alias("n"))
    pts = _bucketed(weighted, origin, size)
    totals = pts.groupBy("bx", "by", *point_keys).agg(F.sum("n").alias("n"))
    edge = pts.join(edges, ["bx", "by", *shared])
    edge = edge.where(F.col("x").between(F.col("x1"), F.col("x2")) & F.col("y").between(F.col("y1"), F.col("y2")))
    inner = block_totals(totals, levels, point_keys).join(blocks, ["level", "k", "by", *shared])
    both = edge.select(*rect_keys, *point_keys, "n").unionByName(inner.select(*rect_keys, *point_keys, "n"))
    return both.groupBy(*rect_keys, *point_keys).agg(F.sum("n").cast("bigint").alias("n"))


def xy_points(points: DataFrame, x: str = "lon", y: str = "lat", extra: Sequence[str] = ("t",)) -> DataFrame:
    """Points renamed to ``x, y`` for the rectangle joins."""
    return points.select(F.col(x).alias("x"), F.col(y).alias("y"), *extra)


def grid_rect_counts(points: DataFrame, spec) -> DataFrame:
    """Points per closed grid rectangle and step, without a join: ``cx, cy, t, n``.

    For a regular grid the rectangles containing a point follow from its
    position: with ``b = floor((x - x0) / size)``, only cells ``b - 1 .. b + 1``
    can have ``x0 + size * cx <= x <= x0 + size * (cx + 1)`` (rounding moves the
    quotient by far less than one cell), and likewise on y.  Each point tests
    those nine cells with the same edge arithmetic as ``grid_rectangles``, so a
    point on a shared edge or corner counts in every rectangle touching it.
    Counts are aggregated map-side; no point rows are shuffled.
    """
    bx = bucket_index(F.col("lon"), spec.x0, spec.size)
    by = bucket_index(F.col("lat"), spec.y0, spec.size)
    cand = (
        points.select("lon", "lat", "t", F.explode(F.sequence(bx - 1, bx + 1)).alias("_cx"))
        .select("lon", "lat", "t", F.col("_cx").cast("int").alias("cx"), F.explode(F.sequence(by - 1, by + 1)).alias("_cy"))
        .withColumn("cy", F.col("_cy").cast("int"))
    )
    x1 = F.lit(spec.x0) + F.lit(spec.size) * F.col("cx")
    x2 = F.lit(spec.x0) + F.lit(spec.size) * (F.col("cx") + 1)
    y1 = F.lit(spec.y0) + F.lit(spec.size) * F.col("cy")
    y2 = F.lit(spec.y0) + F.lit(spec.size) * (F.col("cy") + 1)
    inside = (
        F.col("cx").between(0, spec.nx - 1)
        & F.col("cy").between(0, spec.ny - 1)
        & F.col("lon").between(x1, x2)
        & F.col("lat").between(y1, y2)
    )
    return cand.where(inside).groupBy("cx", "cy", "t").agg(F.count(F.lit(1)).alias("n"))


def points_in_rects(points: DataFrame, rects: DataFrame, size: float = 0.01, origin: tuple[float, float] = (0.0, 0.0)) -> DataFrame:
    """Every (point, rectangle) pair with the point inside the closed rectangle.

    ``points`` has ``lon, lat`` (and any other columns); ``rects`` has edges
    ``_x1, _y1, _x2, _y2`` and any other columns, which are kept.  Same
    bucketing as ``count_points_in_rects``; used when the pairs are needed.
    """
    edges = ("_x1", "_y1", "_x2", "_y2")
    keep = [c for c in rects.columns if c not in edges]
    bx1, bx2 = bucket_index(F.col("_x1"), origin[0], size), bucket_index(F.col("_x2"), origin[0], size)
    by1, by2 = bucket_index(F.col("_y1"), origin[1], size), bucket_index(F.col("_y2"), origin[1], size)
    rows = rects.agg(F.coalesce(F.sum((bx2 - bx1 + 1) * (by2 - by1 + 1)), F.lit(0))).first()[0]
    expanded = rects.withColumn("_bx", F.explode(F.sequence(bx1, bx2))).withColumn("_by", F.explode(F.sequence(by1, by2)))
    if rows <= BROADCAST_ROW_LIMIT:
        expanded = F.broadcast(expanded)
    pts = points.withColumns({"_bx": bucket_index(F.col("lon"), origin[0], size), "_by": bucket_index(F.col("lat"), origin[1], size)})
    joined = pts.join(expanded, ["_bx", "_by"])
    inside = F.col("lon").between(F.col("_x1"), F.col("_x2")) & F.col("lat").between(F.col("_y1"), F.col("_y2"))
    return joined.where(inside).select(*points.columns, *keep)


def grid_rectangles(spark: SparkSession, spec) -> DataFrame:
    """The closed rectangle and outline ring of every grid cell.

    Edges are ``x0 + size * cx`` and ``x0 + size * (cx + 1)`` (multiply, then
    add); the ring runs SW, NW, NE, SE, SW.
    """
    from hotcube.operators.cube import grid_cells

    cells = grid_cells(spark, spec)
    x1 = F.lit(spec.x0) + F.lit(spec.size) * F.col("cx")
    x2 = F.lit(spec.x0) + F.lit(spec.size) * (F.col("cx") + 1)
    y1 = F.lit(spec.y0) + F.lit(spec.size) * F.col("cy")
    y2 = F.lit(spec.y0) + F.lit(spec.size) * (F.col("cy") + 1)
    rect = cells.select("cx", "cy", x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"))

    def vertex(x: str, y: str):
        return F.struct(F.col(x).alias("x"), F.col(y).alias("y"))

    ring = F.array(vertex("x1", "y1"), vertex("x1", "y2"), vertex("x2", "y2"), vertex("x2", "y1"), vertex("x1", "y1"))
    return rect.withColumn("ring", ring)


def daily_join_totals(rect_counts: DataFrame) -> DataFrame:
    """Per step: non-empty rectangle rows (``cells``) and matched points; ``t`` null is the total."""
    cells, matches = F.count(F.lit(1)).cast("bigint").alias("cells"), F.sum("n").cast("bigint").alias("matches")
    steps = rect_counts.groupBy("t").agg(cells, matches)
    total = steps.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("cells", "matches")))
    return steps.unionByName(total.withColumn("t", F.lit(None).cast("int")))


def cumulative_cells(spark: SparkSession, totals: DataFrame, steps: int) -> DataFrame:
    """Running total of non-empty rectangle rows after each step ``1..steps``.

    The window runs over ``steps`` rows only (one per step), never over points.
    """
    per_step = totals.where(F.col("t").isNotNull()).select("t", "cells")
    all_steps = spark.range(1, steps + 1, numPartitions=1).select(F.col("id").cast("int").alias("t"))
    filled = all_steps.join(per_step, "t", "left").select("t", F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"))
    w = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumn("running", F.sum("cells").over(w).cast("bigint"))
