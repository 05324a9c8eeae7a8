"""Counts on a grid that is fine where points are dense: a quadtree cut level by level.

Every point is placed in the finest grid once.  Coarser levels are sums of that, so the
points are read and shuffled as counts only, however deep the tree is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.grid import DEFAULT_GRID, GridSpec
from hotcube.session import materialize


def _halved(low: float, high: float, steps: Column, upper: Callable[[Column, Column], Column]) -> Column:
    """``lo, hi, i`` of a range after one halving per entry of ``steps``; ``upper(middle, step)`` tells which half goes on."""
    start = F.struct(F.lit(low).alias("lo"), F.lit(high).alias("hi"), F.lit(0).alias("i"))

    def half(state: Column, step: Column) -> Column:
        middle = (state["lo"] + state["hi"]) / 2
        up = upper(middle, step)
        return F.struct(
            F.when(up, middle).otherwise(state["lo"]).alias("lo"), F.when(up, state["hi"]).otherwise(middle).alias("hi"), (state["i"] * 2 + up.cast("int")).alias("i")
        )

    return F.aggregate(steps, start, half)


def adaptive_counts(points: DataFrame, spec: GridSpec = DEFAULT_GRID, most: int = 100, max_depth: int = 12) -> DataFrame:
    """Rectangles that fill the envelope, each with at most ``most`` points or of depth ``max_depth``.

    ``points`` holds ``lon, lat`` inside the envelope.  A rectangle with more points is
    cut through its middle into four; a point on the cut belongs to the eastern or
    northern side.  Returns ``depth, ix, iy, x1, y1, x2, y2, n``, empty rectangles
    included.
    """
    placed = points.select(
        _halved(spec.x0, spec.x1, F.sequence(F.lit(1), F.lit(max_depth)), lambda middle, _: F.col("lon") >= middle)["i"].alias("ix"),
        _halved(spec.y0, spec.y1, F.sequence(F.lit(1), F.lit(max_depth)), lambda middle, _: F.col("lat") >= middle)["i"].alias("iy"),
    )
    finest = placed.groupBy("ix", "iy").agg(F.count("*").alias("n"))
    up = F.lit(max_depth) - F.col("depth")
    every = finest.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth))))
    shifted = [F.call_function("shiftright", F.col(c), up).alias(c) for c in ("ix", "iy")]
    counts = materialize(every.select("depth", *shifted, "n").groupBy("depth", "ix", "iy").agg(F.sum("n").alias("n")))
    # The rectangles that exist are the first one and the quarters of those that are cut.
    quarters = F.inline(F.array(*(F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i in (0, 1) for j in (0, 1))))
    cut = counts.where((F.col("n") > most) & (F.col("depth") < max_depth)).select("depth", "ix", "iy", quarters)
    cut = cut.select((F.col("depth") + 1).alias("depth"), (F.col("ix") * 2 + F.col("dx")).alias("ix"), (F.col("iy") * 2 + F.col("dy")).alias("iy"))
    first = points.sparkSession.range(1).select(*(F.lit(0).alias(c) for c in ("depth", "ix", "iy")))
    whole = first.unionByName(cut).join(counts, ["depth", "ix", "iy"], "left").fillna(0, ["n"])
    whole = whole.where((F.col("n") <= most) | (F.col("depth") == max_depth))

    # A rectangle's index spells the halvings that lead to it.
    steps = F.when(F.col("depth") > 0, F.sequence(F.col("depth") - 1, F.lit(0))).otherwise(F.array().cast("array<int>"))

    def edges(low: float, high: float, index: str) -> Column:
        return _halved(low, high, steps, lambda _, step: F.call_function("shiftright", F.col(index), step) % 2 == 1)

    placed = whole.withColumns({"x": edges(spec.x0, spec.x1, "ix"), "y": edges(spec.y0, spec.y1, "iy")})
    return placed.select("depth", "ix", "iy", F.col("x.lo").alias("x1"), F.col("y.lo").alias("y1"), F.col("x.hi").alias("x2"), F.col("y.hi").alias("y2"), "n")
