"""How far hot spots can be trusted: their hits on later days, and how far counts resemble their surroundings.

Both work on counts per cell, which the grid bounds whatever the number of points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.functions.cells import axis_span, gi_star, indices_around
from hotcube.grid import DEFAULT_GRID, GridSpec
from hotcube.operators.cube import grid_cells
from hotcube.operators.ranking import rank_within
from hotcube.operators.stats import squared
from hotcube.session import materialize


def hotspot_backtest(spark: SparkSession, counts: DataFrame, spec: GridSpec = DEFAULT_GRID, k: int = 50) -> DataFrame:
    """Share of each step's points in the ``k`` hottest places of all steps before it.

    ``counts`` holds ``cx, cy, t, n``.  Returns ``d, points, hits, hit_rate,
    accuracy_index`` for steps 2 and later; the index divides the hit rate by the
    places' share of the area.  Both are null for a step without points.
    """
    counts = materialize(counts)
    later = F.explode(F.sequence(F.col("t") + 1, F.lit(spec.steps)))
    known = counts.where(F.col("t") < spec.steps).select("cx", "cy", "n", later.alias("d")).groupBy("d", "cx", "cy").agg(F.sum("n").alias("c"))
    m = F.sum("c") / F.lit(spec.cells)
    spread = F.sum(squared(F.col("c"))).cast("double") / F.lit(spec.cells) - m * m
    moments = known.groupBy("d").agg(m.alias("m"), F.sqrt(F.greatest(spread, F.lit(0.0))).alias("sd"))
    sent = known.select("d", "c", "cy", indices_around("cx", 1, spec.nx).alias("cx")).select("d", "c", "cx", indices_around("cy", 1, spec.ny).alias("cy"))
    sums = sent.groupBy("d", "cx", "cy").agg(F.sum("c").alias("s"))
    days = F.explode(F.sequence(F.lit(2), F.lit(spec.steps))).alias("d")
    places = grid_cells(spark, spec).select("cx", "cy", days).join(sums, ["d", "cx", "cy"], "left").fillna(0, ["s"]).join(moments, "d")
    w = axis_span(F.col("cx"), 0, spec.nx - 1) * axis_span(F.col("cy"), 0, spec.ny - 1)
    scored = places.withColumn("z", gi_star(F.col("s"), w, F.col("m"), F.col("sd"), spec.cells)).where(F.col("z").isNotNull())
    hot = rank_within(scored, ("d",), k, order=[F.col("z").desc(), F.col("cx").asc(), F.col("cy").asc()]).select("d", "cx", "cy", F.lit(True).alias("hot"))
    found = counts.withColumnRenamed("t", "d").join(hot, ["d", "cx", "cy"], "left").groupBy("d").agg(
        F.sum("n").alias("points"), F.sum(F.when(F.col("hot"), F.col("n")).otherwise(0)).alias("hits")
    )
    tested = spark.range(2, spec.steps + 1).select(F.col("id").cast("int").alias("d")).join(found, "d", "left").fillna(0, ["points", "hits"])
    rate = F.when(F.col("points") > 0, F.col("hits") / F.col("points"))
    return tested.withColumn("hit_rate", rate).withColumn("accuracy_index", F.col("hit_rate") / F.lit(k / spec.cells))


def autocorrelation_by_distance(spark: SparkSession, counts: DataFrame, spec: GridSpec = DEFAULT_GRID, reach: int = 10) -> DataFrame:
    """Moran's I of the points per planar cell for every neighbourhood from 1 to ``reach`` cells.

    Returns ``r, pairs, moran_i, z``; partners are the other cells at most ``r``
    away on both axes, and ``z`` is the score under the normality assumption.
    Both are null if all cells are equal.
    """
    cells = float(spec.cells)
    totals = counts.groupBy("cx", "cy").agg(F.sum("n").alias("x"))
    x = materialize(grid_cells(spark, spec).join(totals, ["cx", "cy"], "left").fillna(0, ["x"]))
    mean = x.agg(F.sum("x") / F.lit(cells)).scalar()
    sent = x.select("x", "cy", F.col("cx").alias("ax"), indices_around("cx", reach, spec.nx).alias("cx"))
    sent = sent.select("x", "cx", "ax", F.col("cy").alias("ay"), indices_around("cy", reach, spec.ny).alias("cy"))
    away = F.greatest(F.abs(F.col("cx") - F.col("ax")), F.abs(F.col("cy") - F.col("ay")))
    rings = sent.withColumn("away", away).where("away > 0").groupBy("cx", "cy", "away").agg(F.sum("x").alias("near"), F.count(F.lit(1)).alias("k"))
    discs = rings.select("cx", "cy", "near", "k", F.explode(F.sequence(F.col("away"), F.lit(reach))).alias("r"))
    discs = discs.groupBy("cx", "cy", "r").agg(F.sum("near").alias("near"), F.sum("k").alias("k")).join(x, ["cx", "cy"])
    d = F.col("x") - F.col("mean")
    sums = discs.withColumn("mean", mean).groupBy("r").agg(
        F.sum("k").alias("pairs"),
        F.sum(F.col("k") * F.col("k")).cast("double").alias("k2"),
        F.sum(d * (F.col("near") - F.col("k") * F.col("mean"))).alias("joint"),
        F.sum(d * d).alias("own"),
    )
    pairs, expected = F.col("pairs").cast("double"), -1 / (cells - 1)
    variance = (cells * cells * 2 * pairs - cells * 4 * F.col("k2") + 3 * pairs * pairs) / (pairs * pairs * (cells * cells - 1)) - expected * expected
    moran = F.when(F.col("own") > 0, cells / pairs * F.col("joint") / F.col("own"))
    return sums.select("r", "pairs", moran.alias("moran_i"), ((moran - expected) / F.sqrt(variance)).alias("z"))
