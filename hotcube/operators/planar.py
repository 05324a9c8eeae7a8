"""Gi* of the cells of the plane, all time steps together, with a neighbourhood of any size.

Unlike the scores of the space-time cube these take any weights, whole or not, and
any reach.  Sums over a neighbourhood are taken along one axis and then along the
other, so that a cell costs rows in proportion to the reach, not to its square.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hotcube.functions.cells import axis_span, cell_corner, gi_star, indices_around
from hotcube.grid import DEFAULT_GRID, GridSpec
from hotcube.operators.cube import grid_cells
from hotcube.operators.ranking import with_global_position
from hotcube.operators.validation import autocorrelation_by_distance
from hotcube.session import materialize


def planar_scores(spark: SparkSession, totals: DataFrame, spec: GridSpec = DEFAULT_GRID, reach: int = 1) -> DataFrame:
    """``cx, cy, x, z`` of every planar cell from ``cx, cy, x`` of the occupied ones.

    Neighbours are the in-bounds cells at most ``reach`` away on both axes, the cell
    itself included.  ``z`` is null if all cells are equal.
    """
    totals = materialize(totals.select("cx", "cy", "x"))
    m = F.coalesce(F.sum("x"), F.lit(0)) / F.lit(spec.cells)
    x = F.col("x").cast("double")
    spread = F.coalesce(F.sum(x * x), F.lit(0.0)) / F.lit(spec.cells) - m * m
    moments = totals.agg(m.cast("double").alias("m"), F.sqrt(F.greatest(spread, F.lit(0.0))).alias("sd"))
    rows = totals.select("x", "cy", indices_around("cx", reach, spec.nx).alias("cx")).groupBy("cx", "cy").agg(F.sum("x").alias("s"))
    sums = rows.select("s", "cx", indices_around("cy", reach, spec.ny).alias("cy")).groupBy("cx", "cy").agg(F.sum("s").alias("s"))
    every = grid_cells(spark, spec).join(totals, ["cx", "cy"], "left").join(sums, ["cx", "cy"], "left").fillna(0, ["x", "s"])
    w = axis_span(F.col("cx"), 0, spec.nx - 1, reach) * axis_span(F.col("cy"), 0, spec.ny - 1, reach)
    z = gi_star(F.col("s"), w, moments.select("m").scalar(), moments.select("sd").scalar(), spec.cells)
    return every.select("cx", "cy", "x", z.alias("z"))


@F.pandas_udf(DoubleType())
def two_sided(z: pd.Series) -> pd.Series:
    """Probability that a standard normal value lies at least this far from 0."""
    return (z.abs() / math.sqrt(2)).map(math.erfc)


def hotspots_self_tuned(spark: SparkSession, counts: DataFrame, spec: GridSpec = DEFAULT_GRID, false_finds: float = 0.05) -> DataFrame:
    """All hot and cold places, with a neighbourhood size that the data choose: ``rank, lat, lon, r, z, kind``.

    ``r`` is the distance at which counts resemble their surroundings most clearly.
    Places are reported up to the largest p-value at which the expected share of
    false finds stays within ``false_finds`` (Benjamini-Hochberg).  No rows if all
    cells are equal or none stands out.
    """
    counts = materialize(counts)
    clearest = autocorrelation_by_distance(spark, counts, spec).where("z is not null").orderBy(F.col("z").desc(), "r").select("r").first()
    r = clearest["r"] if clearest else 1
    scored = planar_scores(spark, counts.groupBy("cx", "cy").agg(F.sum("n").alias("x")), spec, r).where("z is not null")
    placed = with_global_position(scored.withColumn("p", two_sided("z")), [F.col("p").asc()])
    # Among equal p-values the last one has the position that counts them all, so ties need no care.
    allowed = F.lit(false_finds) * (F.col("position") + 1) / F.lit(spec.cells)
    limit = placed.where(F.col("p") <= allowed).agg(F.max("p")).scalar()
    found = placed.where(F.col("p") <= limit).select("cx", "cy", "z")
    ranked = with_global_position(found, [F.col("z").desc(), F.col("cx").asc(), F.col("cy").asc()])
    return ranked.select(
        F.col("position").cast("int").alias("rank"),
        cell_corner(F.col("cy"), spec.y0, spec.size).alias("lat"),
        cell_corner(F.col("cx"), spec.x0, spec.size).alias("lon"),
        F.lit(r).cast("int").alias("r"),
        "z",
        F.when(F.col("z") > 0, "hot").otherwise("cold").alias("kind"),
    )
