"""Global moments of the cube and Getis-Ord Gi* scores.

The moments use every cell of the cube, empty ones as zeros: ``m = total / N``
and ``sd = sqrt(total_sq / N - m*m)`` (population deviation).  Summing only the
occupied cells and dividing by ``N`` gives exactly that, with one pass over the
count table.  For a single grid the one-row moments are attached to each scored
cell as scalar subqueries (evaluated once, no join); for many grids they are
joined on the grid key, one small row per grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.functions.cells import as_col, gi_star, neighbour_weight
from hotcube.grid import DEFAULT_GRID, GridColumns, GridSpec, attach_grid, carried, grid_values
from hotcube.operators.cube import CELL, neighbourhood_sum, space_time_cube
from hotcube.session import materialize

MOMENTS = ("cells", "total", "total_sq", "m", "sd")
SCORES = ("cx", "cy", "t", "s", "w", "z")


def global_moments(counts: DataFrame, spec: GridSpec | GridColumns = DEFAULT_GRID) -> DataFrame:
    """Cell total, sum, sum of squares, mean and population deviation of the cube.

    One row (per grid for ``GridColumns``).  With no points the sums are 0 and so
    are the mean and deviation.  A negative rounding result under the square root
    is taken as 0.  The sum of squares is kept exact as a decimal; the reported
    ``total_sq`` is null if it no longer fits in 64 bits.
    """
    g = grid_values(spec)
    by = carried(spec)
    sums = counts.groupBy(*by).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(squared(F.col("n"))), F.lit(0)).alias("_sq"),
    )
    sums = attach_grid(sums, spec)
    cells = as_col(g["total_cells"]).cast("bigint")
    m = F.col("total") / cells
    var = F.col("_sq").cast("double") / cells - F.col("m") * F.col("m")
    return (
        sums.withColumn("cells", cells)
        .withColumn("m", m)
        .withColumn("sd", F.sqrt(F.greatest(var, F.lit(0.0))))
        .withColumn("total_sq", F.col("_sq").try_cast("bigint"))
        .select(*by, *MOMENTS)
    )


def squared(n):
    """``n * n`` as an exact 38-digit decimal.

    A 64-bit sum of squares overflows once the counts are large (a cell with a
    few billion points, or many cells with hundreds of millions); the decimal
    sum does not, and its conversion to double is the nearest double, the same
    as the 64-bit value gives while that fits.
    """
    d = n.cast("decimal(38,0)")
    return d * d


def score(sums: DataFrame, moments: DataFrame, spec: GridSpec | GridColumns = DEFAULT_GRID) -> DataFrame:
    """Add ``w`` and the Gi* ``z`` to cells with neighbourhood sums ``s``."""
    g = grid_values(spec)
    by = carried(spec)
    w = neighbour_weight(F.col("cx"), F.col("cy"), F.col("t"), g["nx"], g["ny"], g["steps"])
    if by:
        key = spec.key
        joined = attach_grid(sums.join(moments.select(key, "m", "sd"), key), spec)
        m, sd = F.col("m"), F.col("sd")
    else:
        joined = sums
        m = moments.select("m").scalar()
        sd = moments.select("sd").scalar()
    return joined.withColumn("w", w).withColumn(
        "z", gi_star(F.col("s"), F.col("w"), m, sd, g["total_cells"])
    ).select(*by, *SCORES)


def gi_star_scores(counts: DataFrame, spec: GridSpec | GridColumns = DEFAULT_GRID) -> DataFrame:
    """Gi* of every cell within one step of an occupied cell: ``cx, cy, t, s, w, z``.

    The counts feed both the sums and the moments, so they are materialized
    once (a table no larger than the occupied cells) instead of recomputed.
    """
    counts = materialize(counts)
    return score(neighbourhood_sum(counts, spec), global_moments(counts, spec), spec)


def dense_scores(spark: SparkSession, counts: DataFrame, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Gi* of every cube cell, empty and isolated cells included (``s = 0`` there)."""
    counts = materialize(counts)
    sums = neighbourhood_sum(counts, spec)
    cube = space_time_cube(spark, spec)
    filled = cube.join(sums, list(CELL), "left").select(
        *CELL, F.coalesce(F.col("s"), F.lit(0)).cast("bigint").alias("s")
    )
    return score(filled, global_moments(counts, spec), spec)


def neighbour_weights(spark: SparkSession, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """``w`` of every cube cell: in-bounds neighbours, itself included."""
    return space_time_cube(spark, spec).withColumn(
        "w", neighbour_weight(F.col("cx"), F.col("cy"), F.col("t"), spec.nx, spec.ny, spec.steps)
    )
