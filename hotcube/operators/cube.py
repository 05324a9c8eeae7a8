"""The space-time cube: cell counts, neighbourhoods and generated cell tables.

Counts are a long table ``cx, cy, t, n`` holding occupied cells only; an absent
cell has count 0.  Neighbourhood sums never join the cube to itself: each
occupied cell sends its count to its (at most 27) in-bounds neighbours and the
receivers add up what they get.  The relation is symmetric, so this equals the
sum over each cell's own neighbourhood, and the receivers are exactly the cells
with ``s > 0``.

Operators take a ``GridSpec`` (one grid, parameters inlined) or a
``GridColumns`` (one grid per row, for many grids in one job).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.functions.cells import NEIGHBOUR_OFFSETS, as_col
from hotcube.grid import DEFAULT_GRID, GridColumns, GridSpec, attach_grid, carried, grid_values

CELL = ("cx", "cy", "t")


def _offsets():
    return F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dt).alias("dt")) for dx, dy, dt in NEIGHBOUR_OFFSETS]
    )


def _grid_cols(spec) -> tuple[str, ...]:
    """Grid columns the bounds test reads when they are not grouping keys."""
    if isinstance(spec, GridColumns) and spec.grids is not None:
        return (spec.nx, spec.ny, spec.steps)
    return ()


def cell_counts(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Points per cell: ``by..., cx, cy, t, n`` for occupied cells only.

    Partial aggregation runs before the shuffle, so a hot cell costs one row per
    task, not one row per point.
    """
    return cells.groupBy(*by, *CELL).agg(F.count(F.lit(1)).alias("n"))


def cell_neighbours(counts: DataFrame, spec: GridSpec | GridColumns = DEFAULT_GRID, keep: Sequence[str] = ()) -> DataFrame:
    """Each occupied cell with each in-bounds neighbour ``ncx, ncy, nt`` (itself included).

    Columns in ``keep`` (for example ``n``) ride along.  8 to 27 rows per cell.
    """
    g = grid_values(spec)
    by = carried(spec)
    counts = attach_grid(counts, spec)
    expanded = counts.select(*by, *CELL, *keep, *_grid_cols(spec), F.inline(_offsets())).withColumns(
        {
            "ncx": F.col("cx") + F.col("dx"),
            "ncy": F.col("cy") + F.col("dy"),
            "nt": F.col("t") + F.col("dt"),
        }
    )
    in_bounds = (
        F.col("ncx").between(F.lit(0), as_col(g["nx"]) - 1)
        & F.col("ncy").between(F.lit(0), as_col(g["ny"]) - 1)
        & F.col("nt").between(F.lit(1), as_col(g["steps"]))
    )
    return expanded.where(in_bounds).select(*by, *CELL, "ncx", "ncy", "nt", *keep)


def neighbourhood_sum(counts: DataFrame, spec: GridSpec | GridColumns = DEFAULT_GRID) -> DataFrame:
    """``s`` = total count over each cell's in-bounds 3 x 3 x 3 neighbourhood.

    One row per cell with ``s > 0``: ``by..., cx, cy, t, s``.
    """
    by = carried(spec)
    sent = cell_neighbours(counts, spec, keep=("n",))
    return sent.groupBy(*by, F.col("ncx").alias("cx"), F.col("ncy").alias("cy"), F.col("nt").alias("t")).agg(
        F.sum("n").cast("bigint").alias("s")
    )


def candidate_cells(counts: DataFrame, spec: GridSpec | GridColumns = DEFAULT_GRID) -> DataFrame:
    """Union of the neighbourhoods of all occupied cells (the cells a sparse analysis scores)."""
    by = carried(spec)
    return cell_neighbours(counts, spec).select(
        *by, F.col("ncx").alias("cx"), F.col("ncy").alias("cy"), F.col("nt").alias("t")
    ).distinct()


def candidate_count(counts: DataFrame, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """One row ``candidates``: the number of cells the sparse analysis scores."""
    return candidate_cells(counts, spec).agg(F.count(F.lit(1)).alias("candidates"))


def grid_cells(spark: SparkSession, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Every planar cell ``cx, cy`` of the grid (``nx * ny`` rows), generated in parallel."""
    return spark.range(spec.cells).select(
        F.pmod(F.col("id"), F.lit(spec.nx)).cast("int").alias("cx"),
        F.floor(F.col("id") / F.lit(spec.nx)).cast("int").alias("cy"),
    )


def space_time_cube(spark: SparkSession, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Every cube cell ``cx, cy, t`` (``nx * ny * steps`` rows), generated in parallel."""
    per_step = spec.cells
    return spark.range(spec.total_cells).select(
        F.pmod(F.col("id"), F.lit(spec.nx)).cast("int").alias("cx"),
        F.pmod(F.floor(F.col("id") / F.lit(spec.nx)), F.lit(spec.ny)).cast("int").alias("cy"),
        (F.floor(F.col("id") / F.lit(per_step)) + F.lit(1)).cast("int").alias("t"),
    )


def zero_fill_counts(cube: DataFrame, counts: DataFrame) -> DataFrame:
    """Each cube cell with its count, 0 where the cell is empty."""
    return cube.join(counts, list(CELL), "left").select(
        *CELL, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def union_slices(slices: Sequence[DataFrame]) -> DataFrame:
    """Append per-slice results (union all, by column name)."""
    if not slices:
        raise ValueError("need at least one slice")
    out = slices[0]
    for s in slices[1:]:
        out = out.unionByName(s)
    return out


def cell_daily_series(counts: DataFrame, steps: int = DEFAULT_GRID.steps) -> DataFrame:
    """Per planar cell, its counts for steps ``1..steps`` as one array, zeros included.

    Groups hold at most ``steps`` rows (counts are already aggregated), so the
    array is built inside each group without a zero-filled join.
    """
    by_cell = counts.groupBy("cx", "cy").agg(F.map_from_entries(F.collect_list(F.struct("t", "n"))).alias("_m"))
    series = F.transform(F.sequence(F.lit(1), F.lit(steps)), lambda i: F.coalesce(F.try_element_at("_m", i), F.lit(0)).cast("bigint"))
    return by_cell.select("cx", "cy", series.alias("counts")).withColumn(
        "total", F.aggregate("counts", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    )
