"""Approximate summaries of the cell counts.

* distinct occupied cells: HyperLogLog++ (``approx_count_distinct``), merged
  from per-task sketches, so no exact distinct set is built;
* quantiles of the per-cell counts: Spark's ``percentile_approx`` (a
  Greenwald-Khanna style summary);
* heavy cells: ``approx_top_k``, a frequent-items sketch.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ("cx", "cy", "t")


def approx_distinct_cells(cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row ``occupied_cells``: estimated number of distinct ``cx, cy, t``."""
    return cells.agg(F.approx_count_distinct(F.struct(*CELL), rsd).cast("double").alias("occupied_cells"))


def approx_count_quantiles(counts: DataFrame, levels=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles ``q, n_q`` of the per-cell counts (occupied cells only)."""
    qs = F.percentile_approx("n", list(levels), accuracy).alias("_v")
    levels_col = F.array(*[F.lit(float(q)) for q in levels])
    return counts.agg(qs).select(F.inline(F.arrays_zip(levels_col.alias("q"), F.col("_v").alias("n_q")))).select(
        F.col("q").cast("double"), F.col("n_q").cast("bigint")
    )


def approx_heavy_cells(cells: DataFrame, phi: float = 0.001) -> DataFrame:
    """Cells holding about ``phi`` of all points or more: ``cx, cy, t, n_est``.

    Every cell with ``n >= phi * P`` is returned, no cell with ``n < phi * P / 2``
    is, and ``n_est`` is within ``phi * P / 2`` of ``n``.  Spark's frequent-items
    sketch tracks cell numbers; its error is at most 3.5 / tracked of all points.
    """
    tracked = 1 << math.ceil(math.log2(20 / phi))
    code = (F.col("cx").cast("bigint") * (1 << 40)) + (F.col("cy").cast("bigint") * (1 << 20)) + F.col("t")
    top = cells.select(code.alias("_code")).agg(
        F.expr(f"approx_top_k(_code, {math.ceil(2 / phi)}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_total")
    )
    found = top.select("_total", F.inline("_top")).where(F.col("count") >= F.lit(0.75 * phi) * F.col("_total"))
    low = F.lit((1 << 20) - 1)
    return found.select(
        F.shiftright("item", 40).cast("int").alias("cx"),
        F.shiftright("item", 20).bitwiseAND(low).cast("int").alias("cy"),
        F.col("item").bitwiseAND(low).cast("int").alias("t"),
        F.col("count").cast("bigint").alias("n_est"),
    )
