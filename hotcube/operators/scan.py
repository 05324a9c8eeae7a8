"""Scan statistics on the counts of a grid: unusual boxes of any size, and cells that differ from their surroundings.

Points reach these only as counts per cell.  What a task gets is a table of the grid's
cells, whose size the grid fixes whatever the number of points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.grid import DEFAULT_GRID, GridSpec
from hotcube.operators.cube import grid_cells
from hotcube.session import stored

BOX = ("cx1", "cx2", "cy1", "cy2", "t1", "t2")
#: Rectangles whose spans of steps are compared at once.
RECTANGLES = 1024
DRAWS = 20_000


def running_sums(cells: list[tuple[int, int, int, int]], spec: GridSpec) -> np.ndarray:
    """Number of points below every corner of the cube: any box is a sum of eight of them."""
    cube = np.zeros((spec.nx + 1, spec.ny + 1, spec.steps + 1), np.int64)
    for cx, cy, t, n in cells:
        cube[cx + 1, cy + 1, t] = n
    return cube.cumsum(0).cumsum(1).cumsum(2)


def best_spans(rectangles: np.ndarray, sums: np.ndarray, taken: list[tuple[int, ...]]) -> tuple[np.ndarray, ...]:
    """For each rectangle ``cx1, cx2, cy1, cy2`` the span of steps with the highest likelihood ratio that meets no taken box.

    Returns ``t1, t2, points, expected, llr``; the ratio is -1 where no span is left.
    Equal ratios go to the shorter and then to the earlier span.
    """
    x1, x2, y1, y2 = rectangles.T
    below = sums[x2 + 1, y2 + 1] - sums[x1, y2 + 1] - sums[x2 + 1, y1] + sums[x1, y1]
    first, last = np.triu_indices(sums.shape[2] - 1)
    order = np.lexsort((first, last - first))
    first, last = first[order], last[order] + 1
    total, steps = int(sums[-1, -1, -1]), sums[-1, -1]
    points = below[:, last] - below[:, first]
    expected = below[:, -1:].astype(float) * (steps[last] - steps[first]) / max(1, total)
    with np.errstate(divide="ignore", invalid="ignore"):
        outside = np.where(points < total, (total - points) * np.log((total - points) / (total - expected)), 0.0)
        ratio = np.where(points > expected, points * np.log(points / expected) + outside, 0.0)
    for a1, a2, b1, b2, s1, s2 in taken:
        meets = (x1 <= a2) & (x2 >= a1) & (y1 <= b2) & (y2 >= b1)
        ratio[np.ix_(meets, (first < s2) & (last >= s1))] = -1
    best = np.argmax(ratio.round(6), axis=1)
    row = np.arange(len(best))
    return first[best] + 1, last[best], points[row, best], expected[row, best], ratio[row, best]


def unusual_boxes(counts: DataFrame, spec: GridSpec = DEFAULT_GRID, k: int = 10) -> DataFrame:
    """The ``k`` boxes in space and time that hold most points beyond what their place and their steps explain.

    ``counts`` holds ``cx, cy, t, n``.  Every box of cells competes, by the likelihood
    ratio ``llr`` of its points against those expected if place and time were
    independent; a box shares no cell with those ranked before it.  Returns ``rank``,
    the box's first and last indices, ``points, expected`` and ``llr``.

    Each rectangle keeps its best span of steps.  After a box is taken, only the
    rectangles that met it with a better ratio than the best free one are judged anew.
    """
    spark = counts.sparkSession
    sums = running_sums([tuple(r) for r in counts.select("cx", "cy", "t", "n").collect()], spec)  # one row per cell at most
    schema = ", ".join(f"{c} int" for c in BOX) + ", points long, expected double, llr double"

    def judged(rectangles: DataFrame, taken: list[tuple[int, ...]]) -> DataFrame:
        def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(0, len(batch), RECTANGLES):
                    part = batch.slice(i, RECTANGLES)
                    t1, t2, *rest = best_spans(np.stack([c.to_numpy() for c in part.columns], 1), sums, taken)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(t1, pa.int32()), pa.array(t2, pa.int32()), *map(pa.array, rest)], [*BOX, "points", "expected", "llr"])

        return rectangles.select(*BOX[:4]).mapInArrow(spans, schema)

    def ranges(size: int, low: str, high: str) -> DataFrame:
        starts = spark.range(size).select(F.col("id").cast("int").alias(low))
        return starts.select(low, F.explode(F.sequence(F.col(low), F.lit(size - 1))).alias(high))

    rectangles = ranges(spec.nx, "cx1", "cx2").crossJoin(ranges(spec.ny, "cy1", "cy2"))  # all rectangles of the grid
    best = stored(judged(rectangles.repartition(4 * spark.sparkContext.defaultParallelism), []))
    cells = (F.col("cx2") - F.col("cx1") + 1) * (F.col("cy2") - F.col("cy1") + 1) * (F.col("t2") - F.col("t1") + 1)
    order = [F.round("llr", 6).desc(), cells, *(F.col(c) for c in ("cx1", "cy1", "t1", "cx2", "cy2", "t2"))]
    found: list[tuple] = []
    while len(found) < k:
        taken = [row[:6] for row in found]
        free = F.lit(True)
        for box in taken:
            apart = [(F.col(low) > box[i + 1]) | (F.col(high) < box[i]) for i, (low, high) in ((0, BOX[:2]), (2, BOX[2:4]), (4, BOX[4:]))]
            free = free & (apart[0] | apart[1] | apart[2])
        top = best.where(free & (F.col("llr") > 0)).orderBy(*order).first()
        stale = ~free & (F.round("llr", 6) >= (round(top["llr"], 6) if top else 0)) & (F.col("llr") > 0)
        if taken and not best.where(stale).isEmpty():
            again = judged(best.where(stale).repartition(4 * spark.sparkContext.defaultParallelism), taken)
            best = stored(best.where(~stale).unionByName(again))
            continue
        if top is None:
            break
        found.append(tuple(top))
    rows = [(i, *map(int, r[:7]), float(r[7]), float(r[8])) for i, r in enumerate(found)]
    return spark.createDataFrame(rows, f"rank int, {schema}")


def local_moran(spark: SparkSession, counts: DataFrame, spec: GridSpec = DEFAULT_GRID, draws: int = DRAWS, level: float = 0.05, seed: int = 5) -> DataFrame:
    """Every planar cell with its local Moran's I and whether it is part of a busy or a quiet area, or an exception there.

    ``counts`` holds ``cx, cy, t, n``.  A cell's partners are the cells around it.
    ``p`` is the share of ``draws`` random choices of other cells in their place whose
    sum is as far out; the same seed gives the same result.  Returns ``cx, cy, x,
    moran_i, p, label``.
    """
    totals = counts.groupBy("cx", "cy").agg(F.sum("n").alias("x")).collect()  # one row per planar cell at most
    x = np.zeros((spec.nx, spec.ny), np.int64)
    for cx, cy, n in totals:
        x[cx, cy] = n
    flat, mean, total = x.ravel(), x.mean(), int(x.sum())
    variance = float(((flat - mean) ** 2).mean())
    others = min(8, len(flat) - 1)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        picks = rng.integers(0, max(1, len(flat) - 1), (draws, others))
        while others and len(again := np.flatnonzero((np.diff(np.sort(picks, 1), axis=1) == 0).any(1))):
            picks[again] = rng.integers(0, len(flat) - 1, (len(again), others))
        for batch in batches:
            rows = []
            for cx, cy in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own, around = cx * spec.ny + cy, x[max(0, cx - 1) : cx + 2, max(0, cy - 1) : cy + 2]
                k, near = around.size - 1, int(around.sum() - x[cx, cy])
                if not variance or not k:
                    rows.append((cx, cy, int(flat[own]), None, 1.0, "none"))
                    continue
                drawn = flat[picks[:, :k] + (picks[:, :k] >= own)].sum(1)
                busy, busy_around = int(flat[own]) * len(flat) > total, near * len(flat) > k * total
                p = float((drawn >= near).mean() if busy_around else (drawn <= near).mean())
                label = f"{'high' if busy else 'low'}-{'high' if busy_around else 'low'}" if p <= level else "none"
                rows.append((cx, cy, int(flat[own]), float((flat[own] - mean) * (near / k - mean) / variance), p, label))
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)], ["cx", "cy", "x", "moran_i", "p", "label"])

    return grid_cells(spark, spec).mapInArrow(judged, "cx int, cy int, x long, moran_i double, p double, label string")
