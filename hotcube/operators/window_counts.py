"""Points in many rectangles of any size, such as windows that reach far beyond the data.

Each axis is cut into strips that hold about as many positions each.  A rectangle then
falls into three parts.  In the strips of its west and east edge, both coordinates are
tested.  Between them, in the strips of its south and north edge, it is enough to know
the strip of a point's longitude.  What is left are whole cells of the two axes' strips.
So a rectangle costs at most five look-ups, however large it is, and a look-up takes
steps in proportion to the logarithm of the strip's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.session import stored

#: Positions of all days that a strip holds about.
STRIP_POSITIONS = 1_000_000
#: Parts into which the look-ups of whole cells are spread.
SPREAD = 8
GROUP = ("part", "t", "strip")
BOX = ("x1", "x2", "y1", "y2")


def weights_in_boxes(x: np.ndarray, y: np.ndarray, n: np.ndarray, x1: np.ndarray, x2: np.ndarray, y1: np.ndarray, y2: np.ndarray) -> np.ndarray:
    """Sum of ``n`` over the points ``x, y`` in each closed box.

    Points are sorted by ``x``, so a box is a range of them, and then parted by the bits
    of their rank in ``y``, highest first, while every box keeps track of its range.
    """
    order = np.argsort(x, kind="stable")
    x, y, n = x[order], y[order], n[order]
    rank = np.empty(len(y), np.int64)
    rank[np.argsort(y, kind="stable")] = np.arange(len(y))
    y = np.sort(y)
    limit = np.concatenate([np.searchsorted(y, y2, "right"), np.searchsorted(y, y1, "left")])
    low, high = np.tile(np.searchsorted(x, x1, "left"), 2), np.tile(np.searchsorted(x, x2, "right"), 2)
    below = np.zeros(len(limit), np.int64)
    for bit in reversed(range(len(y).bit_length())):
        one = (rank >> bit & 1).astype(bool)
        zeros, weight = (np.concatenate([[0], np.cumsum(v)]) for v in (~one, np.where(one, 0, n)))
        larger = (limit >> bit & 1).astype(bool)
        below += np.where(larger, weight[high] - weight[low], 0)
        low, high = (np.where(larger, zeros[-1] + v - zeros[v], zeros[v]) for v in (low, high))
        order = np.argsort(one, kind="stable")
        rank, n = rank[order], n[order]
    upper, lower = np.split(below, 2)
    return upper - lower


def _strip(bounds: list[float], value: str) -> Column:
    edges = np.unique(bounds)

    @F.arrow_udf("int")
    def strip(values: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, values.to_numpy(zero_copy_only=False), "right"), pa.int32())

    return strip(F.col(value))


def _part(part: int, strip: Column | str, values: dict[str, Column | str]) -> Column:
    """One part's row: its group, and the coordinates to compare there as doubles."""
    where = F.lit(part).alias("part"), (F.col(strip) if isinstance(strip, str) else strip).cast("int").alias("strip")
    return F.struct(*where, *((F.col(v) if isinstance(v, str) else v).cast("double").alias(k) for k, v in values.items()))


def count_in_windows(points: DataFrame, windows: DataFrame) -> DataFrame:
    """Points ``x, y, t`` in each closed rectangle ``window_id, x1, y1, x2, y2, t`` of the same ``t``: ``window_id, n``.

    Rows with the same ``window_id`` add up.  Windows without a point may be missing.
    """
    positions = stored(points.groupBy("x", "y", "t").agg(F.count(F.lit(1)).alias("n")))
    strips = -(-positions.count() // STRIP_POSITIONS)
    cuts = [i / strips for i in range(1, strips)]
    bounds = dict(zip("xy", positions.approxQuantile(["x", "y"], cuts, 0.1 / strips) if cuts else ([], [])))
    placed = positions.withColumns({f"s{c}": _strip(bounds[c], c) for c in "xy"})
    rows = F.array(_part(0, "sx", {"x": "x", "y": "y"}), _part(1, "sy", {"x": "sx", "y": "y"}))
    cells = placed.groupBy("t", "sx", "sy").agg(F.sum("n").alias("n")).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    whole = cells.select("t", "n", F.inline(F.array(_part(2, "copy", {"x": "sx", "y": "sy"}))))
    found = placed.select("t", "n", F.inline(rows)).unionByName(whole)

    edges = windows.where("x1 <= x2 and y1 <= y2").withColumns({f"s{c}": _strip(bounds[c[0]], c) for c in BOX})
    exact = {c: F.col(c) for c in BOX}
    inner = {"x1": F.col("sx1") + 1, "x2": F.col("sx2") - 1}
    between = {"y1": F.col("sy1") + 1, "y2": F.col("sy2") - 1}
    wide, high = F.col("sx2") - F.col("sx1") > 1, F.col("sy2") - F.col("sy1") > 1
    asked = F.array(
        _part(0, "sx1", exact),
        F.when(F.col("sx2") > F.col("sx1"), _part(0, "sx2", exact)),
        F.when(wide, _part(1, "sy1", exact | inner)),
        F.when(wide & (F.col("sy2") > F.col("sy1")), _part(1, "sy2", exact | inner)),
        F.when(wide & high, _part(2, F.pmod(F.hash("window_id"), F.lit(SPREAD)), inner | between)),
    )
    boxes = edges.select("window_id", "t", F.inline(F.filter(asked, lambda a: a.isNotNull())))

    def counted(group: pa.Table, asking: pa.Table) -> pa.Table:
        inside = weights_in_boxes(*(group[c].to_numpy() for c in ("x", "y", "n")), *(asking[c].to_numpy() for c in BOX))
        return pa.table({"window_id": asking["window_id"], "n": pa.array(inside, pa.int64())})

    schema = f"window_id {windows.schema['window_id'].dataType.simpleString()}, n bigint"
    met = found.groupBy(*GROUP).cogroup(boxes.groupBy(*GROUP)).applyInArrow(counted, schema)
    return met.groupBy("window_id").agg(F.sum("n").alias("n"))
