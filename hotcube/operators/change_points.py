"""Steps at which the usual number of points in a cell shifts.

A cell's series of counts is cut into runs with a level of their own, so that Poisson
counts with these levels explain it best; every cut has a price, which keeps chance from
cutting.  Of all possible cuts the best are found by going through the series backwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from hotcube.grid import DEFAULT_GRID
from hotcube.operators.cube import cell_daily_series

#: Totals that differ by less are equal: then fewer cuts win, and after that earlier ones.
TIE = 1e-6


def best_cuts(series: list[int]) -> tuple[int, ...]:
    """The indices at which new runs begin."""
    size, price = len(series), 2 * math.log(len(series)) if series else 0.0
    before = [0]
    for n in series:
        before.append(before[-1] + n)
    # For every start, the lowest cost from there on, with its number of cuts and the cuts themselves.
    best: list[tuple[float, int, tuple[int, ...]]] = [(0.0, 0, ())] * (size + 1)
    for start in range(size - 1, -1, -1):
        found = None
        for end in range(start + 1, size + 1):
            total = before[end] - before[start]
            cost = -2 * total * math.log(total / (end - start)) if total else 0.0
            if end < size:
                rest, cuts, places = best[end]
                option = (cost + price + rest, cuts + 1, (end, *places))
            else:
                option = (cost, 0, ())
            if found is None or option[0] < found[0] - TIE or option[0] <= found[0] + TIE and option[1:] < found[1:]:
                found = option
        best[start] = found
    return best[0][2]


def change_points(counts: DataFrame, steps: int = DEFAULT_GRID.steps) -> DataFrame:
    """``cx, cy, t, before, after``: steps at which a cell's level changes, with the mean count of the runs on either side.

    ``counts`` holds ``cx, cy, t, n`` with absent steps as 0.  Cells whose level never
    changes have no row.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for cx, cy, series in zip(*(c.to_pylist() for c in batch.columns)):
                edges = [0, *best_cuts(series), steps]
                level = [sum(series[a:b]) / (b - a) for a, b in zip(edges, edges[1:])]
                rows += [(cx, cy, t + 1, *pair) for t, pair in zip(edges[1:-1], zip(level, level[1:]))]
            kinds = [pa.int32(), pa.int32(), pa.int32(), pa.float64(), pa.float64()]
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["cx", "cy", "t", "before", "after"])

    return cell_daily_series(counts, steps).select("cx", "cy", "counts").mapInArrow(cut, "cx int, cy int, t int, before double, after double")
