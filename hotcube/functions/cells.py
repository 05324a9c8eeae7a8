"""Cell arithmetic and the Gi* score as column expressions.

Grid parameters may be Python numbers (inlined as literals, so Catalyst folds
them) or Columns (when several grids are analysed in one job and each row carries
its own grid).  All arithmetic on coordinates and scores is double precision in
the order written here, which makes results reproducible across engines.
"""

from __future__ import annotations

from itertools import product
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

Num = Union[int, float, Column]

# Offsets (dx, dy, dt) of the 3 x 3 x 3 neighbourhood, the cell itself included.
NEIGHBOUR_OFFSETS = tuple(product((-1, 0, 1), repeat=3))


def as_col(v: Num | str) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return F.lit(v)


def cell_index(value: Column, lo: Num, size: Num, n: Num) -> Column:
    """Zero-based cell index ``min(floor((value - lo) / size), n - 1)``.

    Only valid for values already inside the closed envelope: the offset is then
    not negative, and the clamp sends the upper edge to the last cell.  A value on
    an interior grid line may land in the lower cell because of rounding; that is
    the rule, kept so that results do not depend on decimal representations.
    """
    idx = F.floor((value - as_col(lo)) / as_col(size))
    return F.least(idx, as_col(n) - F.lit(1)).cast("int")


def bucket_index(value: Column, lo: Num, size: Num) -> Column:
    """Unclamped bucket ``floor((value - lo) / size)`` for any value (monotone in value)."""
    return F.floor((value - as_col(lo)) / as_col(size))


def cell_corner(index: Column, lo: Num, size: Num) -> Column:
    """South-west corner coordinate of a cell: ``index * size + lo``."""
    return index * as_col(size) + as_col(lo)


def axis_span(i: Column, lo: Num, hi: Num, reach: int = 1) -> Column:
    """Number of in-bounds positions at most ``reach`` from ``i`` on an axis ``lo..hi``."""
    return F.least(i + F.lit(reach), as_col(hi)) - F.greatest(i - F.lit(reach), as_col(lo)) + F.lit(1)


def indices_around(axis: str, reach: int, n: int) -> Column:
    """A row for every in-bounds index at most ``reach`` from the one in column ``axis``."""
    return F.explode(F.sequence(F.greatest(F.col(axis) - reach, F.lit(0)), F.least(F.col(axis) + reach, F.lit(n - 1))))


def neighbour_weight(cx: Column, cy: Column, t: Column, nx: Num, ny: Num, steps: Num) -> Column:
    """In-bounds neighbours of a cube cell, itself included: 27, 18, 12 or 8."""
    w = (
        axis_span(cx, 0, as_col(nx) - F.lit(1))
        * axis_span(cy, 0, as_col(ny) - F.lit(1))
        * axis_span(t, 1, as_col(steps))
    )
    return w.cast("bigint")


def gi_star(s: Column, w: Column, m: Column, sd: Column, n_cells: Num) -> Column:
    """Getis-Ord Gi* z-score with binary weights, null when the deviation is 0.

    ``z = (s - m*w) / (sd * sqrt((N*w - w*w) / (N - 1)))``; ``N*w`` and ``w*w`` are
    64-bit integer products, so grids of billions of cells do not overflow.
    """
    n = as_col(n_cells).cast("bigint")
    w = w.cast("bigint")
    var_term = (n * w - w * w) / (n - F.lit(1))
    return F.when(
        (sd > 0) & (n > 1),
        (s - m * w) / (sd * F.sqrt(var_term)),
    )
