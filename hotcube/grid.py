"""Grid specifications: the envelope, cell side and number of time steps."""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Any


@dataclass(frozen=True)
class GridSpec:
    """A regular longitude x latitude x time grid over a closed envelope.

    ``x0..x1`` and ``y0..y1`` bound the envelope (all four edges included),
    ``size`` is the side of a square cell in degrees and ``steps`` the number of
    time steps, numbered from 1.  The derived shape uses ``ceil`` on the double
    quotient, and the largest cell index is clamped to ``nx - 1`` / ``ny - 1`` so
    that points on the north and east edges land in the last row or column.
    """

    x0: float = -74.25
    x1: float = -73.7
    y0: float = 40.5
    y1: float = 40.9
    size: float = 0.01
    steps: int = 31

    def __post_init__(self) -> None:
        if not (self.x0 <= self.x1 and self.y0 <= self.y1):
            raise ValueError(f"empty envelope: {self}")
        if not self.size > 0:
            raise ValueError(f"cell size must be positive: {self.size}")
        if self.steps < 1:
            raise ValueError(f"need at least one time step: {self.steps}")

    @property
    def nx(self) -> int:
        return max(1, math.ceil((self.x1 - self.x0) / self.size))

    @property
    def ny(self) -> int:
        return max(1, math.ceil((self.y1 - self.y0) / self.size))

    @property
    def cells(self) -> int:
        """Number of planar cells, ``nx * ny``."""
        return self.nx * self.ny

    @property
    def total_cells(self) -> int:
        """Number of space-time cells ``N = nx * ny * steps`` (exact Python int)."""
        return self.nx * self.ny * self.steps

    def with_steps(self, steps: int) -> "GridSpec":
        return GridSpec(self.x0, self.x1, self.y0, self.y1, self.size, steps)


# The study grid used by default: New York at 0.01 degrees, one step per day of month.
DEFAULT_GRID = GridSpec()


@dataclass(frozen=True)
class GridColumns:
    """Grid parameters read from columns, for analysing many grids in one job.

    Rows carry the grid key (``area_id`` by default).  When ``grids`` is given
    (a small table with one row per grid holding the columns named here), only
    the key travels through shuffles and the operators join the grid columns
    back, broadcast, where they need them.  Without it every row carries all
    grid columns, which the operators then keep as grouping keys; they depend
    only on the grid key, so grouping by them does not change any group.
    """

    key: str = "area_id"
    x0: str = "x0"
    x1: str = "x1"
    y0: str = "y0"
    y1: str = "y1"
    size: str = "cell_size"
    nx: str = "nx"
    ny: str = "ny"
    steps: str = "steps"
    total_cells: str = "n_cells"
    grids: Any = field(default=None, compare=False, hash=False)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.x0, self.y0, self.size, self.nx, self.ny, self.steps, self.total_cells)

    @property
    def carry(self) -> tuple[str, ...]:
        return (self.key,) if self.grids is not None else (self.key, *self.columns)


def attach_grid(df, spec: "GridSpec | GridColumns"):
    """Join the grid columns onto rows that carry only the grid key (one row per grid; Spark broadcasts them if they are small)."""
    if not isinstance(spec, GridColumns) or spec.grids is None:
        return df
    missing = [c for c in spec.columns if c not in df.columns]
    if not missing:
        return df
    return df.join(spec.grids.select(spec.key, *missing), spec.key)


def grid_values(spec: "GridSpec | GridColumns") -> dict:
    """The grid parameters as literals (``GridSpec``) or columns (``GridColumns``)."""
    from pyspark.sql import functions as F

    names = ("x0", "x1", "y0", "y1", "size", "nx", "ny", "steps", "total_cells")
    if isinstance(spec, GridColumns):
        return {n: F.col(getattr(spec, n)) for n in names}
    return {n: getattr(spec, n) for n in names}


def carried(spec: "GridSpec | GridColumns") -> tuple[str, ...]:
    """Grouping keys that keep each row's grid: none for a single ``GridSpec``."""
    return spec.carry if isinstance(spec, GridColumns) else ()
