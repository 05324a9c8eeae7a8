"""hotcube: spatio-temporal hot-spot analysis on Spark DataFrames.

Points (for example taxi pickups) are binned into a longitude x latitude x time
grid, each cell is scored against its 3 x 3 x 3 neighbourhood with the
Getis-Ord Gi* statistic, and the highest-scoring cells are returned or written
out.  Every step is a DataFrame-to-DataFrame function built from Spark's
built-in column functions, so Catalyst plans the whole analysis as one job.
"""

from hotcube.grid import DEFAULT_GRID, GridSpec

__all__ = ["DEFAULT_GRID", "GridSpec"]
