"""How many pairs of points lie at each distance, without ever listing the pairs.

Points become counts in small square cells.  How often two cells at a given offset hold
a pair is the correlation of the counts with themselves, which a Fourier transform gives
for all offsets at once; it is taken tile by tile, each with a margin as wide as the
largest distance.  Positions that hold many points are compared exactly instead.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.grid import DEFAULT_GRID, GridSpec
from hotcube.session import materialize

#: Cells per band of distance, and cells along the side of a tile.
CELLS, TILE = 10, 500
#: A position is compared exactly if it holds at least one in this many points; so there are no more of them than this.
HEAVY_SHARE = 1000


def band_shares(bands: int) -> np.ndarray:
    """For every offset between two cells, the share of their pairs that falls into each band of distance."""
    reach = np.arange(-bands * CELLS - 1, bands * CELLS + 2)
    # The difference of two places that are even within their cells: a triangle around the offset.
    step = (np.arange(16) + 0.5) / 8 - 1
    weight = (1 - np.abs(step)) / (1 - np.abs(step)).sum()
    squares = (reach[:, None] + step) ** 2
    out = np.zeros((bands, len(reach), len(reach)))
    for a, wa in zip(squares.T, weight):
        for b, wb in zip(squares.T, weight):
            band = np.ceil(np.sqrt(a[:, None] + b) / CELLS).astype(int)
            for k in range(1, bands + 1):
                out[k - 1] += wa * wb * (band == k)
    return out


def pair_distances(points: DataFrame, spec: GridSpec = DEFAULT_GRID, width: float = 0.001, bands: int = 10) -> DataFrame:
    """``k, pairs, ratio`` for distances of 0 (``k`` = 0) and for each band of ``width`` up to ``bands`` of them.

    ``points`` holds ``lon, lat`` inside the envelope, repeats included.  ``ratio``
    compares the pairs with those of an even spread over the envelope.  All but the pairs
    at distance 0 and those of crowded positions are estimates, usually within 1 %.
    """
    spark = points.sparkSession
    positions = materialize(points.groupBy(F.col("lon").alias("x"), F.col("lat").alias("y")).agg(F.count("*").alias("n")))
    n = F.col("n").cast("double")
    total, same = positions.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(n * (n - 1) / 2), F.lit(0.0))).first()
    is_heavy = F.col("n") * HEAVY_SHARE >= total
    side, margin = width / CELLS, bands * CELLS + 1

    # Crowded positions against all others near them, found by buckets as wide as the largest distance.
    def bucket(c: Column) -> Column:
        return F.floor(c / (width * bands))

    around = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    heavy = positions.where(is_heavy).select(F.col("x").alias("hx"), F.col("y").alias("hy"), F.col("n").alias("hn"))
    heavy = heavy.withColumn("dx", around).withColumn("dy", around).select("hx", "hy", "hn", (bucket(F.col("hx")) + F.col("dx")).alias("bx"), (bucket(F.col("hy")) + F.col("dy")).alias("by"))
    met = positions.withColumns({"bx": bucket(F.col("x")), "by": bucket(F.col("y")), "heavy": is_heavy}).join(F.broadcast(heavy), ["bx", "by"])
    dx, dy = F.col("x") - F.col("hx"), F.col("y") - F.col("hy")
    distance, half = F.sqrt(dx * dx + dy * dy), F.when(F.col("heavy"), 0.5).otherwise(1.0)  # two crowded positions meet twice
    exact = met.where(distance > 0).select(_band(distance, width, bands).alias("k"), (half * F.col("n") * F.col("hn")).alias("pairs"))

    cells = positions.where(~is_heavy).groupBy(F.floor((F.col("x") - spec.x0) / side).alias("i"), F.floor((F.col("y") - spec.y0) / side).alias("j"))
    cells = cells.agg(F.sum("n").alias("n"), F.sum(n * n).alias("own"))
    tiles = {c: F.explode(F.array_distinct(F.array(*(F.floor((F.col(c) + m) / TILE) for m in (-margin, 0, margin))))) for c in ("i", "j")}
    placed = cells.withColumn("ti", tiles["i"]).withColumn("tj", tiles["j"])
    shares = band_shares(bands)

    def correlated(rows: pa.Table) -> pa.Table:
        i, j, count, own = (rows[c].to_numpy() for c in ("i", "j", "n", "own"))
        i, j = i - rows["ti"][0].as_py() * TILE + margin, j - rows["tj"][0].as_py() * TILE + margin
        size = TILE + 2 * margin
        every, inner = np.zeros((size, size)), np.zeros((size, size))
        every[i, j] = count
        central = (i >= margin) & (i < margin + TILE) & (j >= margin) & (j < margin + TILE)
        inner[i[central], j[central]] = count[central]
        found = np.fft.irfft2(np.fft.rfft2(every) * np.conj(np.fft.rfft2(inner)), s=(size, size))
        found = np.roll(found, (margin, margin), (0, 1))[: 2 * margin + 1, : 2 * margin + 1]
        found[margin, margin] -= own[central].sum()  # pairs at one position are counted apart
        return pa.table({"k": np.arange(1, bands + 1, dtype=np.int32), "pairs": (shares * found).sum((1, 2)) / 2})

    even = placed.groupBy("ti", "tj").applyInArrow(correlated, "k int, pairs double")
    summed = exact.where("k is not null").unionByName(even).groupBy("k").agg(F.sum("pairs").alias("pairs"))
    summed = summed.unionByName(spark.range(1).select(F.lit(0).alias("k"), F.lit(float(same)).alias("pairs")))
    area = (spec.x1 - spec.x0) * (spec.y1 - spec.y0)
    expected = F.lit(total * (total - 1) / 2 * math.pi * width * width / area) * (2 * F.col("k") - 1)
    every = spark.range(bands + 1).select(F.col("id").cast("int").alias("k")).join(summed, "k", "left").fillna(0.0, ["pairs"])
    pairs = F.greatest(F.col("pairs"), F.lit(0.0))
    return every.select("k", pairs.alias("pairs"), F.when((F.col("k") > 0) & (F.lit(total) >= 2), F.try_divide(pairs, expected)).alias("ratio"))


def _band(distance: Column, width: float, bands: int) -> Column:
    """The band of a distance above 0; null beyond the last."""
    out = F.lit(None).cast("int")
    for k in range(bands, 0, -1):
        out = F.when(distance <= k * width, k).otherwise(out)
    return out
