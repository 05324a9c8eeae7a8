"""Whitening of vectors along their leading principal components.

The components are found by subspace iteration.  A block of directions is multiplied
with the covariance again and again; a Chebyshev recurrence over several products damps
the part of the spectrum that is not wanted, and QR and Rayleigh-Ritz turn the block into
the best directions it holds.  This goes on until what the covariance leaves of each
component proves it exact.  The covariance comes from one pass over the distributed,
centred vectors.  For wide vectors it is never formed, so they need no square table: each
product is then a pass of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.session import materialize

COMPONENTS = 4
#: Dimensions up to which the covariance is formed.
SQUARE = 512
#: Directions iterated beside the wanted ones, and products with the covariance per filter.
GUARD, DEGREE = 28, 10
#: Largest part of the first eigenvalue that the covariance may leave of a component.
TOLERANCE = 1e-13
MAX_FILTERS = 100


@dataclass(frozen=True)
class Whitening:
    """Sums per dimension over ``n`` distinct vectors, and their leading components by falling eigenvalue."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float
    #: Largest absolute difference between the whitened vectors' covariance and the identity.
    identity_error: float


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def covariance_product(vectors: DataFrame, n: int, mean: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that multiplies a block of directions with the covariance of ``vectors`` (``x``); see ``SQUARE`` for its passes over them."""

    def product(block: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for batch in batches:
                centred = _rows(batch.column(0)) - mean
                total += centred.T @ (centred @ block)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "part"])

        cells = vectors.select("x").mapInArrow(partial, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("part"))
        out = np.zeros(block.size)
        for cell, part in cells.collect():  # as many rows as the block has entries
            out[cell] = part
        return out.reshape(block.shape) / n

    if len(mean) > SQUARE:
        return product
    covariance = product(np.eye(len(mean)))
    return lambda block: covariance @ block


def filtered(product: Callable[[np.ndarray], np.ndarray], block: np.ndarray, bound: float, degree: int) -> np.ndarray:
    """Chebyshev polynomial of the covariance times ``block``: at most 1 on eigenvalues up to ``bound``, and fast growing beyond."""
    half = bound / 2
    before, now = block, (product(block) - half * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (product(now) - half * now) / half - before
    return now


def leading_components(product: Callable[[np.ndarray], np.ndarray], dimensions: int, components: int = COMPONENTS, seed: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eigenvectors (as columns) and eigenvalues by falling value, and the covariance's product with the vectors."""
    size = min(dimensions, components + GUARD)
    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, size)))[0]
    for _ in range(MAX_FILTERS):
        image = product(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        turn = turn[:, ::-1]
        block, image, values = block @ turn, image @ turn, values[::-1]
        wanted = slice(0, min(components, size))
        left = np.linalg.norm(image[:, wanted] - block[:, wanted] * values[wanted], axis=0)
        if size == dimensions or values[0] <= 0 or left.max() <= TOLERANCE * values[0]:
            return block[:, wanted], values[wanted], image[:, wanted]
        block = np.linalg.qr(filtered(product, block, max(values[-1], 1e-9 * values[0]), DEGREE))[0]
    raise RuntimeError(f"no exact components after {MAX_FILTERS} filters")


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct vectors of ``x`` (arrays of longs of equal length); null rows take no part, and without any the result is None.

    Components without variance are left out.
    """
    distinct = materialize(vectors.where("x is not null").select("x").distinct())
    n = distinct.count()
    if not n:
        return None
    exact = F.col("v").cast("decimal(38,0)")
    sums = distinct.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum(exact), F.sum(exact * exact)).orderBy("i").collect()
    total = [int(r[1]) for r in sums]
    variance = sum(n * int(r[2]) - s * s for r, s in zip(sums, total)) / (n * n)
    product = covariance_product(distinct, n, np.array([s / n for s in total]))
    found, values, image = leading_components(product, len(total), components)
    varied = values > 1e-12 * max(variance, 1e-300)
    found, values, image = found[:, varied], values[varied], image[:, varied]
    scale = np.sqrt(values)
    error = np.abs((found / scale).T @ (image / scale) - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, tuple(total), found, values, variance, float(error))


def whitened(model: Whitening, x: Column) -> Column:
    """Each vector's distance from the mean along every component, in standard deviations, as an array."""
    axes, mean = model.components / np.sqrt(model.eigenvalues), np.array(model.sums) / model.n

    @F.arrow_udf("array<double>")
    def projected(vectors: pa.Array) -> pa.Array:
        return pa.array(list((_rows(vectors) - mean) @ axes), pa.list_(pa.float64()))

    return projected(x)


def deviation(model: Whitening, x: Column) -> Column:
    """Sum over dimensions of ``(n * x - sum)`` squared, exact; null if it does not fit 64 bits."""
    n, sums = model.n, model.sums

    @F.arrow_udf("long")
    def squares(vectors: pa.Array) -> pa.Array:
        rows = _rows(vectors)
        reach = n * int(np.abs(rows).max(initial=0)) + max(map(abs, sums))
        kind = np.int64 if reach * reach * len(sums) < 1 << 63 else object
        found = ((rows.astype(kind) * n - np.array(sums, kind)) ** 2).sum(1)
        return pa.array([v if v < 1 << 63 else None for v in found.tolist()], pa.int64())

    return squares(x)
