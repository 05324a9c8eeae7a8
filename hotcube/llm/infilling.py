"""Fill-in-the-middle examples, cut at token boundaries that a learned index finds.

A text is cut at two random boundaries into prefix, middle and suffix, which are put
in an order that lets a model learn to fill gaps.  Where a boundary lies is answered
by a piecewise-linear index: segments predict the offset of a boundary from its
number, with a bounded error, and the stored differences make the answer exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hotcube.llm.hashed_words import IS_WORD

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Largest distance in bytes between a boundary and its segment's line.
MAX_ERROR = 60
#: Percent of the texts that are transformed, and of these with the suffix first.
INFILLED, SUFFIX_FIRST = 50, 80
FORM = "n long, form string, prefix_chars long, middle_chars long, output string"


def boundaries(text: bytes) -> np.ndarray:
    """Byte offsets between a text's tokens, its start and end included.

    A token is a word with the white space before it; white space at the end is one too.
    """
    inside = IS_WORD[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    return np.concatenate([[0], ends, [len(text)]]) if text else np.zeros(1, np.int64)


@dataclass(frozen=True)
class RankIndex:
    """Segments of a line each, and what the boundaries differ from them."""

    first: np.ndarray
    base: np.ndarray
    slope: np.ndarray
    residual: np.ndarray

    def _predicted(self, rank: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first, rank, "right") - 1
        return self.base[segment] + np.rint(self.slope[segment] * (rank - self.first[segment])).astype(np.int64)

    def offset(self, rank: int) -> int:
        """The exact offset of boundary ``rank``."""
        return int(self._predicted(np.array([rank]))[0]) + int(self.residual[rank])


def fit_index(offsets: np.ndarray, max_error: int = MAX_ERROR) -> RankIndex:
    """An index of ascending ``offsets``: each segment goes on while one line through its first point fits all."""
    segments, start, reach = [], 0, 256
    while start < len(offsets):
        steps = np.arange(1, min(reach, len(offsets) - start))
        rise = offsets[start + 1 : start + 1 + len(steps)] - offsets[start]
        low, high = np.maximum.accumulate((rise - max_error) / steps), np.minimum.accumulate((rise + max_error) / steps)
        fits = int(np.argmin(low <= high)) if len(steps) and not (low <= high).all() else len(steps)
        if fits == len(steps) and start + reach < len(offsets):  # the segment may go on beyond what was read
            reach *= 2
            continue
        segments.append((start, offsets[start], (low[fits - 1] + high[fits - 1]) / 2 if fits else 0.0))
        start, reach = start + fits + 1, 256
    first, base, slope = (np.array(c) for c in zip(*segments))
    index = RankIndex(first, base, slope, np.zeros(0, np.int8))
    residual = offsets - index._predicted(np.arange(len(offsets)))
    return RankIndex(first, base, slope, residual.astype(np.min_scalar_type(-int(np.abs(residual).max()) - 1)))


def infilled_text(text: str | None, draws: tuple[int, int, int, int], infilled: int = INFILLED, suffix_first: int = SUFFIX_FIRST) -> tuple[int, str, int | None, int | None, str]:
    """Number of tokens, form, code points of prefix and middle, and the new text.

    The first two of the random numbers ``draws`` choose the cuts, the third whether
    the text is transformed and the last its order.  Null is an empty text.  Empty
    texts and those that hold a marker stay plain.
    """
    text = text or ""
    raw = text.encode()
    offsets = boundaries(raw)
    n = len(offsets) - 1
    if not text or draws[2] % 100 >= infilled or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    index = fit_index(offsets)
    a, b = sorted(index.offset(d % (n + 1)) for d in draws[:2])
    prefix, middle, suffix = raw[:a].decode(), raw[a:b].decode(), raw[b:].decode()
    if draws[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", len(prefix), len(middle), f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def random_draws(key: Column, seed: int = 42) -> Column:
    """Four random 32-bit numbers for a row, from the SHA-256 of the seed and its key; null is a key like any."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))


def infilled(text: Column, draws: Column) -> Column:
    """``infilled_text`` of a column: a struct of ``n, form, prefix_chars, middle_chars, output``."""

    @F.arrow_udf(FORM)
    def transformed(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        rows = [infilled_text(t.as_py(), d.as_py()) for t, d in zip(texts, numbers)]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)], ["n", "form", "prefix_chars", "middle_chars", "output"])

    return transformed(text, draws)


def restored(output: Column, form: Column) -> Column:
    """The original text of an output."""

    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        rest = F.substring(output, F.lit(len(first) + 1), F.length(output))
        one = F.substring_index(rest, second, 1)
        rest = F.substring(rest, F.length(one) + len(second) + 1, F.length(output))
        two = F.substring_index(rest, MIDDLE, 1)
        return one, two, F.substring(rest, F.length(two) + len(MIDDLE) + 1, F.length(output))

    prefix, suffix, middle = parts(PREFIX, SUFFIX)
    suffix2, prefix2, middle2 = parts(SUFFIX, PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(prefix2, middle2, suffix2)).otherwise(output)
