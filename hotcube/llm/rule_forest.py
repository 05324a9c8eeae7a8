"""Quality rules on text statistics, with isolation forests for what fixed limits miss.

Fixed limits reject texts that are too short or mostly repetition.  Of the rest,
isolation forests find the odd ones: random splits on the rule statistics
isolate an unusual document after few steps.  How short a path is too short is
calibrated on labelled documents.  Characters and repetition have a forest each,
as a document that is odd in one of them is hard to isolate among splits on both.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotcube.llm.sampling import collected, labelled_sample

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Columns of the features that each forest splits on: characters and symbols, repeated lines and words.
FEATURES = ((0, 1), (2, 3))
#: Share of the good labelled documents that the calibrated thresholds may reject together.
MAX_GOOD_REJECTED = 0.005


def text_statistics(text: str | None) -> tuple[int, ...]:
    """``STATISTICS`` of one text; null counts as empty.

    ``word_chars``: code points in words.  ``n_symbols``: characters of
    ``#*$%&|<>``.  ``n_dup_lines``: lines with a word that equal an earlier line.
    ``n_repeat_words``: words inside a window of three words that occurs twice or
    more in the text.
    """
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated, counts = 0, Counter(windows)
    if len(counts) < len(windows):
        covered = 0  # words before this position are counted
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return (
        len(words),
        len(text) - (len(raw) - len(raw.translate(None, SPACES))),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def judged_text(text: Column, forests: tuple[Forest, ...] = ()) -> Column:
    """Struct of a text's ``STATISTICS`` and ``ordinary``: false where a forest rejects them."""
    fields = [T.StructField(c, T.LongType()) for c in STATISTICS]

    @F.arrow_udf(T.StructType([*fields, T.StructField("ordinary", T.BooleanType())]))
    def judged(texts: pa.Array) -> pa.Array:
        rows = np.array([text_statistics(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(STATISTICS))
        ordinary = np.ones(len(rows), bool)
        for forest in forests:
            ordinary &= anomaly(forest, rows) <= forest.threshold
        return pa.StructArray.from_arrays([*(pa.array(c) for c in rows.T), pa.array(ordinary)], [*STATISTICS, "ordinary"])

    return judged(text)


def base_failed(s: Column) -> Column:
    """True where the fixed limits reject a document with the statistics ``s``."""
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])


def _features(rows: np.ndarray) -> np.ndarray:
    """Characters, symbols, repeated lines and repeated words per word: what the fixed limits leave open, at any length of text."""
    return rows[:, 1:] / np.maximum(1, rows[:, :1])


def _expected_path(n: float) -> float:
    """Mean path length of an unsuccessful search in a binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


@dataclass(frozen=True)
class Forest:
    """Trees as arrays of nodes: feature, split value, children, and at leaves (feature -1) the path length."""

    trees: tuple
    expected: float
    columns: tuple[int, ...]
    threshold: float = np.inf


def grow(rows: np.ndarray, columns: tuple[int, ...], trees: int = 100, sample: int = 64, seed: int = 7) -> Forest:
    """An isolation forest over ``columns`` of the features of statistics rows; each tree sees ``sample`` of them.

    Small samples keep a cluster of similar odd documents as easy to isolate as a single one.
    """
    rng, values = np.random.default_rng(seed), _features(rows)[:, columns]
    sample = min(sample, len(values))
    limit = int(np.ceil(np.log2(max(2, sample))))
    grown = []
    for _ in range(trees):
        nodes: list[list[float]] = []

        def split(part: np.ndarray, depth: int) -> int:
            at = len(nodes)
            nodes.append([-1, 0.0, 0, 0, depth + _expected_path(len(part))])
            low, high = part.min(0), part.max(0)
            open_ = np.flatnonzero(high > low)
            if depth < limit and len(part) > 1 and len(open_):
                f = int(rng.choice(open_))
                value = rng.uniform(low[f], high[f])
                left = part[:, f] <= value
                nodes[at][:2] = [f, value]
                nodes[at][2] = split(part[left], depth + 1)
                nodes[at][3] = split(part[~left], depth + 1)
            return at

        split(values[rng.choice(len(values), sample, replace=False)], 0)
        grown.append(np.array(nodes))
    return Forest(tuple(grown), _expected_path(sample), columns)


def anomaly(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Anomaly scores from 0 to 1: 2 to the power of minus the mean path over the expected path."""
    values, total = _features(rows)[:, forest.columns], np.zeros(len(rows))
    for nodes in forest.trees:
        at = np.zeros(len(rows), int)
        while True:
            feature = nodes[at, 0].astype(int)
            inner = np.flatnonzero(feature >= 0)
            if not len(inner):
                break
            here = at[inner]
            left = values[inner, feature[inner]] <= nodes[here, 1]
            at[inner] = np.where(left, nodes[here, 2], nodes[here, 3])
        total += nodes[at, 4]
    return 2 ** (-total / len(forest.trees) / max(forest.expected, 1e-9))


def calibrated(forest: Forest, rows: np.ndarray, good: np.ndarray) -> Forest:
    """Set the threshold where as many bad rows fall as possible while nearly all good ones stay."""
    if not good.any() or good.all():
        return forest
    found, most = anomaly(forest, rows), MAX_GOOD_REJECTED / len(FEATURES)
    steps = np.unique(found)
    edges = np.append((steps[1:] + steps[:-1]) / 2, np.inf)
    gain = np.array([(found[~good] > t).mean() - (found[good] > t).mean() if (found[good] > t).mean() <= most else -1 for t in edges])
    return replace(forest, threshold=float(edges[np.flatnonzero(gain == gain.max())[-1]]))


def fit(docs: DataFrame, labels: DataFrame, rows: int = 8192, rows_per_class: int = 3000) -> tuple[Forest, ...]:
    """Forests over about ``rows`` documents, calibrated on labelled ones (``doc_id, quality``).

    Both samples hold only documents that pass the fixed limits.  Empty if there is none.
    """
    total = docs.count()
    share = F.lit(min(1.0, rows / max(1, total)))
    order = F.xxhash64("doc_id", F.lit(11))
    drawn = docs.where(F.pmod(order, F.lit(1 << 30)) < share * (1 << 30)).select("doc_id", "text").orderBy(order, "doc_id").limit(2 * rows)

    def passing(df: DataFrame) -> DataFrame:
        return df.withColumn("s", judged_text(F.col("text"))).where(~base_failed(F.col("s")))

    plain = [tuple(r[0])[:-1] for r in collected(passing(drawn), "s")]
    if not plain:
        return ()
    known = collected(passing(labelled_sample(docs, labels, "quality", rows_per_class)), "s", "label")
    forests = tuple(grow(np.array(plain), columns) for columns in FEATURES)
    if not known:
        return forests
    rows_known, good = np.array([tuple(s)[:-1] for s, _ in known]), np.array([y == 1 for _, y in known])
    return tuple(calibrated(forest, rows_known, good) for forest in forests)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The verdict on every row of ``docs`` (``doc_id, text`` and any others), repeated rows one by one.

    Returns ``row`` (a struct of the row's own columns, whatever their names), the
    struct ``rules`` of statistics and the booleans ``base_failed`` and ``kept``.
    """
    judged = docs.select(F.struct("*").alias("row"), judged_text(F.col("text"), fit(docs, labels)).alias("rules"))
    judged = judged.withColumn("base_failed", base_failed(F.col("rules")))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rules.ordinary"))
