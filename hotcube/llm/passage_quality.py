"""Document quality by attention over passages (multiple-instance learning).

Only whole documents carry labels, while what spoils one may fill a few of its
passages.  Every passage is encoded from how its kinds of characters follow each
other; a gated attention weight says how much it counts; the weighted mean of the
encoded passages is scored.  Encoder, gate and scorer are trained together from
the documents' labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.llm.sampling import collected, labelled_sample, split_sample

#: Bytes of a passage.
PASSAGE = 400
#: Documents that score at least this count as good.
CUT = 0.3
#: Text bytes that are encoded at once.
CHUNK = 1 << 21
#: Kinds of characters; whatever is in none of these strings has kind 0, bytes over 0x7F have the next two.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",;:", b"!?", b"#*$%&", b"|", b"<>{}[]=_", b"/\\@", b"-'\"()")


def _kind_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for kind, members in enumerate(KINDS, 1):
        table[list(members)] = kind
    table[0x80:0xC0], table[0xC0:] = len(KINDS) + 1, len(KINDS) + 2
    return table


KIND = _kind_table()
SIDE = len(KINDS) + 3
WIDTH = SIDE * SIDE


@dataclass(frozen=True)
class PassageModel:
    """Weights of the encoder (W, b), gate (V, U, w) and scorer (c, bias)."""

    W: np.ndarray
    b: np.ndarray
    V: np.ndarray
    U: np.ndarray
    w: np.ndarray
    c: np.ndarray
    bias: np.ndarray


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and where each text's passages start; an empty text has one empty passage."""
    size = np.array([len(t) for t in texts], np.int64)
    count = np.maximum(1, -(-size // PASSAGE))
    first = np.concatenate([[0], np.cumsum(count)[:-1]])
    kind = KIND[np.frombuffer(b"".join(texts), np.uint8)]
    start = np.repeat(np.concatenate([[0], np.cumsum(size)[:-1]]), size)
    within = np.arange(len(kind)) - start
    passage = np.repeat(first, size) + within // PASSAGE
    before = np.concatenate([[0], kind[:-1]]) if len(kind) else kind
    before = np.where(within % PASSAGE == 0, 0, before)
    counts = np.bincount(passage * WIDTH + before * SIDE + kind, minlength=int(count.sum()) * WIDTH).reshape(-1, WIDTH)
    return np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True))).astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(m: PassageModel, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of the texts, and what lies on the way to them."""
    sizes = np.diff(np.append(first, len(x)))
    h = np.tanh(x @ m.W + m.b)
    t, g = np.tanh(h @ m.V), _sigmoid(h @ m.U)
    e = np.exp(np.clip((t * g) @ m.w, -30, 30))
    a = e / np.repeat(np.add.reduceat(e, first), sizes)
    z = np.add.reduceat(a[:, None] * h, first)
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "sizes": sizes, "s": z @ m.c + m.bias}


def _gradients(m: PassageModel, x: np.ndarray, first: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    r = _forward(m, x, first)
    ds = (_sigmoid(r["s"]) - y) * weight / len(y)
    dz = np.repeat(ds[:, None] * m.c, r["sizes"], axis=0)
    da = (dz * r["h"]).sum(1)
    de = r["a"] * (da - np.repeat(np.add.reduceat(r["a"] * da, first), r["sizes"]))
    dt = de[:, None] * m.w * r["g"] * (1 - r["t"] ** 2)
    dg = de[:, None] * m.w * r["t"] * r["g"] * (1 - r["g"])
    dh = (r["a"][:, None] * dz + dt @ m.V.T + dg @ m.U.T) * (1 - r["h"] ** 2)
    return {"W": x.T @ dh, "b": dh.sum(0), "V": r["h"].T @ dt, "U": r["h"].T @ dg, "w": (r["t"] * r["g"]).T @ de, "c": r["z"].T @ ds, "bias": ds.sum(keepdims=True)}


def train(samples: list[tuple[str, int]]) -> PassageModel | None:
    """Fit and calibrate on ``(text, label)`` rows, a fifth of them kept apart for the latter; None if a class is missing."""
    fit, held = [s for i, s in enumerate(samples) if i % 5], samples[::5]
    if len({y for _, y in fit}) < 2 or len({y for _, y in held}) < 2:
        fit = held = samples
    model = learned(fit)
    return model and calibrated(model, raw_scores(model, [(t or "").encode() for t, _ in held]), np.array([y for _, y in held]))


def learned(samples: list[tuple[str, int]], encoded: int = 24, gate: int = 12, epochs: int = 30, batch: int = 64, rate: float = 0.01, seed: int = 7) -> PassageModel | None:
    """Weights fitted on ``(text, label)`` rows with Adam, not yet calibrated; None if a class is missing."""
    labels = np.array([y for _, y in samples], float)
    if len(set(labels)) < 2:
        return None
    bags = [passages([(t or "").encode()])[0] for t, _ in samples]
    rng = np.random.default_rng(seed)
    shapes = {"W": (WIDTH, encoded), "b": (encoded,), "V": (encoded, gate), "U": (encoded, gate), "w": (gate,), "c": (encoded,), "bias": (1,)}
    at = {k: rng.normal(0, 0.3, s) if k not in ("b", "bias") else np.zeros(s) for k, s in shapes.items()}
    mean, square = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    share = {c: (labels == c).mean() for c in (0.0, 1.0)}

    def gathered(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate([bags[i] for i in rows]), np.concatenate([[0], np.cumsum([len(bags[i]) for i in rows])[:-1]]).astype(int)

    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        for i in range(0, len(order), batch):
            rows = order[i : i + batch]
            y = labels[rows]
            found = _gradients(PassageModel(**at), *gathered(rows), y, 0.5 / np.where(y == 1, share[1.0], share[0.0]))
            step += 1
            for k, grad in found.items():
                grad = grad + 1e-4 * at[k]
                mean[k] = 0.9 * mean[k] + 0.1 * grad
                square[k] = 0.999 * square[k] + 0.001 * grad**2
                at[k] = at[k] - rate * (1 - epoch / epochs) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return PassageModel(**{k: v.astype(np.float32) for k, v in at.items()})


def calibrated(model: PassageModel, scores: np.ndarray, y: np.ndarray) -> PassageModel:
    """``model`` shifted so that the threshold which separates the raw scores of labelled documents best lies at ``CUT``."""
    edges = np.sort(scores)
    edges = np.concatenate([[edges[0] - 1], (edges[1:] + edges[:-1]) / 2])
    right = np.array([(scores[y == 1] >= t).mean() + (scores[y == 0] < t).mean() for t in edges])
    best = edges[np.isclose(right, right.max())]
    return replace(model, bias=(model.bias - best[len(best) // 2] + np.log(CUT / (1 - CUT))).astype(np.float32))


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Runs of whole texts of about ``CHUNK`` bytes; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > CHUNK:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text) + PASSAGE
    if run:
        yield run


def raw_scores(model: PassageModel, texts: list[bytes]) -> np.ndarray:
    """Scores of whole texts before they are brought between 0 and 1."""
    found = [_forward(model, *passages(run))["s"] for run in _chunks(texts)]
    return np.concatenate(found).astype(float) if found else np.zeros(0)


def _scored(model: PassageModel, text: Column) -> Column:
    """``raw_scores`` of a column of texts; null texts score as empty ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(raw_scores(model, [t or b"" for t in texts.cast(pa.binary()).to_pylist()]))

    return score(text)


def quality_score(model: PassageModel | None, text: Column) -> Column:
    """Score from 0 to 1; ``CUT`` or more means good.  Null texts score as empty ones; without a model all score 0.5."""
    if model is None:
        return F.lit(0.5)
    return 1 / (1 + F.exp(-_scored(model, text)))


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows_per_class: int = 2500, max_chars: int = 20_000) -> PassageModel | None:
    """Learn from at most ``rows_per_class`` labelled documents per class.

    The weights are fitted on texts of up to ``max_chars`` characters and
    calibrated on texts of every length, of which only the scores are collected.
    """
    training, held = split_sample(labelled_sample(docs, labels, "quality", rows_per_class, usable), 5)
    model = learned(collected(training.where(F.length("text") <= max_chars), "text", "label"))
    if model is None:
        return None
    found = np.array(collected(held.withColumn("score", _scored(model, F.col("text"))), "score", "label"))
    return calibrated(model, found[:, 0], found[:, 1])


def score_documents(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """``docs`` with a column ``quality``, learned from ``labels`` (``doc_id, quality``)."""
    return docs.withColumn("quality", quality_score(fit(docs, labels, usable), F.col("text")))
