"""Toxicity by compression distance.

Two zstandard dictionaries of equal size are trained, one on words that mark
toxic text and one on ordinary words; both end in the same body of ordinary
text, so a window costs the same under either unless the toxic dictionary knows
it better.  A window is one word, written as hexadecimal digits: a sequence that
refers to the dictionary costs about three bytes, which would hide the saving on
a word of four letters.  A document's statistic is its largest saving, and the
threshold on it is calibrated on labelled documents that trained no dictionary.
"""

from __future__ import annotations

import functools
import random
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.llm.sampling import collected, labelled_sample, split_sample

#: Compression level: optimal parsing, so that equal content costs the same under both dictionaries.
LEVEL = 16
MARK_BYTES, COMMON_BYTES = 4096, 16384
#: A document whose largest saving reaches the threshold scores at least this much.
CUT = 0.7
#: Longer words (text without spaces) are read in overlapping pieces.
PIECE, STEP = 48, 32
#: Words whose savings a worker remembers.
REMEMBERED = 250_000
#: Precedes each window and ends both dictionaries, so that every frame holds a match and none is stored raw.
CARRIER = b" ~those words~"
PUNCTUATION = bytes.maketrans(b".,;:!?\"()[]{}", b"             ")


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents, and the saving in bytes from which a document counts as toxic."""

    toxic: bytes
    ordinary: bytes
    threshold: float


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(PUNCTUATION).split()


def _window(word: bytes) -> bytes:
    return b" " + word.hex().encode() + b" "


def _contexts(texts: list[str]) -> dict[bytes, int]:
    """Between how many different neighbours each word stands; a text counts only if most of its word pairs are new, so that copies add nothing."""
    seen: set[tuple[bytes, bytes]] = set()
    before, after = defaultdict(set), defaultdict(set)
    for text in texts:
        words = _words(text)
        pairs = set(zip([b"", *words], [*words, b""]))
        if 2 * len(pairs - seen) > len(pairs):
            for a, b in pairs:
                before[b].add(a)
                after[a].add(b)
        seen |= pairs
    return {w: min(len(before[w]), len(after[w])) for w in before if w}


def _dictionary(size: int, counts: dict[bytes, int], seed: int) -> bytes:
    """Content of a zstandard dictionary trained on words in proportion to their counts."""
    windows = [_window(w) for w in sorted(counts) for _ in range(min(counts[w], 300))]
    random.Random(seed).shuffle(windows)
    if len(windows) < 100:  # too few to train on: the words themselves are the content
        return b"".join(dict.fromkeys(windows))[-size:]
    trained = zstandard.train_dictionary(size, windows, k=48, d=8).as_bytes()
    return trained[-(size - 250):]  # without the entropy tables in front


def train(samples: list[tuple[str, int]], seed: int = 7) -> ToxicityModel | None:
    """Fit dictionaries and threshold on ``(text, label)`` rows; None if a class is missing."""
    model, held = learned([s for i, s in enumerate(samples) if i % 4], seed), samples[::4]
    if model is None:
        return None
    held = held if len({y for _, y in held}) == 2 else samples
    return calibrated(model, largest_savings(model, [t for t, _ in held]), np.array([y for _, y in held]))


def learned(samples: list[tuple[str, int]], seed: int = 7) -> ToxicityModel | None:
    """Dictionaries from ``(text, label)`` rows, without a threshold yet; None if a class is missing."""
    toxic, ordinary = ([t for t, y in samples if y == c] for c in (1, 0))
    if not toxic or not ordinary:
        return None
    marks, common = _contexts(toxic), _contexts(ordinary)
    total_marks, total_common = max(1, sum(marks.values())), max(1, sum(common.values()))
    least = min(15, max(3, len(toxic) // 40))
    telling = {w: n for w, n in marks.items() if n >= least and n / total_marks > 10 * (common.get(w, 0) + 0.5) / total_common}
    frequent = dict(sorted(common.items(), key=lambda x: (-x[1], x[0]))[:3000])
    body = _dictionary(COMMON_BYTES, frequent, seed) + CARRIER
    front = _dictionary(MARK_BYTES, telling, seed)
    filler = _dictionary(MARK_BYTES, frequent, seed + 1)
    filler = (filler * (len(front) // max(1, len(filler)) + 1))[: len(front)] if filler else b"\0" * len(front)
    return ToxicityModel(front + body, filler + body, 0.0)


def calibrated(model: ToxicityModel, savings: np.ndarray, label: np.ndarray) -> ToxicityModel:
    """``model`` with the threshold that separates the largest savings of labelled documents best."""
    steps = np.arange(1, max(3, savings.max() + 1))
    right = [(savings[label == 1] >= t).mean() + (savings[label == 0] < t).mean() for t in steps]
    best = steps[np.isclose(right, max(right))]
    return ToxicityModel(model.toxic, model.ordinary, float(best[len(best) // 2]) - 0.5)


@functools.lru_cache(maxsize=1)
def _state(toxic: bytes, ordinary: bytes):
    """Compressors and remembered savings of a model; a Python worker keeps them between tasks."""
    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False, write_dict_id=False)

    return compressor(toxic), compressor(ordinary), {}


def largest_savings(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """Per text, the most bytes that the toxic dictionary saves on any of its windows (0 for empty texts)."""
    toxic, ordinary, known = _state(model.toxic, model.ordinary)

    def saving(word: bytes) -> int:
        if len(word) > PIECE:
            return max(saving(word[i : i + PIECE]) for i in range(0, len(word) - PIECE + STEP, STEP))
        window = CARRIER + _window(word)
        return len(ordinary.compress(window)) - len(toxic.compress(window))

    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        words = set(_words(text))
        for word in words.difference(known):
            known[word] = saving(word)
        out[i] = max(0, max(map(known.__getitem__, words), default=0))
        if len(known) > REMEMBERED:
            known.clear()
    return out


def _savings(model: ToxicityModel, text: Column) -> Column:
    """``largest_savings`` of a column of texts."""

    @F.arrow_udf("double")
    def savings(texts: pa.Array) -> pa.Array:
        return pa.array(largest_savings(model, texts.to_pylist()))

    return savings(text)


def toxicity_score(model: ToxicityModel | None, text: Column) -> Column:
    """Score from 0 to 1; ``CUT`` or more means toxic.  Null and empty texts, and all texts without a model, score near 0."""
    if model is None:
        return F.lit(0.0)
    return 1 / (1 + F.exp(model.threshold - _savings(model, text) - float(np.log(CUT / (1 - CUT)))))


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows_per_class: int = 3000, max_chars: int = 20_000) -> ToxicityModel | None:
    """Learn from at most ``rows_per_class`` labelled documents per class.

    The dictionaries are trained on texts of up to ``max_chars`` characters.  A
    long text has more chances of a large saving, so the threshold is calibrated
    on texts of every length, and only their savings are collected.
    """
    training, held = split_sample(labelled_sample(docs, labels, "toxic", rows_per_class, usable), 4)
    model = learned(collected(training.where(F.length("text") <= max_chars), "text", "label"))
    if model is None:
        return None
    found = np.array(collected(held.withColumn("saving", _savings(model, F.col("text"))), "saving", "label"))
    return calibrated(model, found[:, 0], found[:, 1])


def score_documents(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """``docs`` with a column ``toxicity``, learned from ``labels`` (``doc_id, toxic``)."""
    return docs.withColumn("toxicity", toxicity_score(fit(docs, labels, usable), F.col("text")))
