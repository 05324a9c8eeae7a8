"""Near-duplicate documents by MinHash with tensored banding, confirmed on their full shingle sets.

Banding files a document in many tables, each keyed by several minhashes.  Here the
keys are pairs: one key half from each of two small collections, so that ``HALVES``
squared tables need only ``2 * HALVES`` halves, about the square root of the minhashes
that separate tables would take.

Documents that share a key, directly or through others, form a family.  Inside a
family every two documents are compared by the size of their sets' intersection, in
blocks of bounded size, so a link is lost only if its documents share no key with
their family at all: at a similarity of 0.8 that happens to fewer than 4 links in 1000.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotcube.llm.hashed_words import mixed, word_hashes
from hotcube.llm.simhash import _joined, connected_components
from hotcube.session import materialize

SHINGLE_WORDS = 2
MIN_PERCENT = 80
#: Key halves in each of the two collections, and minhashes in a half.
HALVES, HALF_HASHES = 12, 4
#: Documents and shingles that a block of a family holds on average.
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 1 << 20
#: Shingles whose occurrences are multiplied at once.
COLUMNS = 2048
FACTORS = np.random.default_rng(13).integers(0, 1 << 63, 2 * HALVES * HALF_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str | None], words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a text with fewer words is one shingle, and one without words has none."""
    hashes, starts = word_hashes(texts)
    size = max(0, len(hashes) - words + 1)
    runs = np.zeros(size, np.uint64)
    for i in range(words):
        runs = mixed(runs + hashes[i : i + size])
    out = []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= words:
            out.append(np.unique(runs[a : b - words + 1]))
            continue
        short = np.zeros(min(1, b - a), np.uint64)
        for h in hashes[a:b]:
            short = mixed(short + h)
        out.append(short)
    return out


def key_halves(shingles: np.ndarray) -> np.ndarray:
    """The key halves of a set that is not empty: those of the first collection, then those of the second."""
    least = np.full(len(FACTORS), ~np.uint64(0))
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[i : i + 4096, None] * FACTORS).min(0))
    halves = np.zeros(2 * HALVES, np.uint64)
    for column in least.reshape(2 * HALVES, HALF_HASHES).T:
        halves = mixed(halves + column)
    return halves


def signature(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Struct of a text's number of distinct shingles, a hash of the set and its key halves; an empty set has neither."""
    kind = pa.struct([("n", pa.int64()), ("node", pa.int64()), ("halves", pa.list_(pa.int64()))])

    @F.arrow_udf("n long, node long, halves array<long>")
    def signed(texts: pa.Array) -> pa.Array:
        rows = []
        for i in range(0, len(texts), 500):
            for found in shingle_sets(texts.slice(i, 500).to_pylist(), words):
                halves = key_halves(found).view(np.int64).tolist() if len(found) else None
                rows.append({"n": len(found), "node": _set_hash(found) if len(found) else None, "halves": halves})
        return pa.array(rows, kind)

    return signed(text)


def _set_hash(shingles: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(mixed(shingles + np.uint64(1))).view(np.int64))


def families(nodes: DataFrame) -> DataFrame:
    """``node, family`` for the rows of ``nodes`` (``node, halves``) that share a key with another."""
    first, second = F.slice("halves", 1, HALVES), F.slice("halves", HALVES + 1, HALVES)
    keys = nodes.select("node", F.posexplode(first).alias("i", "a"), second.alias("second"))
    keys = keys.select("node", "i", "a", F.posexplode("second").alias("j", "b")).select("node", F.xxhash64("i", "a", "j", "b").alias("key"))
    links = keys.select("node", F.lag("node").over(Window.partitionBy("key").orderBy("node")).alias("before")).where("before is not null")
    return connected_components(links.select(F.col("before").alias("a"), F.col("node").alias("b"))).withColumnRenamed("root", "family")


def similar_pairs(sets: list[np.ndarray], min_percent: int = MIN_PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sets whose intersection is at least ``min_percent`` of their union."""
    size = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), size)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1  # the others are in no intersection
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[row[a:b], column[a:b] - start] = 1
        common += (holds @ holds.T).astype(np.int32)
    return np.nonzero(np.triu(100 * common.astype(np.int64) >= min_percent * (size[:, None] + size - common), 1))


def confirmed_links(members: DataFrame, words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Links ``a, b`` that connect all similar nodes of each family; ``members`` holds ``node, text, family, blocks``.

    The pairs of a family's blocks are compared in groups of their own.
    """

    @F.arrow_udf("binary")
    def shingles(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(i, 500).to_pylist() for i in range(0, len(texts), 500))
        return pa.array([s.tobytes() for part in parts for s in shingle_sets(part, words)], pa.binary())

    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = members.select("node", "family", "blocks", own.alias("own"), shingles(F.col("text")).alias("shingles"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select("node", "shingles", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def linked(rows: pa.Table) -> pa.Table:
        node = rows["node"].to_numpy()
        parent = _joined(np.arange(len(node)), *similar_pairs([np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()], min_percent))
        tied = np.flatnonzero(parent != np.arange(len(node)))
        return pa.table({"a": node[parent[tied]], "b": node[tied]})

    return placed.groupBy("family", "low", "high").applyInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id among the documents that can be reached over
    links, itself included.  Documents are linked if their sets of shingles share at
    least ``min_percent`` of their union.  Null and empty texts and those without a
    word have no shingles and no links.  Rows that repeat an id are documents of their
    own; null ids are passed over unless a group has no other.
    """
    text_hash = F.xxhash64("text")
    signed = docs.select("doc_id", text_hash.alias("text_hash"), signature(F.col("text"), words).alias("s"))
    signed = materialize(signed.select("doc_id", "text_hash", "s.*"))
    # Equal sets are one node, and one document stands for it.
    nodes = materialize(
        signed.where("n > 0").groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.min(F.struct("text_hash", "doc_id")).alias("chosen"), F.first("n").alias("n"), F.first("halves").alias("halves")
        )
    )
    related = materialize(families(nodes).join(nodes.select("node", "chosen", "n"), "node"))
    size = F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n") / BLOCK_SHINGLES)
    blocks = related.groupBy("family").agg(F.ceil(size).alias("blocks"))
    chosen = related.join(blocks, "family").select("node", "family", "blocks", F.col("chosen.text_hash").alias("text_hash"), F.col("chosen.doc_id").alias("chosen_id"))
    texts = docs.select("doc_id", "text").withColumn("text_hash", text_hash)
    members = texts.join(chosen, "text_hash").where(F.col("doc_id").eqNullSafe(F.col("chosen_id")))
    roots = connected_components(confirmed_links(members, words, min_percent))
    rooted = nodes.select("node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = signed.join(rooted.join(smallest, "root").select("node", "component_id"), "node", "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
