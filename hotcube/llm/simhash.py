"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints that differ in at most ``MAX_BITS`` bits agree in at least one of
``MAX_BITS + 1`` blocks of bits.  Each fingerprint is therefore filed once per
block, rotated so that the block leads, and fingerprints with an equal block are
sorted by their rank in the Gray code, where neighbours differ in few bits.  Over
each sorted run stands a hierarchy: a node holds the bits that all fingerprints
below it share.  Two nodes are compared by those shared bits alone, and where
these already differ too much, all pairs below are pruned at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.session import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
#: Children of a node of the hierarchy.
FANOUT = 8
#: Pairs of nodes that are compared at once; the rest waits.
FRONTIER = 1 << 14


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's shingles: A-Z lower-cased, repeats counted, each bit set in over half the hashes.

    A text with fewer words is one shingle; without any word the fingerprint is 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` as a long with the same bits."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([text_fingerprint(t, words) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return simhash(text)


def _rotated(value: Column, by: int) -> Column:
    return value if by == 0 else F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, BITS - by))


def _gray_rank(value: Column) -> Column:
    """Position of a 64-bit code in the Gray sequence: each bit is the parity of the bits from the top down to it."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def _levels(key: np.ndarray, codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The hierarchy from the leaves up to one root per key, as (first child, common ones, shared bits) of each node.

    The first entry holds the fingerprints themselves, whose bits are all shared.
    """
    everywhere = np.full(len(codes), ~np.uint64(0))
    levels, ones, zeros = [(np.arange(len(codes) + 1), codes, everywhere)], codes, ~codes
    while len(key) > len(np.unique(key)):
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        place = np.arange(len(key)) - np.repeat(starts, np.diff(np.append(starts, len(key))))
        first = np.flatnonzero(place % FANOUT == 0)
        ones, zeros, key = np.bitwise_and.reduceat(ones, first), np.bitwise_and.reduceat(zeros, first), key[first]
        levels.append((np.append(first, len(place)), ones, ones | zeros))
    return levels


def _close_pairs(key: np.ndarray, codes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs with equal keys and at most ``max_bits`` differing bits, in parts."""
    levels = _levels(key, codes)
    roots = np.arange(len(levels[-1][1]))
    waiting = [(len(levels) - 1, roots, roots)]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > FRONTIER:
            waiting += [(level, a[FRONTIER:], b[FRONTIER:])]
            a, b = a[:FRONTIER], b[:FRONTIER]
        if level == 0:
            yield a, b
            continue
        first = levels[level][0]
        _, ones, shared = levels[level - 1]
        wide_a, wide_b = first[a + 1] - first[a], first[b + 1] - first[b]
        counts = wide_a * wide_b
        pair = np.repeat(np.arange(len(a)), counts)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
        i, j = first[a][pair] + place // wide_b[pair], first[b][pair] + place % wide_b[pair]
        apart = np.bitwise_count((ones[i] ^ ones[j]) & shared[i] & shared[j])
        near = (apart <= max_bits) & ((i < j) if level == 1 else (i <= j))
        waiting.append((level - 1, i[near], j[near]))


def _joined(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` (each position's smallest known member) after linking the positions ``a`` and ``b``."""
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while not np.array_equal(up := parent[parent], parent):
            parent = up


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` holds distinct longs in ``fingerprint``.  Of the pairs found in one
    run, only as many links are returned as connect the same fingerprints.
    """
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    filed = F.array(*[
        F.struct(F.lit(i).alias("block"), _rotated(F.col("fingerprint"), edges[i]).alias("code")) for i in range(max_bits + 1)
    ])
    rows = prints.select(F.inline(filed)).withColumn("key", _leading(F.col("code"), F.col("block"), edges))
    rows = rows.repartition("block", "key").sortWithinPartitions("block", "key", _gray_rank(F.col("code")))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(block: np.ndarray, key: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
            run = np.cumsum(np.concatenate([[0], (key[1:] != key[:-1]) | (block[1:] != block[:-1])]))
            several = np.bincount(run)[run] > 1
            block, run, codes = block[several], run[several], codes[several]
            parent = np.arange(len(codes))
            if len(codes):
                for a, b in _close_pairs(run, codes, max_bits):
                    parent = _joined(parent, a, b)
            turn = np.array(edges, np.uint64)[block]
            original = (codes >> turn) | np.where(turn == 0, np.uint64(0), codes << ((np.uint64(BITS) - turn) % np.uint64(BITS)))
            linked = np.flatnonzero(parent != np.arange(len(codes)))
            signed = original.view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(signed[parent[linked]]), pa.array(signed[linked])], ["a", "b"])

        held = [np.zeros(0, np.int64)] * 3  # the last key's rows may go on in the next batch
        for batch in batches:
            held = [np.concatenate([h, batch.column(c).to_numpy()]) for h, c in zip(held, ("block", "key", "code"))]
            last = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1])) if len(held[0]) else []
            whole = int(last[-1]) + 1 if len(last) else 0
            if whole >= 50_000:
                yield found(held[0][:whole], held[1][:whole], held[2][:whole].view(np.uint64))
                held = [h[whole:] for h in held]
        if len(held[0]):
            yield found(held[0], held[1], held[2].view(np.uint64))

    return rows.select(F.col("block").cast("long").alias("block"), "key", "code").mapInArrow(links, "a long, b long")


def _leading(code: Column, block: Column, edges: list[int]) -> Column:
    """The leading bits of a rotated code: as many as its block has."""
    out = F.lit(None).cast("long")
    for i in range(len(edges) - 1):
        out = F.when(block == i, F.shiftrightunsigned(code, BITS - (edges[i + 1] - edges[i]))).otherwise(out)
    return out


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every end of the links ``a, b``: the smallest node connected with it, itself included.

    Every round ties each node's larger neighbours, then the node and its smaller
    neighbours, to the smallest of them, until all links point at roots.  The
    smallest neighbour is found by a grouped minimum and joined back, so a node
    with very many links is never gathered in one task.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        tied = F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))
        edges = materialize(large.join(least, "u").select(F.inline(tied)).where("u <> v").distinct())
    roots = edges.select(F.col("v").alias("u"), "v").distinct()
    return edges.unionByName(roots).select(F.col("u").alias("node"), F.col("v").alias("root"))


def _are_stars(edges: DataFrame) -> bool:
    """True if every ``u`` has one ``v`` and no ``v`` is a ``u`` as well."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id among the documents that can be reached
    over links of at most ``max_bits`` differing bits.  Texts without a word share
    the fingerprint 0.  Rows that repeat an id are documents of their own; null ids
    are passed over unless a group has no other.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")))
    grouped = _with_roots(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), max_bits)
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _with_roots(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct`` (one row per ``fingerprint``) with ``root``: the same fingerprint for all of a group."""
    distinct = materialize(distinct)
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id, null last, and of equal ids the smallest hash of the text.

    Rows are told apart by id and text, so neither null nor repeated ids keep a
    copy or take a text without copies along.
    """
    same = F.expr("d.doc_id <=> r.id and xxhash64(d.text) = r.text_hash")
    row = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")
    prints = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text")).alias("fingerprint"))
    prints = materialize(prints.groupBy("id", "text_hash", "fingerprint").agg(F.count("*").alias("copies")))
    grouped = materialize(_with_roots(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), MAX_BITS))
    chosen = grouped.groupBy("root").agg(F.min("first").alias("chosen"))
    members = prints.join(grouped.join(chosen, "root").select("fingerprint", "chosen"), "fingerprint")
    kept = docs.alias("d").join(members.where(row != F.col("chosen")).select("id", "text_hash").alias("r"), same, "left_anti")
    repeated = materialize(members.where((row == F.col("chosen")) & (F.col("copies") > 1)).select("id", "text_hash"))
    if repeated.isEmpty():
        return kept
    single = kept.alias("d").join(repeated.alias("r"), same, "left_anti")
    return single.unionByName(kept.alias("d").join(repeated.alias("r"), same, "left_semi").dropDuplicates(["doc_id", "text"]))
