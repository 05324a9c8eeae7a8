"""Exact top-k search by term-at-a-time accumulation.

Vectors are sparse rows of integer weights; a term is a position with a weight
other than 0.  For every term of the queries its postings are scattered, times the
query's weight, into dense arrays of scores, one per query, which end up as exact
inner products with every candidate.  Candidates and queries are cut into blocks
of bounded size; each pair of blocks is scored in one piece, keeps its best rows
by partition selection, and the kept rows of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weights in a block of candidates or of queries.  Every query is copied to each block of candidates and
#: every candidate to each block of queries, so blocks are as large as a task's memory allows.
BLOCK_WEIGHTS = 1 << 22
#: Candidates are cut into this many blocks even if fewer would do, as long as each has ``SPAN`` rows.
USUAL_BLOCKS = 64
#: Candidates and queries whose scores are held at once.
SPAN, RUN = 1024, 128


def integer_weights(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null for vectors that are null or hold null, infinite or undefined components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(rows: pa.ChunkedArray) -> np.ndarray:
    """Weights as a table of rows and terms; terms that a row lacks weigh 0."""
    lists = rows.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(size), max(1, int(size.max(initial=0)))), np.int64)
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)] = flat
    return out


def _first(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of every query; ties go to smaller ids."""
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], vec[place < k], score[place < k]


def best_rows(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Up to ``k`` best (query, candidate, score) rows per query; ties go to smaller ids, and no query finds its own id."""
    terms = min(queries.shape[1], vectors.shape[1])
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * terms
    kind = np.int32 if reach < 2**31 else np.int64
    order = np.argsort(ids, kind="stable")
    ids, postings = ids[order], np.ascontiguousarray(vectors[order, :terms].T).astype(kind)
    for i in range(0, len(queries), RUN):
        asked, weights = query_ids[i : i + RUN], queries[i : i + RUN, :terms].astype(kind)
        found = []
        for j in range(0, len(ids), SPAN):
            span = ids[j : j + SPAN]
            scores = np.zeros((len(asked), len(span)), kind)
            for term in range(terms):
                rows = np.flatnonzero(weights[:, term])
                listed = postings[term, j : j + SPAN]
                if len(rows) == len(asked):
                    scores += weights[:, term, None] * listed
                elif len(rows):
                    scores[rows] += weights[rows, term, None] * listed
            scores, own = scores.astype(np.int64), asked[:, None] == span
            if reach < 2**50:  # one number orders by score and then by place, which follows the ids
                rank = np.where(own, np.iinfo(np.int64).max, np.arange(len(span)) - scores * len(span))
                top = np.argpartition(rank, min(k, len(span)) - 1, axis=1)[:, :k]
            else:
                top = np.argsort(np.where(own, np.iinfo(np.int64).max, -scores), axis=1, kind="stable")[:, :k]
            query = np.repeat(np.arange(len(asked)), top.shape[1])
            top = top.ravel()
            other = ~own[query, top]
            found.append((asked[query[other]], span[top[other]], scores[query, top][other]))
        yield _first(*(np.concatenate(c) for c in zip(*found)), k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    ``vectors`` holds ``vec_id`` and the long array ``weights``; ``is_query`` picks
    the queries among them.  A query's candidates are all rows with another id.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id.  Rows with
    a null id or null weights take no part.  Of query rows that repeat an id the
    smallest vector asks; as candidates all of them count.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("weights").isNotNull()).select("vec_id", "weights")
    asking = rows.where(is_query).groupBy("vec_id").agg(F.min("weights").alias("weights"))
    n_rows, longest = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("weights")), F.lit(0))).first()
    block_rows = max(1, BLOCK_WEIGHTS // max(1, longest))
    row_blocks = max(1, -(-n_rows // block_rows), min(USUAL_BLOCKS, -(-n_rows // SPAN)))
    query_blocks = max(1, -(-asking.count() // block_rows))

    def block(of: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    left = asking.select(every(row_blocks).alias("b"), block(query_blocks, 1).alias("q"), "vec_id", "weights")
    right = rows.select(block(row_blocks, 2).alias("b"), every(query_blocks).alias("q"), "vec_id", "weights")

    def scored(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            found = [(np.zeros(0, np.int64),) * 3]
        else:
            found = list(best_rows(queries["vec_id"].to_numpy(), _matrix(queries["weights"]), candidates["vec_id"].to_numpy(), _matrix(candidates["weights"]), k))
        query, vec, score = (np.concatenate(c) for c in zip(*found))
        return pa.table({"query_id": query, "vec_id": vec, "score": score})

    kept = left.groupBy("b", "q").cogroup(right.groupBy("b", "q")).applyInArrow(scored, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return kept.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
