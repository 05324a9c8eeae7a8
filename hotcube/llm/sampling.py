"""Bounded, repeatable samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.session import materialize


def outside_fold(folds: int, held_out: int) -> Column:
    """True for documents whose id does not fall into the held-out fold."""
    return ~in_fold(folds, held_out)


def in_fold(folds: int, held_out: int) -> Column:
    """True for documents in fold ``held_out``: the CRC-32 of the id's text modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, rows_per_class: int, usable: Column | None = None) -> DataFrame:
    """At most ``rows_per_class`` documents of each class of a 0/1 label.

    ``docs`` holds ``doc_id, text`` and ``labels`` holds ``doc_id`` and the
    column ``target``.  The documents are those with the smallest hashed ids, so
    a rerun picks the same ones.  ``usable`` restricts the labels by ``doc_id``.
    Returns ``doc_id, text, label``; null labels and ids take no part, and of
    repeated ids the smallest text counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(target).isin(0, 1))
    if usable is not None:
        known = known.where(usable)
    known = known.groupBy("doc_id").agg(F.max(target).cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    classes = [known.where(F.col("label") == c).orderBy(order, "doc_id").limit(rows_per_class) for c in (0, 1)]
    chosen = F.broadcast(classes[0].unionByName(classes[1]))  # at most 2 * rows_per_class ids
    return docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("doc_id", "text", "label")


def split_sample(sample: DataFrame, parts: int) -> tuple[DataFrame, DataFrame]:
    """A labelled sample as documents to train on and, about one in ``parts``, others to calibrate on.

    If the latter lack a class, all documents serve for both.
    """
    apart = F.pmod(F.xxhash64("doc_id", F.lit("apart")), F.lit(parts)) == 0
    sample = materialize(sample.withColumn("_apart", apart))
    classes = sample.groupBy("label").agg(F.max("_apart").alias("held"), F.min("_apart").alias("all_held")).collect()
    if len(classes) < 2 or not all(c.held and not c.all_held for c in classes):
        return sample.drop("_apart"), sample.drop("_apart")
    return sample.where(~F.col("_apart")).drop("_apart"), sample.where("_apart").drop("_apart")


def collected(sample: DataFrame, *columns: str) -> list[tuple]:
    """The rows of a bounded sample on the driver, in the order of their hashed ids."""
    rows = sample.select(F.xxhash64("doc_id").alias("_order"), "doc_id", *columns).collect()
    return [tuple(r)[2:] for r in sorted(rows, key=lambda r: (r[0], r[1]))]
