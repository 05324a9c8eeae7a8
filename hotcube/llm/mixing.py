"""Mix sources to target weights by capped water-filling.

Each source should fill its share of the mix, but repeats at most ``max_epochs``
times.  Sources whose share is more than that are clamped, and the excess goes to
the others in proportion to their weights until none is above its limit.  A
source then gives every document as many whole times as its target holds it, and
for the rest one more repetition of documents in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotcube.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3.0
#: Parts of the random order whose sizes are added up first, so that no source is ordered as a whole.
PARTS = 4096
#: Sources up to which their plans are sent to every executor.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rotating_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """``sources`` with a ``weight``: the given ones in turn, by the code points of ``source``, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def water_filled(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (``source, source_size, weight``) with a ``target`` size.

    The targets add up to all sizes, as far as the limits of ``max_epochs`` times
    a source's size allow.  Each round clamps the sources above their limit.
    """
    limit = F.col("source_size") * max_epochs
    total, clamped, level = None, -1, 0.0
    while True:
        over = limit <= F.col("weight") * level if clamped >= 0 else F.lit(False)
        state = sources.agg(
            F.sum("source_size"), F.sum(F.when(over, limit).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight"))), F.sum(over.cast("long"))
        ).first()
        total = float(state[0] or 0)
        if state[3] == clamped or not state[2]:
            break
        clamped, level = state[3], (total - state[1]) / state[2]
    return sources.withColumn("target", F.least(limit, F.col("weight") * level).cast("double"))


def _order(seed: int) -> Column:
    """A document's place in the seeded random order."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def source_plans(docs: DataFrame, sources: DataFrame, seed: int = 7) -> DataFrame:
    """What each source gives: ``epochs`` whole repetitions, one more before ``last_order``, and ``last_part`` of the documents there.

    ``docs`` holds ``doc_id, source, size`` and ``sources`` a target per source.
    """
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    wanted = sources.withColumn("epochs", F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1))).cast("long")).withColumn("rest", rest)
    part = F.shiftrightunsigned(F.col("order"), 64 - (PARTS - 1).bit_length())
    placed = docs.select("source", "size", _order(seed).alias("order")).withColumn("part", part)
    same = Window.partitionBy("source")
    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("size"))
    parts = parts.withColumn("before", F.sum("size").over(same.orderBy("part")) - F.col("size"))
    last = parts.alias("p").join(wanted.alias("w"), F.expr("p.source <=> w.source")).where("before <= rest and rest < before + size")
    last = last.select(F.col("p.source").alias("source"), "part", "before", "rest")
    inside = placed.alias("d").join(last.alias("l"), F.expr("d.source <=> l.source and d.part = l.part"))
    inside = inside.groupBy(F.col("d.source").alias("source"), "order", "before", "rest").agg(F.sum("size").alias("size"))
    start = F.col("before") + F.sum("size").over(same.orderBy(_unsigned("order"))) - F.col("size")
    cut = inside.withColumn("start", start).where("start <= rest and rest < start + size")
    cut = cut.select("source", F.col("order").alias("last_order"), ((F.col("rest") - F.col("start")) / F.col("size")).alias("last_part"))
    return wanted.alias("w").join(cut.alias("c"), F.expr("w.source <=> c.source"), "left").select("w.*", "last_order", "last_part")


def _unsigned(order: Column | str) -> Column:
    """Orders longs as if they were unsigned."""
    return (F.col(order) if isinstance(order, str) else order).bitwiseXOR(F.lit(-(1 << 63)))


def mix(docs: DataFrame, weigh=rotating_weights, max_epochs: float = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """How often the mix takes every row of ``docs`` (``doc_id, source, text`` and any others).

    Returns ``row`` (a struct of the row's own columns, whatever their names),
    ``size, source_size, target, epochs`` and ``extra``.  ``epochs``: whole
    repetitions of the document in the mix.  ``extra``: words of one more, which is
    the whole document, none of it, or a part for the last document of a source.
    Sizes are words.  Null sources are one source, and documents without words add
    nothing.  ``weigh`` gives a table of sources (``source, source_size``) its
    ``weight``.  Rows that repeat an id are treated alike.  The same input and seed
    give the same mix.
    """
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    narrow = materialize(sized.select("doc_id", "source", "size"))
    sources = materialize(weigh(narrow.groupBy("source").agg(F.sum("size").alias("source_size"))))
    plans = materialize(source_plans(narrow, water_filled(sources, max_epochs), seed))
    few = plans.count() <= BROADCAST_SOURCES
    plans = plans.select(F.col("source").alias("_source"), "source_size", "target", "epochs", "last_order", "last_part")
    order = _unsigned(_order(seed))
    last = _unsigned("last_order")
    extra = F.when(order < last, F.col("size")).when(order == last, F.round(F.col("size") * F.col("last_part"))).otherwise(0)
    joined = sized.join(F.broadcast(plans) if few else plans, F.col("source").eqNullSafe(F.col("_source")))
    return joined.select("row", "size", "source_size", "target", "epochs", extra.cast("long").alias("extra"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``docs`` with every row as often as it is taken.

    No text is cut: the last document of a source is given once more if at least half
    of it is wanted.
    """
    times = F.col("epochs") + (2 * F.col("extra") >= F.col("size")).cast("long")
    taken = mix(docs, **options).where("size > 0").select("row", times.cast("int").alias("times")).where("times > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(True), F.col("times")))).select("row.*")
