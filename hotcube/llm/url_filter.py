"""Allow or block URLs by rules, and by boosted trees on lexical features where no rule applies.

Everything runs as column expressions and Spark ML.  The trees learn from labelled
URLs how unwanted addresses are built: their length, depth, digits, hyphens,
entropy and parameters, and how often their suffix was labelled unwanted.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words between the dots and hyphens of a host that mark unwanted addresses.
UNWANTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")
#: Suffixes whose statistics are kept, the most frequent first.
SUFFIXES = 200


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the ``rules`` (like ``example.net/en/``) that fits: its host or a subdomain, and the start of the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _suffix(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def lexical_features(url: Column, suffix_shares: dict[str, float]) -> dict[str, Column]:
    """Numbers that describe how a URL is written; a null URL counts as empty."""
    url = F.coalesce(url, F.lit(""))
    host, path = host_of(url), path_of(url)
    name, length = F.regexp_replace(host, r"\.[^.]*\.[^.]*$", ""), F.greatest(F.length(url), F.lit(1))
    shares = [F.length(F.regexp_replace(name, f"[^{c}]", "")) / F.greatest(F.length(name), F.lit(1)) for c in LOWER + "0123456789-"]
    entropy = F.aggregate(F.array(*shares), F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    known = F.lit(0.5)
    if suffix_shares:
        table = F.create_map(*(F.lit(x) for pair in sorted(suffix_shares.items()) for x in pair))
        known = F.coalesce(F.try_element_at(table, _suffix(host)), known)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "depth": F.size(F.split(path, "/")),
        "labels": F.size(F.split(host, r"\.")),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / length,
        "hyphens": F.length(F.regexp_replace(host, "[^-]", "")),
        "entropy": entropy,
        "parameters": F.length(F.regexp_replace(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "[^=]", "")),
        "suffix": known,
    }


def with_features(urls: DataFrame, suffix_shares: dict[str, float]) -> DataFrame:
    """``urls`` with the columns of ``lexical_features``, each prefixed ``_url_``."""
    return urls.withColumns({f"_url_{k}": v.cast("double") for k, v in lexical_features(F.col("url"), suffix_shares).items()})


def seed_labels(urls: DataFrame) -> DataFrame:
    """``url, unwanted``: labels from ``UNWANTED_WORDS``, for where nobody has labelled URLs by hand."""
    words = F.split(host_of(F.col("url")), "[.-]")
    return urls.where(F.col("url").contains("://")).select("url", F.arrays_overlap(words, F.array(*map(F.lit, UNWANTED_WORDS))).cast("int").alias("unwanted"))


def train(labelled: DataFrame, rows_per_class: int = 5000, trees: int = 12, depth: int = 4, seed: int = 7) -> tuple[PipelineModel, dict[str, float]] | None:
    """Boosted trees from at most ``rows_per_class`` different URLs of each class (``url, unwanted``); None if a class is missing."""
    known = labelled.where(F.col("url").isNotNull() & F.col("unwanted").isin(0, 1)).groupBy("url").agg(F.max("unwanted").cast("double").alias("unwanted"))
    order = F.xxhash64("url")
    parts = [known.where(F.col("unwanted") == c).orderBy(order, "url").limit(rows_per_class) for c in (0, 1)]
    sample = parts[0].unionByName(parts[1]).repartition(2, "url").cache()
    try:
        if sample.select("unwanted").distinct().count() < 2:
            return None
        suffixes = sample.groupBy(_suffix(host_of(F.col("url"))).alias("s")).agg(F.avg("unwanted").alias("share"), F.count(F.lit(1)).alias("n"))
        shares = {r["s"]: r["share"] for r in suffixes.orderBy(F.desc("n"), "s").limit(SUFFIXES).collect()}
        rows = with_features(sample, shares)
        names = [c for c in rows.columns if c.startswith("_url_")]
        assembler = VectorAssembler(inputCols=names, outputCol="_url_features")
        boosted = GBTClassifier(labelCol="unwanted", featuresCol="_url_features", predictionCol="_url_unwanted", maxIter=trees, maxDepth=depth, seed=seed)
        boosted = boosted.setProbabilityCol("_url_probability").setRawPredictionCol("_url_raw")
        return PipelineModel([assembler, boosted.fit(assembler.transform(rows))]), shares
    finally:
        sample.unpersist()


def judge_urls(urls: DataFrame, rules: dict[str, str], labelled: DataFrame) -> DataFrame:
    """``urls`` (with a column ``url``) with ``host, path, rule`` and ``verdict``, ``allow`` or ``block``.

    ``rules`` maps prefixes to verdicts; the longest that fits decides.  Elsewhere
    the trees decide, and all is allowed if the labels hold no two classes.
    """
    model = train(labelled)
    judged = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    judged = judged.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    learned = F.lit("allow")
    if model is not None:
        judged = model[0].transform(with_features(judged, model[1]))
        learned = F.when(F.col("_url_unwanted") == 1, "block").otherwise("allow")
    ruled = F.create_map(*(F.lit(x) for pair in sorted(rules.items()) for x in pair))[F.col("rule")] if rules else F.lit(None)
    judged = judged.withColumn("verdict", F.when(F.col("rule").isNotNull(), ruled).otherwise(learned))
    return judged.drop(*(c for c in judged.columns if c.startswith("_url_")))
