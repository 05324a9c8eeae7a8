"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm import exact_search, html_text, infilling, minhash, mixing, packing, passage_quality, rule_forest, simhash, toxicity, url_filter, warc, whitening
from hotcube.llm.sampling import in_fold, outside_fold
from hotcube.session import run_folder

#: Verdicts for hosts and paths; the longest prefix that fits decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    """The tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 vectors with the largest inner product for every fiftieth row of ``embeddings``."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", exact_search.integer_weights(F.col("embedding")).alias("weights"))
    return exact_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``pages`` written as WARC archives and read back: type, digest and reference of each page's record."""
    folder = run_folder(spark, "archives")
    warc.write_archives(_table(spark, sf_dir, "pages"), folder)
    page = r"^<urn:page:(-?\d+):"
    records = warc.read_archives(spark, folder, payloads=False)
    return records.select(
        F.expr(f"try_cast(regexp_extract(record_id, r'{page}', 1) as bigint)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr(f"try_cast(regexp_extract(refers_to, r'{page}', 1) as bigint)").alias("refers_to"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned outside fold 0 of 5."""
    scored = passage_quality.score_documents(_table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "labels"), outside_fold(5, 0))
    return scored.select("doc_id", in_fold(5, 0).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= passage_quality.CUT).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url", html_text.extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned outside fold 1 of 3."""
    scored = toxicity.score_documents(_table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "labels"), outside_fold(3, 1))
    return scored.select("doc_id", in_fold(3, 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= toxicity.CUT).cast("int").alias("predicted"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with a checksum of each piece's ids."""
    return piece_digests(_table(spark, sf_dir, "documents"), tokenizer_file())


def piece_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pieces of packed ``docs`` with the CRC-32 of their ids in place of the ids."""
    pieces = packing.pack_documents(docs.select("doc_id", "text"), tokenizer_path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2 and 1 in turn, takes from every document."""
    mixed = mixing.mix(_table(spark, sf_dir, "documents").select("doc_id", "source", "text"))
    taken = F.col("epochs") * F.col("size") + F.col("extra")
    return mixed.select("row.doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it is kept."""
    judged = rule_forest.judge_documents(_table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "labels"))
    return judged.select("row.doc_id", *(F.col("rules")[c].alias(c) for c in rule_forest.STATISTICS), "base_failed", "kept")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    urls = _table(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(urls, URL_RULES, url_filter.seed_labels(urls)).select("page_id", "host", "path", "rule", "verdict")


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its cuts, and digests of the new text and of the original rebuilt from it."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", infilling.infilled(F.col("text"), infilling.random_draws(F.col("doc_id"))).alias("example"))
    output, form = F.col("example.output"), F.col("example.form")
    return docs.select(
        "doc_id", "example.n", "example.form", "example.prefix_chars", "example.middle_chars",
        F.sha2(output, 256).alias("output_sha256"), F.sha2(infilling.restored(output, form), 256).alias("restored_sha256"),
    )


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first four whitened components of every row of ``embeddings``."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", exact_search.integer_weights(F.col("embedding")).alias("x")).where("x is not null")
    model = whitening.fit(vectors)
    if model is None:
        return vectors.selectExpr("vec_id", "0 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error").where("false")
    rows = vectors.select("vec_id", whitening.deviation(model, F.col("x")).alias("deviation"), F.posexplode(whitening.whitened(model, F.col("x"))).alias("i", "whitened"))
    explained = F.array(*(F.lit(float(e / model.total_variance)) for e in model.eigenvalues))
    return rows.select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", explained[F.col("i")].alias("explained"), F.lit(model.identity_error).alias("identity_error")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document by its word pairs, and whether the document stands for it."""
    found = minhash.near_duplicates(_table(spark, sf_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
