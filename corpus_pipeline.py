"""From raw documents to packed training sequences, stage by stage.

Toxic documents and those that fail the quality rules are removed, one document of
every group of near-duplicates stays, sources are mixed to their weights, and the
mix is packed into sequences.  Every stage reads what the stage before it wrote.  A
run that was stopped goes on in the folder it was given, after its last whole stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm import mixing, queries, rule_forest, simhash, toxicity
from hotcube.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < toxicity.CUT)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and the isolation forest."""
    judged = rule_forest.judge_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged.where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the mixed documents in their training sequences."""
    return queries.piece_digests(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder; each result is written and read back.

    Stages that an earlier call has finished in ``folder`` are not repeated.  Without
    a folder the run gets a new one in the checkpoint folder.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = folder or run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = finished_stage(spark, folder, number)
        if path is None:
            path = f"{folder}/stage-{number}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def finished_stage(spark: SparkSession, folder: str, number: int) -> str | None:
    """The whole result of a stage in ``folder``, if there is one; what a stopped attempt left does not count."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/stage-{number}-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return min((f.getPath().getParent().toString() for f in found or ()), default=None)
