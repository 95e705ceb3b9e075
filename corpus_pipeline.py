"""From raw documents to a training corpus, in five stages.

Toxic documents go, one document of each group of near copies stays, benchmark
passages and secrets are cut from the texts, and the sources are mixed to their
weights. Every stage gets what the stage before kept, read back from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubledger.llm import decontamination, mixing, secret_scan, simhash, toxicity
from clubledger.llm.common import read, written
from clubledger.llm.labelled import in_fold


def counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after texts have changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    scored = toxicity.score_toxicity(docs, read(spark, sf_dir, "labels"), in_fold(4, 2))
    return scored.where("score < 0.3").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return counted(decontamination.remove_passages(docs, read(spark, sf_dir, "benchmark"), window=10))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    forest = secret_scan.train_forest(secret_scan.starter_findings(spark))
    return counted(secret_scan.redact_secrets(docs, forest))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", cut_benchmarks),
    ("secret scan", redact),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training corpus of a data folder: each document as often as the mix takes it."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "pipeline")
    return docs
