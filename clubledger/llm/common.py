"""Reading the corpus tables and cutting lineage with written tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir

#: A word is a run of characters other than ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
KEY = ["id", "text_hash"]


def read(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One corpus table of a data folder."""
    return spark.read.parquet(f"{path.rstrip('/')}/{table}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df``, computed once and read back from a table in the shared folder.

    Later steps then start from that table: a lost executor costs the steps
    after it, never the work before.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def document_key() -> list[Column]:
    """``id`` and ``text_hash``: columns to find a document again by.

    Ids may be missing or repeated, so the text's hash belongs to the key. Rows
    that agree in both are copies of one row, and operators treat them alike.
    """
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
            F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")]


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
