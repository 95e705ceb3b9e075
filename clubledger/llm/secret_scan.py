"""Credentials left in documents, told from harmless look-alikes by a random forest.

Any long run of key characters with a digit is a candidate: keys, but also
checksums, identifiers, file names and numbers. A forest trained on labelled
findings separates them by length, changes of character class, coverage by
dictionary words, whether the candidate is part of a path, and the words
around it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import KEY, document_key, read

#: An equals sign belongs to a value only as padding at its end; before a value it ends the name.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
SECRET_WORDS = "key|token|secret|passw|pwd|auth|credential|bearer|signature"
HARMLESS_WORDS = "commit|sha|md5|hash|checksum|digest|revision|uuid|order|invoice|serial|example|placeholder|isbn|phone|tel"
#: Common parts of names and paths; what they cover of a candidate was written by people.
DICTIONARY = (
    "example|sample|placeholder|test|demo|your|here|insert|change|dummy|fake|index|image|photo|thumb|file|page|post|article|"
    "user|name|data|base|config|default|version|release|build|module|package|static|assets|upload|download|content|"
    "report|final|draft|copy|backup|january|february|march|april|june|july|august|september|october|november|december"
)
REPLACEMENT = "<SECRET>"


def findings(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``(value, before, after, place)`` for every candidate in ``text``, beside ``columns`` of its row."""
    found = docs.where(F.col("text").rlike(CANDIDATE)).select(
        *columns, F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"), F.split("text", CANDIDATE).alias("gaps"))
    context = F.transform("values", lambda value, i: F.struct(
        value.alias("value"), F.right(F.concat(F.coalesce(F.get("values", i - 1), F.lit("")), F.get("gaps", i)), F.lit(40)).alias("before"),
        F.left(F.get("gaps", i + 1), F.lit(20)).alias("after"), i.alias("place")))
    return found.withColumn("finding", F.explode(context)).drop("values", "gaps").select("*", "finding.*").drop("finding")


def features() -> Column:
    size = F.length("value")
    changes = r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"
    near = lambda words: F.col("before").rlike(rf"(?i)({words})\w*\W{{0,6}}$").cast("double")
    return array_to_vector(F.array(*(f.cast("double") for f in (
        size, F.regexp_count("value", F.lit(changes)) / size, F.regexp_count("value", F.lit("[0-9]")) / size,
        F.size(F.array_distinct(F.split("value", ""))) / size,
        1 - F.length(F.regexp_replace(F.lower("value"), DICTIONARY, "")) / size,
        F.regexp_count("value", F.lit("/")) + F.col("before").rlike(r"[/\\]$").cast("int") + F.col("after").rlike(r"^[./\\]\w").cast("int"),
        near(SECRET_WORDS), near(HARMLESS_WORDS), F.col("before").rlike(r"""[=:]\s*["']?$""").cast("int")))))


def starter_findings(spark: SparkSession, n: int = 6000) -> DataFrame:
    """Labelled findings to begin with, ``(value, before, after, label)``, until reviewers have labelled real ones.

    All values are made up, from hashes of the row number.
    """
    hex_text, base64 = F.sha2(F.col("id").cast("string"), 256), F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 384)))
    size = (20 + F.pmod(F.xxhash64("id"), F.lit(29))).cast("int")
    pick = lambda *options: F.element_at(F.array(*map(F.lit, options)), (F.pmod(F.xxhash64("id", F.lit(7)), F.lit(len(options))) + 1).cast("int"))
    digits = F.substring(F.regexp_replace(hex_text, "[a-f]", ""), 1, 16)
    secret_names = pick('token = "', "api_key=", "secret: ", "password = '", "Authorization: Bearer ", "AUTH_TOKEN=", "client_secret: ")
    kinds = [
        (F.substring(hex_text, 1, 40), secret_names, F.lit('" '), 1), (F.substring(base64, F.lit(1), size), secret_names, F.lit("' "), 1),
        (F.substring(hex_text, 1, 32), secret_names, F.lit("\n"), 1),
        (F.substring(hex_text, 1, 40), pick("see commit ", "sha1: ", "checksum = ", "the revision ", "md5 hash: "), F.lit(" for"), 0),
        (digits, pick("call ", "order ", "the number ", "and then ", "id: "), F.lit(" and"), 0),
        (F.concat(pick("img/photo-", "static/index-", "report_final_", "upload/backup-"), F.substring(hex_text, 1, 8)),
         pick("https://www.example.org/", "/srv/data/", "open "), F.lit(".html"), 0),
        (F.concat(pick("your_token_here_", "example-api-key-", "insert_secret_"), F.substring(digits, 1, 4)), secret_names, F.lit('"'), 0),
    ]
    rows = F.array(*(F.struct(v.alias("value"), b.alias("before"), a.alias("after"), F.lit(float(y)).alias("label")) for v, b, a, y in kinds))
    return spark.range(0, n, 1, 1).select(F.get(rows, F.pmod("id", F.lit(len(kinds))).cast("int")).alias("row")).select("row.*")


def train_forest(labelled: DataFrame) -> RandomForestClassificationModel:
    """The false-positive filter, from ``labelled(value, before, after, label)``."""
    return RandomForestClassifier(numTrees=30, maxDepth=6, seed=1).fit(labelled.select(features().alias("features"), "label"))


def judge_findings(found: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """``found`` with the forest's ``probability`` that each value is a secret."""
    kept = [c for c in found.columns]
    return forest.transform(found.withColumn("features", features())).select(
        *kept, vector_to_array("probability")[1].alias("probability"))


def redact_secrets(docs: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; all rows stay, null and empty texts as they are."""
    secrets = judge_findings(findings(docs, *document_key()), forest).where("probability >= 0.5").groupBy(*KEY).agg(
        F.collect_set("place").alias("secrets"))
    has = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    rows = docs.where(has).select(F.struct("*").alias("doc"), *document_key(), F.split("text", CANDIDATE).alias("gaps"),
                                  F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"))
    value = lambda gap, i: F.concat(gap, F.when(F.array_contains("secrets", i), REPLACEMENT).otherwise(F.coalesce(F.get("values", i), F.lit(""))))
    text = F.when(F.col("secrets").isNull(), F.col("doc.text")).otherwise(F.array_join(F.transform("gaps", value), ""))
    rows = rows.join(secrets, KEY, "left").withColumn("redacted", text)
    return docs.where(~has).union(rows.select(*(F.col("redacted" if c == "text" else f"doc.`{c}`").alias(c) for c in docs.columns)))


def leaked_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Every candidate in the documents with its verdict; values are shown as hashes only."""
    found = judge_findings(findings(read(spark, path, "documents"), "doc_id"), train_forest(starter_findings(spark)))
    return found.select("doc_id", "place", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"),
                        "probability", (F.col("probability") >= 0.5).alias("is_secret"))
