"""Mixing the sources of a corpus to target weights by entropy balancing.

Every source gets a target number of words. Document rates that meet the
targets while staying as close as possible to taking each document once (in
relative entropy over words) are exponential tilts ``exp(dual)`` with one dual
value per source, the minimum of the convex function ``words * exp(dual) -
target * dual``, found by Newton's method on the table of sources. Rates then become whole
copies: along each source's documents in order of size, copies follow the
running sum of rates, so that no size is favoured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.running import running_total
from ..session import shared_dir
from .common import KEY, document_key, read, word_count, written

WEIGHTS = (5.0, 2.0, 1.0)
NEWTON_STEPS = 60
#: Rates are summed as whole numbers of this part of a copy.
UNIT = 1_000_000


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``sources(source, words)`` with ``place``, ``target`` and the document ``rate`` that meets it.

    Sources in code point order (null last) take the weights in turn and divide
    ``share`` times all words; no target passes ``most`` times its source's
    words, and what is left over goes to the others by weight. The table holds
    one row per source, so one task orders it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("place") - 1, len(weights)) + 1)
    s = sources.withColumn("place", place).withColumn("weight", weight).withColumn("limit", most * F.col("words"))
    # Sources reach their limits in the order of limit by weight; the others share the rest by weight.
    before = Window.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    rest = lambda total, used: total - F.coalesce(F.sum(used).over(before), F.lit(0.0))
    level = rest(share * F.sum("words").over(everyone), "limit") / rest(F.sum("weight").over(everyone), "weight")
    s = s.withColumn("level", level)
    level = F.max(F.expr("CASE WHEN level * weight <= limit THEN level END")).over(everyone)
    s = s.withColumn("target", F.coalesce(F.least("limit", level * F.col("weight")), "limit"))
    newton = lambda dual, _: dual - 1 + F.col("target") / F.col("words") * F.exp(-dual)
    dual = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), newton)
    return s.select("source", F.col("words").alias("source_size"), "place", "target",
                    F.when(F.col("words") > 0, F.exp(dual)).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: int = 2) -> DataFrame:
    """``(doc_id, id, text_hash, size, source_size, target, copies)`` for each row of ``docs(doc_id, text, source)``.

    Sizes are words, and no document is taken more than ``most`` times. Null
    texts have no words, null sources are one source, and an empty table gives
    an empty mix. Reruns over the same rows take the same copies.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    sized = written(docs.select("doc_id", *document_key(), "source", word_count("text").alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("words")), weights, share, most)
    targets = written(targets, "targets").withColumnRenamed("source", "name")
    rated = sized.join(targets, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "part", F.round(F.col("rate") * UNIT).cast("long"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["size", "text_hash", "id"]
    rated, _ = running_total(rated, "place", order, F.col("part"), partitions, "upto")
    whole = lambda parts: F.floor((parts + UNIT // 2) / UNIT)
    rounded = rated.withColumn("copies", whole(F.col("upto")) - whole(F.col("upto") - F.col("part")))
    over = rounded.groupBy("place").agg((F.sum(F.col("size") * F.col("copies")) - F.max("target")).alias("over"))
    rounded = rounded.join(over, "place").withColumn("can_give", F.expr(f"IF(over > 0, copies > 0, copies < {most}) AND size > 0"))
    # A long document can throw its source off the target: the shortest ones make up for it.
    rounded, _ = running_total(rounded, "place", order, F.expr("IF(can_give, size, 0)"), partitions, "given")
    gives = F.expr("IF(can_give AND given <= abs(over), sign(over), 0)")
    return rounded.withColumn("copies", (F.col("copies") - gives).cast("int")).select(
        "doc_id", *KEY, "size", "source_size", "target", "copies")


def mixed_corpus(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: int = 2) -> DataFrame:
    """The mixed corpus itself: every row of ``docs`` as often as the mix takes it."""
    taken = mix_sources(docs, weights, share, most).groupBy(*KEY).agg(F.sum("copies").cast("int").alias("copies"))
    rows = docs.select(F.struct("*").alias("doc"), *document_key()).join(taken.where("copies > 0"), KEY)
    # Equal rows were counted together, so one of them stands for all.
    return rows.dropDuplicates(KEY).select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """How many words of every document the mix takes: sources weigh 5, 2, 1 in turn and fill 150% of all words."""
    return mix_sources(read(spark, path, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
