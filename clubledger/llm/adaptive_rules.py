"""Quality rules whose limits follow each language and source.

Fixed cut-offs for symbols or repetition fit one kind of text. Here quartiles
of each statistic are sketched per language and source (mergeable, one pass),
and a document fails where it lies far outside its own group's usual range.
Ranges of small groups lean on those of their language and of all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WORD, read, written

#: Statistics judged by limits, with the least distance from the quartiles that counts as far.
JUDGED = {"symbols_per_word": 0.1, "word_length": 1.0, "dup_line_share": 0.2, "repeat_share": 0.2}
#: Distance in interquartile ranges, and the documents that a wider group's range counts for beside a group's own.
REACH, WIDER = 4.0, 10
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(order: str) -> Column:
    """Words inside three-word windows that occur twice, from windows sorted as ``struct(hash, at)``."""
    same = lambda window, k: window["hash"] == F.get(F.col(order), k)["hash"]
    twice = F.filter(order, lambda window, i: F.coalesce(same(window, i - 1), F.lit(False)) | F.coalesce(same(window, i + 1), F.lit(False)))
    starts = F.array_sort(F.transform(twice, lambda window: window["at"]))
    add = lambda seen, at: F.struct((seen["n"] + at + 3 - F.greatest(seen["upto"], at)).alias("n"), (at + 3).alias("upto"))
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), add)["n"]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of ``BASE`` in place of its text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    window = lambda i: F.struct(F.xxhash64(*(F.get("words", i + k) for k in range(3))).alias("hash"), i.alias("at"))
    windows = F.when(F.size("words") >= 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), window))
    return (
        docs.withColumns({"words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), "lines": lines,
                          "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long")}).drop("text")
        .withColumns({"n_words": F.size("words").cast("long"), "word_chars": F.length(F.array_join("words", "")).cast("long"),
                      "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                      "windows": F.sort_array(windows)}).drop("words", "lines")
        .withColumn("n_repeat_words", F.coalesce(repeated_words("windows"), F.lit(0)).cast("long")).drop("windows")
    )


def limits() -> list[Column]:
    """Usual range of each statistic, from quartile sketches."""
    ranges = [F.count("*").alias("documents")]
    for name, least in JUDGED.items():
        low, high = (F.percentile_approx(name, F.lit(q), F.lit(1000)) for q in (0.25, 0.75))
        reach = F.greatest(REACH * (high - low), F.lit(least))
        ranges.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(f"{name}_range"))
    return ranges


def leaning(name: str, low: Column, high: Column) -> Column:
    """The range of a statistic, averaged with a wider group's by number of documents."""
    own = F.col(f"{name}_range")
    mean = lambda narrow, wide: (F.col("documents") * narrow + WIDER * wide) / (F.col("documents") + WIDER)
    return F.struct(mean(own["low"], low).alias("low"), mean(own["high"], high).alias("high"))


def group_limits(sound: DataFrame) -> DataFrame:
    """``(of_lang, of_source, <statistic>_range...)`` for every language and source of ``sound``."""
    levels = written(sound.rollup("lang", "source").agg(F.grouping_id().alias("level"), *limits()), "limits")
    everything = levels.where("level = 3").first()
    if everything is None:
        return levels.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *[f"{name}_range" for name in JUDGED])
    usual = {name: [F.lit(everything[f"{name}_range"][side]) for side in ("low", "high")] for name in JUDGED}
    languages = levels.where("level = 1").select(
        F.col("lang").alias("of_lang"), *[leaning(name, *usual[name]).alias(f"{name}_lang") for name in JUDGED])
    ranges = [leaning(name, F.col(f"{name}_lang")["low"], F.col(f"{name}_lang")["high"]).alias(f"{name}_range") for name in JUDGED]
    return levels.where("level = 0").join(languages, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        "of_lang", F.col("source").alias("of_source"), *ranges)


def judge_quality(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, ..., base_failed, kept)`` for every row of ``docs(doc_id, text, lang, source)``.

    Texts under 50 words, or with more than half of their words in repeated
    windows, fail outright and do not shape the limits. Null texts have no
    words. A null language or source is a group like any other.
    """
    per = lambda count, of: F.col(count) / F.greatest(F.col(of), F.lit(1))
    counted = text_statistics(docs.select("doc_id", "text", "lang", "source"))
    counted = written(counted.withColumns({
        "base_failed": F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"),
        "symbols_per_word": per("n_symbols", "n_words"), "word_length": per("word_chars", "n_words"),
        "dup_line_share": per("n_dup_lines", "n_words") * 10, "repeat_share": per("n_repeat_words", "n_words")}), "statistics")
    grouped = group_limits(counted.where("NOT base_failed"))
    judged = counted.join(grouped, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    kept = ~F.col("base_failed")
    for name in JUDGED:
        usual = F.col(f"{name}_range")
        kept &= F.coalesce(F.col(name).between(usual["low"], usual["high"]), F.lit(True))
    return judged.select("doc_id", *BASE, "base_failed", kept.alias("kept"))


def document_rules(spark: SparkSession, path: str) -> DataFrame:
    """Quality counts and verdict of every document, by limits of its language and source."""
    return judge_quality(read(spark, path, "documents"))
