"""A readable quality classifier: a sparse ensemble of rules over text statistics.

Small trees are grown on labelled documents, and every path from a root becomes
a rule, a conjunction of thresholds on statistics (RuleFit; Friedman and
Popescu, 2008). A logistic regression with a lasso penalty keeps the few rules
that matter. What remains is one Spark expression over the statistics.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, written
from .labelled import fit_logistic, in_fold, labelled_sample

STATISTICS = ("n_words", "word_length", "symbols", "bars", "shouts", "capitals", "digits", "variety")
TREES, DEPTH, PENALTY = 20, 3, 0.0005
CONDITION = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with its text replaced by ``STATISTICS``: counts by word, so that length alone changes little."""
    # Plain columns: Spark would work a struct's fields out anew for every rule that reads them.
    text = F.coalesce("text", F.lit(""))
    counted = docs.withColumn("words", F.split(text, r"[\x20\x09-\x0D]+")).withColumns({
        "n_words": F.size("words").cast("double"), "word_length": F.length(text),
        "symbols": F.regexp_count(text, F.lit(r"[#*$%&<>]")), "bars": F.regexp_count(text, F.lit(r"\|")),
        "shouts": F.regexp_count(text, F.lit("!")), "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "digits": F.regexp_count(text, F.lit("[0-9]")), "variety": F.size(F.array_distinct("words"))}).drop("text", "words")
    return counted.withColumns({name: F.col(name) / F.col("n_words") for name in STATISTICS[1:]})


def tree_rules(description: str) -> set[str]:
    """SQL conditions of all paths that start at the root, read from a tree's printed form."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := CONDITION.match(line):
            indent, feature, sign, value = found.groups()
            path = [step for step in path if step[0] < len(indent)]
            path.append((len(indent), f"{STATISTICS[int(feature)]} {sign} {float(value)!r}D"))
            rules.add(" AND ".join(sorted({condition for _, condition in path})))
    return rules


def learn_quality(sample: DataFrame) -> Column:
    """Probability of label 1, an expression over ``STATISTICS``, learnt from ``sample(text, label)``."""
    rows = written(statistics(sample).withColumn("weight", F.lit(1.0)), "statistics")
    if rows.select("label").distinct().count() < 2:
        return fit_logistic(rows, [], PENALTY, 1.0)
    features = array_to_vector(F.array(*(F.col(name) for name in STATISTICS))).alias("features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(rows.select(features, "label"))
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)))
    return fit_logistic(rows, [F.expr(rule) for rule in rules], PENALTY, 1.0)


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``: how likely label 1 of ``labels(doc_id, quality)`` is.

    Texts without words are scored by the same rules. Labels that are null or
    whose document is missing teach nothing; without labels of both kinds every
    score is the share of label 1.
    """
    score = learn_quality(labelled_sample(docs, labels, "quality", held_out))
    return statistics(docs.select("doc_id", "text")).select("doc_id", score.alias("score"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    held_out = in_fold(5, 0)
    scored = score_quality(read(spark, path, "documents"), read(spark, path, "labels"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
