"""Learnt scores: accuracy on documents whose labels were held out, and odd input."""

from __future__ import annotations

import collections
import math
import os

import pytest
from pyspark.sql import functions as F

from clubledger.llm import domain_score, quality_rules, toxicity
from llm.rows import corpus, odd_texts, prose, with_odd_rows


def held_out_errors(spark, data_dir, query, label) -> tuple[float, float]:
    """Shares of held-out documents of label 0 and 1 that are predicted wrongly."""
    path = os.path.join(data_dir, "sf0.1")
    judged = query(spark, path).where("held_out").join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id")
    wrong = dict(judged.groupBy(label).agg(F.avg((F.col("predicted") != F.col(label)).cast("int"))).collect())
    return wrong[0], wrong[1]


def test_quality_of_held_out_documents(spark, data_dir):
    bad, good = held_out_errors(spark, data_dir, quality_rules.document_quality, "quality")
    assert bad <= 0.05 and good <= 0.02


def test_toxicity_of_held_out_documents(spark, data_dir):
    clean, toxic = held_out_errors(spark, data_dir, toxicity.document_toxicity, "toxic")
    assert clean <= 0.01 and toxic <= 0.1


def test_scores_of_odd_rows_and_without_labels(spark):
    docs = with_odd_rows(spark, corpus(spark, odd_texts()))
    labels = spark.createDataFrame([(1, 1, 0), (5, None, None), (99, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for some in (labels, labels.limit(0)):
        quality = quality_rules.score_quality(docs, some, F.lit(False)).collect()
        toxic = toxicity.score_toxicity(docs, some, F.lit(False)).collect()
        assert len(quality) == len(toxic) == docs.count()
        assert all(0 <= r["score"] <= 1 for r in quality + toxic)
    assert toxicity.score_toxicity(docs, labels, F.lit(False)).select("doc.*").columns == docs.columns


def test_insults_to_the_reader_and_masked_insults_are_patterns(spark):
    # All insults are made up for this test.
    cases = {"You are such an idiot!": [1, 0], "what an 1d1ot he is": [0, 1], "s-t-u-p-i-d": [0, 1], "you're a m.o.r.o.n": [0, 1],
             "He is an idiot, you know": [0, 0], "The clowns came": [0, 0], "Thank you, clown fish": [0, 0], "": [0, 0], None: [0, 0]}
    rows = spark.createDataFrame([(text, votes) for text, votes in cases.items()], "text string, votes array<int>")
    assert [r["patterns"] for r in toxicity.with_terms(rows).collect()] == list(cases.values())


def test_tree_paths_become_rules():
    tree = """DecisionTreeClassificationModel: depth=2
  If (feature 2 <= 0.5)
   If (feature 0 <= 30.0)
    Predict: 0.0
   Else (feature 0 > 30.0)
    Predict: 1.0
  Else (feature 2 > 0.5)
   Predict: 0.0
"""
    assert quality_rules.tree_rules(tree) == {
        "symbols <= 0.5D", "n_words <= 30.0D AND symbols <= 0.5D", "n_words > 30.0D AND symbols <= 0.5D", "symbols > 0.5D"}


def test_documents_like_the_target_score_lower(spark):
    docs = with_odd_rows(spark, corpus(spark, [prose(1, 300), prose(2, 300), *odd_texts()]))
    target = spark.createDataFrame([(prose(1, 300),), (None,), ("",)], "text string")
    rows = domain_score.score_domain(docs, target).collect()
    assert len(rows) == docs.count()
    score = {r["doc_id"]: r["score"] for r in rows}
    assert score[1] < score[2] and score[3] == score[4] == 0.0
    assert domain_score.score_domain(docs.limit(0), target.limit(0)).count() == 0


def test_losses_match_exact_counts(spark, monkeypatch):
    texts = [prose(i % 50, 40) + " The end " + prose(100 + i, 30) for i in range(120)] + ["the END the end", "alone", None, " "]
    domain = [prose(3, 40), "the end", None]

    def counts(texts):
        words = [(t or "").lower().split() for t in texts]
        return collections.Counter(w for ws in words for w in ws), collections.Counter(p for ws in words for p in zip(ws, ws[1:]))

    models = counts(domain), counts(texts)
    vocabulary = len(models[0][0] | models[1][0])

    def loss(words, single, pairs):
        alone = [(single[w] + 1) / (single.total() + vocabulary) for w in words]
        before = [None, *words[:-1]]
        return sum(-math.log((pairs[b, w] + 4 * a) / (single[b] + 4)) for b, w, a in zip(before, words, alone)) / max(len(words), 1)

    docs = corpus(spark, texts).withColumn("doc_id", F.col("doc_id") + 2**60)
    for size in (8_000_000, 5_000):  # one block, and many
        monkeypatch.setattr(domain_score, "BLOCK_CHARS", size)
        rows = {r["doc_id"] - 2**60: r for r in domain_score.score_domain(docs, spark.createDataFrame([(t,) for t in domain], "text string")).collect()}
        assert len(rows) == len(texts)
        for i, text in enumerate(texts, 1):
            words = (text or "").lower().split()
            want = [loss(words, *model) for model in models]
            assert rows[i]["n_words"] == len(words)
            assert [rows[i]["target_loss"], rows[i]["corpus_loss"], rows[i]["score"]] == pytest.approx([*want, want[0] - want[1]])
