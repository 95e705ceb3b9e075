"""The corpus pipeline on a small data folder."""

from __future__ import annotations

import os

import corpus_pipeline
from llm.rows import corpus, odd_texts, prose


def test_every_stage_takes_effect(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    result = corpus_pipeline.run(spark, path)
    assert result.columns == docs.columns
    texts = [r["text"] for r in result.select("text").distinct().collect()]
    assert 0.7 * docs.count() < len(texts) < docs.count()
    assert any("<SECRET>" in (t or "") for t in texts)


def test_clean_documents_stay_without_usable_labels(spark, tmp_path):
    docs = corpus(spark, [prose(1, 80), "what a stupid idiot", *odd_texts()])
    for name, labels in (("none", []), ("null", [(1, None)]), ("toxic", [(i, 1) for i in range(1, 13)])):
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        kept = corpus_pipeline.drop_toxic(spark, docs, f"{tmp_path}/{name}")
        assert sorted(r["doc_id"] for r in kept.collect()) == [1, *range(3, docs.count() + 1)]
