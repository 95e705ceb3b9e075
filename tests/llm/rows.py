"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(words))


def corpus(spark, texts, **more):
    """One document per text, with ids from 1, two languages and three sources (one null)."""
    rows = [(i, t, "en" if i % 2 else None, ("a", "b", None)[i % 3], len(t or "")) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    return [None, "", "  \n\t", "één", "word", prose(1, 60), prose(1, 60), prose(2, 30_000), "a " * 900, "naïve\x00text   x"]


def with_odd_rows(spark, docs):
    """``docs`` with a repeated row, rows without an id, and columns named like those the operators make."""
    from pyspark.sql import functions as F

    odd = [(None, prose(3, 80), None, None, None), (None, None, None, None, None), (1, docs.first()["text"], None, "a", 0)]
    docs = docs.union(spark.createDataFrame(odd, SCHEMA)).union(docs.limit(1))
    clashing = ["id", "text_hash", "size", "copies", "score", "fingerprint", "words", "place", "found", "doc", "value"]
    return docs.withColumns({name: F.lit("kept") for name in clashing})
