"""How much more a document reads like a target domain than like the corpus.

Two word-pair language models, one of the target texts and one of the whole
corpus, give every word a loss; the mean difference scores a document (Moore
and Lewis, 2010). Below zero, the target model predicts it better.

Every distinct word and word pair has a count of its own, so the models grow
with the texts and no task or driver ever holds one whole. Documents are dealt
to blocks. A block asks for each of its distinct words and pairs once, however
often they occur, and gets their counts in all texts back. So even the most
common word is asked for only as often as there are blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read

#: Characters of text in one block; there are as many slices of the counts as blocks.
BLOCK_CHARS = 8_000_000
#: Weight of the single-word estimate, in words.
BACKING = 4.0
#: Block number of the target's texts, which get no answer.
TARGET = -1
ASKED = "block long, slice int, keys binary, counts binary"
ANSWERED = "block long, slice int, corpus binary, target binary, vocabulary long, corpus_words long, target_words long"


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second ones, ...: small numbers compress well so."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def word_keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Words in each text, and the keys of all words followed by those of each word with the one before it.

    Keys are 64-bit hashes, odd for words and even for pairs. The first word of
    a text has no pair; its place holds key zero.
    """
    words = [(text or "").lower().encode().split() for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    single = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, sizes.sum()) | np.uint64(1)
    pairs = (np.roll(single, 1) * np.uint64(0x9E3779B97F4A7C15) ^ single >> np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    pairs &= ~np.uint64(1)
    pairs[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    return sizes, np.concatenate([single, pairs])


def ask(block: int, texts: list[str | None], slices: int) -> pa.Table:
    """The distinct keys of a block with their counts in it, one row per slice of the key range."""
    keys, counts = np.unique(word_keys(texts)[1], return_counts=True)
    cuts = np.searchsorted(keys, np.array([(i << 64) // slices for i in range(1, slices)], np.uint64))
    return pa.table({
        "block": pa.array([block] * slices, pa.int64()), "slice": pa.array(range(slices), pa.int32()),
        "keys": [packed(np.diff(part, prepend=np.uint64(0))) for part in np.split(keys, cuts)],
        "counts": [packed(part.astype(np.int64)) for part in np.split(counts, cuts)]})


def answer(asked: pa.Table) -> pa.Table:
    """For every block, the counts of its keys in all texts, in the order asked; with the slice's share of the totals."""
    blocks = asked["block"].to_numpy()
    keys = [np.cumsum(unpacked(part.as_buffer(), np.uint64), dtype=np.uint64) for part in asked["keys"]]
    counts = np.concatenate([unpacked(part.as_buffer(), np.int64) for part in asked["counts"]])
    sizes = np.fromiter(map(len, keys), np.int64, len(keys))
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    of_target = np.repeat(blocks == TARGET, sizes)
    corpus, target = (np.bincount(at, counts * own, len(distinct)).astype(np.int64) for own in (~of_target, of_target))
    words = distinct % np.uint64(2) == 1
    ends = np.cumsum(sizes)
    places = [at[end - size : end] for block, size, end in zip(blocks, sizes, ends) if block != TARGET]
    n = len(places)
    return pa.table({
        "block": pa.array(blocks[blocks != TARGET], pa.int64()), "slice": asked["slice"].combine_chunks()[:n],
        "corpus": pa.array([packed(corpus[p]) for p in places], pa.binary()),
        "target": pa.array([packed(target[p]) for p in places], pa.binary()),
        "vocabulary": pa.array([int(words.sum())] * n, pa.int64()),
        "corpus_words": pa.array([int(corpus[words].sum())] * n, pa.int64()),
        "target_words": pa.array([int(target[words].sum())] * n, pa.int64())})


def losses(single: np.ndarray, pairs: np.ndarray, first: np.ndarray, words: int, vocabulary: int) -> np.ndarray:
    """Loss of each word from its count and that of its pair; ``first`` marks words that begin a text."""
    alone = (single + 1) / (words + vocabulary)
    before = np.where(first, 0, np.roll(single, 1))
    return -np.log((np.where(first, 0, pairs) + BACKING * alone) / (before + BACKING))


def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores of one block's documents."""
    sizes, keys = word_keys(docs["text"].to_pylist())
    answers = answers.sort_by("slice")
    at = np.unique(keys, return_inverse=True)[1]
    first = keys[len(keys) // 2 :] == 0
    of = np.repeat(np.arange(len(sizes)), sizes)
    means = {}
    for model in ("target", "corpus"):
        counts = np.concatenate([unpacked(part.as_buffer(), np.int64) for part in answers[model]])[at]
        total, vocabulary = (sum(answers[name].to_pylist()) for name in (f"{model}_words", "vocabulary"))
        lost = losses(*np.split(counts, 2), first, total, vocabulary)
        means[model] = np.bincount(of, lost, len(sizes)) / np.maximum(sizes, 1)
    return pa.table({"doc_id": docs["doc_id"], "n_words": sizes, "target_loss": means["target"],
                     "corpus_loss": means["corpus"], "score": means["target"] - means["corpus"]})


def score_domain(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``(doc_id, n_words, target_loss, corpus_loss, score)`` for every row of ``docs(doc_id, text)``.

    ``target(text)`` holds the domain's texts. Losses are means by word in
    nats; texts without words, null ones included, score zero.
    """
    docs, target = docs.select("doc_id", "text"), target.select("text")
    chars = docs.select("text").union(target).agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1

    def ask_for_target(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from ask(TARGET, batch["text"].to_pylist(), blocks).to_batches()

    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    asked = dealt.groupBy("block").applyInArrow(
        lambda part: ask(part["block"][0].as_py(), part["text"].to_pylist(), blocks), ASKED)
    answers = asked.union(target.mapInArrow(ask_for_target, ASKED)).groupBy("slice").applyInArrow(answer, ANSWERED)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_words long, target_loss double, corpus_loss double, score double")


def conversational_documents(spark: SparkSession, path: str) -> DataFrame:
    """How closely every document resembles the conversations, to choose text for a chat model."""
    return score_domain(read(spark, path, "documents"), read(spark, path, "conversations"))
