"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most ``max_bits`` bits agree in at least
``8 - max_bits`` of their eight bytes. An inverted index over byte positions
brings such pairs together: every fingerprint is posted under sets of
positional bytes chosen so that any pair with enough equal bytes shares a
posting. Within a posting list the equal bytes of each pair are tallied, pairs
below the guaranteed minimum are dropped, and the rest are verified bit by bit.
Only the links that join separate groups leave a task, so a large group of
near copies gives as many links as it has fingerprints, not as many as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, written
from .components import connected_components

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Fingerprints of one posting list that are compared in one task.
LIST_ROWS = 4096


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a whole text over shingles of ``shingle_words`` words, repeats included."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    k = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        spans = zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def byte_sets(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``8 - max_bits`` positions contain one of them.

    For four or more equal bytes, twenty triples are enough (Turán's
    construction): positions fall into three groups, and the triples are those
    inside one group and those with two positions in one group and one in the
    next. With fewer equal bytes, every set of that size is needed.
    """
    equal = 8 - max_bits
    if equal < 4:
        return list(combinations(range(8), equal))
    chosen = []
    for triple in combinations(range(8), 3):
        a, b, c = sorted(p % 3 for p in triple)
        if a == b == c or (a, b, c) in ((0, 0, 1), (1, 1, 2), (0, 2, 2)):
            chosen.append(triple)
    return chosen


def joining_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect rows of equal key whose fingerprints are close, redundant ones left out."""
    group = np.arange(len(keys))
    near, links = np.arange(len(keys)), []
    step = 0
    while len(near):
        step += 1
        near = near[near + step < len(keys)]
        near = near[keys[near] == keys[near + step]]
        apart = near[group[near] != group[near + step]]
        differing = prints[apart] ^ prints[apart + step]
        equal_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        enough = equal_bytes >= 8 - max_bits
        apart, differing = apart[enough], differing[enough]
        found = apart[np.bitwise_count(differing.view(np.uint64)) <= max_bits]
        for i in found.tolist():
            a, b = i, i + step
            while group[a] != a:
                a = group[a]
            while group[b] != b:
                b = group[b]
            if a != b:
                group[max(a, b)] = min(a, b)
                links.append((i, i + step))
        if len(found):
            while (group != (further := group[group])).any():
                group = further
    at = np.array(links, np.int64).reshape(-1, 2)
    return prints[at[:, 0]], prints[at[:, 1]]


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` connecting all distinct ``fingerprint`` values within ``max_bits`` bits of each other."""
    masks = [sum(0xFF << 8 * p for p in positions) for positions in byte_sets(max_bits)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))
    postings = prints.select("fingerprint", F.explode(keys).alias("key"))
    # A long list is cut into blocks, and each pair of blocks is compared in a task of its own.
    long = postings.groupBy("key").count().where(F.col("count") > LIST_ROWS)
    blocks = F.coalesce(F.ceil(F.col("count") / LIST_ROWS), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    dealt = (
        postings.join(long, "key", "left").select("fingerprint", "key", blocks.alias("blocks"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"))
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys, prints = np.append(keys, batch["key"]), np.append(prints, batch["fingerprint"])
            whole = np.searchsorted(keys, keys[-1])  # the last list may go on in the next batch
            a, b = joining_links(keys[:whole], prints[:whole], max_bits)
            yield pd.DataFrame({"a": a, "b": b})
            keys, prints = keys[whole:], prints[whole:]
        a, b = joining_links(keys, prints, max_bits)
        yield pd.DataFrame({"a": a, "b": b})

    return dealt.repartition("key").sortWithinPartitions("key").mapInPandas(compare, "a long, b long")


def grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fingerprints of all rows, the component of each fingerprint, and the first row of each component.

    The first row has the smallest id, then the smallest hash of its text; rows without an id come last.
    """
    hashed = F.pandas_udf(
        lambda texts: pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64"), "long")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    marked = written(docs.select(row.alias("row"), hashed("text").alias("fingerprint")), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("row").alias("first"))
    found = connected_components(close_pairs(prints.select("fingerprint"), max_bits))
    named = prints.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    return marked, named.select("fingerprint", "component"), named.groupBy("component").agg(F.min("first").alias("first"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row for each row of ``docs(doc_id, text)``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that links lead to. Texts without
    a word (null, empty, blank) have fingerprint zero and are linked like any
    other. Rows without an id are linked too, but never name a component
    unless all its rows lack an id: then it is null. Other columns are ignored.
    """
    marked, named, firsts = grouped(docs, shingle_words, max_bits)
    by_print = named.join(firsts, "component").select("fingerprint", F.col("first.doc_id").alias("component_id"))
    return marked.join(by_print, "fingerprint").select(
        "row.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near copies: one row of each group stays.

    It is the one with the smallest id, and among several texts of that id, or
    where no row of the group has an id, the one with the smallest text hash.
    """
    firsts = grouped(docs, shingle_words, max_bits)[2].select(
        F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.xxhash64("text") == F.col("first_hash"))
    return docs.join(firsts, same, "left_semi").dropDuplicates(["doc_id", "text"])


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, at most four differing bits."""
    return near_duplicates(read(spark, path, "documents"), shingle_words=4, max_bits=4)
