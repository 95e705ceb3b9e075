"""Bytes of long strings that occur more than once in the corpus, removed from every text.

A string of ``length`` bytes that also starts anywhere else is repeated, and
every byte that such a string covers goes. Comparing all strings of a corpus
would multiply its size, so strings first meet by anchors: the anchor of a
string is the smallest hash among its ``GRAM``-byte pieces, which equal strings
share wherever they stand. Neighbouring strings with one anchor form a stretch.
Stretches whose anchor occurs once hold nothing repeated; stretches with an
equal twin are repeated as a whole. Only where stretches share an anchor and
differ, at the edges of copied passages, are single strings compared: their
bytes are dealt by anchor to shards with a suffix array each. An anchor with
very many different stretches is split over several shards, whose strings are
then merged by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import KEY, document_key, read, written

GRAM = 128
#: Strings of one text that are looked at together; positions within must fit 20 bits.
PART = 1 << 20
#: Stretches of one anchor that are compared in one shard, and bytes sorted at a time.
SHARD_KINDS = 4096
TASK_BYTES = 1 << 20


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", *document_key(), F.coalesce("text", F.lit("")).alias("text"))


def stretches(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, numbers of strings and anchors of the stretches of at most ``PART`` strings."""
    h = np.frombuffer(data, np.uint8).astype(np.uint64)
    width = 1
    while width < GRAM:
        h = h[:-width] * np.uint64(0x9E3779B97F4A7C15) + (h[width:] ^ (h[width:] >> np.uint64(29)))
        h *= np.uint64(0xD6E8FEB86659FD93)
        width *= 2
    size = length - GRAM + 1  # pieces in a string
    n = len(h) - size + 1  # strings
    # The leftmost of equal hashes wins, because the position stands in the low bits.
    h = (h & ~np.uint64(PART * 2 - 1)) | np.arange(len(h), dtype=np.uint64)
    blocks = np.full((len(h) // size + 1) * size, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(h)] = h
    blocks = blocks.reshape(-1, size)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(after[:n], before[size - 1 : size - 1 + n])
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return starts, np.diff(np.append(starts, n)), (least[starts] >> np.uint64(21)).astype(np.int64)


def digests(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = (starts + sizes).tolist()
    return np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends)], np.uint64).view(np.int64)


def find_stretches(length: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, text_hash, text in batch.itertuples(index=False):
                data = text.encode()
                for at in range(0, len(data) - length + 1, PART):
                    part = data[at : at + PART + length - 1]
                    starts, counts, anchors = stretches(part, length)
                    found.append((np.full(len(starts), doc), np.full(len(starts), text_hash), starts + at, counts,
                                  anchors, digests(part, starts, counts + length - 1)))
            if found:
                yield pd.DataFrame(dict(zip((*KEY, "start", "strings", "anchor", "digest"), map(np.concatenate, zip(*found)))))

    return find


def suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Rank of every suffix by its first ``depth`` bytes; equal ranks mean equal bytes.

    Larsson and Sadakane's refinement: suffixes sorted by their first ``width``
    bytes are sorted by twice as many through the ranks ``width`` further on,
    and only groups that are not yet told apart are touched again.
    """
    width = 8
    padded = np.append(text, np.zeros(width, np.uint8)).astype(np.uint64)
    key = sum(padded[i : i + len(text)] << np.uint64(56 - 8 * i) for i in range(width))
    order = np.argsort(key)
    key = key[order]
    place = np.arange(len(text))
    rank = np.empty(len(text) + depth, np.int64)
    rank[len(text) :] = -1
    while True:
        new = np.append(True, key[1:] != key[:-1])
        heads = np.flatnonzero(new)
        rank[order] = place[np.repeat(heads, np.diff(np.append(heads, len(order))))]
        alike = ~new | ~np.append(new[1:], True)
        order, place = order[alike], place[alike]
        if width >= depth or not len(order):
            return rank[: len(text)]
        step = min(width, depth - width)
        key = rank[order] * len(rank) + rank[order + step] + 1
        by_key = np.argsort(key)
        order, key = order[by_key], key[by_key]
        width += step


def cut_texts(length: int):
    """The bytes of the stretches named beside a text."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text_hash, text, wanted in batch.itertuples(index=False):
                data, rows = text.encode(), pd.DataFrame(list(wanted))
                rows["bytes"] = [data[a : a + n + length - 1] for a, n in zip(rows["start"], rows["strings"])]
                yield rows.assign(id=doc, text_hash=text_hash)[[*KEY, "start", "strings", "anchor", "shard", "shards", "bytes"]]

    return cut


def compare_shards(length: int):
    """Strings that occur twice in a shard; of anchors with several shards also one digest for each other string."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        text = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
        counts = rows["strings"].to_numpy()
        row = np.repeat(np.arange(len(rows)), counts)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        bases = np.cumsum(counts + length - 1) - counts - length + 1
        at = bases[row] + offset
        ranks = suffix_ranks(text, length)[at]
        times = np.bincount(ranks)[ranks]
        again = times > 1
        # Of an anchor with several shards, the first of each group of equal strings speaks for its shard.
        asked = np.zeros(len(row), bool)
        asked[np.unique(ranks, return_index=True)[1]] = True
        asked = np.flatnonzero(asked & (rows["shards"].to_numpy() > 1)[row])
        begins = again & ~(np.append(False, again[:-1]) & (offset > 0))
        ends = again & ~(np.append(again[1:], False) & (np.append(offset[1:], 0) > 0))
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        found = np.append(begins, asked)
        named = {name: rows[name].to_numpy()[row[found]] for name in (*KEY, "start", "anchor")}
        return pd.DataFrame(named).assign(
            start=named["start"] + offset[found], strings=np.append(ends - begins + 1, np.ones(len(asked), np.int64)),
            digest=np.append(np.zeros(len(begins), np.int64), digests(text.tobytes(), at[asked], np.full(len(asked), length))),
            again=np.append(np.ones(len(begins), bool), again[asked]), asked=np.arange(len(found)) >= len(begins))

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = []
        for batch in batches:
            waiting.append(batch)
            rows = pd.concat(waiting, ignore_index=True)
            same = (rows["anchor"] == rows["anchor"].iloc[-1]) & (rows["shard"] == rows["shard"].iloc[-1])
            if not same.all():
                yield from slices(rows[~same])
            waiting = [rows[same]]
        if waiting:
            yield from slices(waiting[0])

    def slices(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Whole shards together, about ``TASK_BYTES`` at a time."""
        group = (rows[["anchor", "shard"]] != rows[["anchor", "shard"]].shift()).any(axis=1).cumsum()
        size = (rows["strings"] + length - 1).groupby(group).sum().cumsum() // TASK_BYTES
        for _, some in rows.groupby(group.map(size)):
            yield compare(some)

    return each


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``(id, text_hash, start, strings)``: runs of start positions whose strings occur elsewhere too."""
    stretch = "id long, text_hash long, start long, strings long, anchor long, digest long"
    found = written(texts.select(*KEY, "text").mapInPandas(find_stretches(length), stretch), "stretches")
    shared = found.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high")).where("n > 1")
    met = written(found.join(shared, "anchor").withColumn("alike", F.expr("low = high")).drop("n", "low", "high"), "met")
    columns = [*KEY, "start", "strings"]
    first = F.min(F.struct(*columns)).alias("first")
    kinds = written(met.where("NOT alike").groupBy("anchor", "digest").agg(F.count("*").alias("copies"), first), "kinds")
    twins = met.where("NOT alike").join(kinds.where("copies > 1").select("anchor", "digest"), ["anchor", "digest"])
    # One stretch of each kind is compared string by string, in shards that hold an anchor's kinds or a part of them.
    shards = kinds.groupBy("anchor").agg(F.ceil(F.count("*") / SHARD_KINDS).alias("shards"))
    wanted = kinds.join(shards, "anchor").select(
        "first.*", "anchor", F.pmod("digest", "shards").alias("shard"), "shards")
    wanted = wanted.groupBy(*KEY).agg(F.collect_list(F.struct("start", "strings", "anchor", "shard", "shards")).alias("at"))
    pieces = texts.join(wanted, KEY).select(*KEY, "text", "at").mapInPandas(
        cut_texts(length), "id long, text_hash long, start long, strings long, anchor long, shard long, shards long, bytes binary")
    local = written(pieces.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard").mapInPandas(
        compare_shards(length), "id long, text_hash long, start long, anchor long, strings long, digest long, again boolean, asked boolean"), "strings")
    several = local.where("asked").groupBy("anchor", "digest").count().where("count > 1").drop("count")
    across = local.where("asked AND NOT again").join(several, ["anchor", "digest"])
    return (met.where("alike").select(columns).union(twins.select(columns))
            .union(local.where("again").select(columns)).union(across.select(columns)))


def without_spans(length: int):
    def cut(texts: pd.Series, starts: pd.Series, strings: pd.Series) -> pd.DataFrame:
        rows = []
        for text, begins, counts in zip(texts, starts, strings):
            data = text.encode()
            if begins is None:
                rows.append((len(data), 0, 0, data))
                continue
            edges = np.zeros(len(data) + 1, np.int32)
            np.add.at(edges, begins, 1)
            np.add.at(edges, begins + counts + length - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = np.count_nonzero(np.diff(gone, prepend=False) & gone)
            rows.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return F.pandas_udf(cut, "n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_text(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``, one row for each row of ``docs(doc_id, text)``.

    ``kept`` holds the bytes that no repeated string covers, judged on the
    texts as given; a cut may fall inside a character. Null texts count as
    empty, and texts below ``length`` bytes stay whole. Repeated rows repeat
    each other's text, with or without an id. Other columns are ignored.
    """
    texts = keyed(docs)
    spans = repeated_spans(texts, length).groupBy(*KEY).agg(F.collect_list(F.struct("start", "strings")).alias("at"))
    return texts.join(spans, KEY, "left").select(
        "doc_id", without_spans(length)("text", "at.start", "at.strings").alias("cut")).select("doc_id", "cut.*")


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes that occur elsewhere are gone."""
    return remove_repeated_text(read(spark, path, "documents"), length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
