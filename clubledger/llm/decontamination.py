"""Benchmark passages inside training documents, found with an FM-index per shard and cut out.

A passage counts when ``window`` consecutive words of a benchmark item occur in
a document; items with fewer words count as a whole. Every batch of documents
is a shard: stretches in which each neighbouring word pair also occurs in the
benchmark are indexed (no occurrence can lie outside them), all windows are
searched backwards at once, and the words they cover are merged into spans.

The benchmark reaches the tasks in blocks of bounded size, each searched in all
documents, so it may be larger than a worker's memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read
from .fm_index import FMIndex

#: Lower-cases A-Z and blanks every ASCII character that is neither letter nor digit.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                   for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Benchmark text searched in one pass over the documents, in characters.
BLOCK_CHARS = 16_000_000
FOUND = "n_words long, items array<string>, starts array<int>, ends array<int>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Phrases:
    """The word windows of one block of benchmark items, as numbers."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[int, dict[tuple[int, ...], set[str]]] = {}
        pairs = set()
        for name, text in items:
            symbols = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            pairs.update(zip(symbols, symbols[1:]))
            size = min(window, len(symbols))
            for i in range(len(symbols) - size + 1 if symbols else 0):
                owners.setdefault(size, {}).setdefault(tuple(symbols[i : i + size]), set()).add(name)
        self.pairs = np.sort(np.array([self.pair(a, b) for a, b in pairs], np.int64))
        self.shortest = min(owners, default=window)
        self.by_size = [(np.array(list(w)), [sorted(x) for x in w.values()]) for w in owners.values()]

    @staticmethod
    def pair(a, b):
        return a * (1 << 31) + b

    def stretches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stretches long enough for a window, each closed by 0, and where their symbols stood."""
        known = np.flatnonzero((symbols[:-1] > 0) & (symbols[1:] > 0))
        pairs = self.pair(symbols[known].astype(np.int64), symbols[known + 1])
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        starts = np.ones(len(symbols), bool)
        if len(self.pairs):
            starts[known[self.pairs[at] == pairs] + 1] = False
        stretch = np.cumsum(starts) - 1
        kept = np.flatnonzero((np.bincount(stretch)[stretch] >= self.shortest) & (symbols > 0))
        place = np.arange(len(kept)) + np.cumsum(starts[kept]) - 1
        text = np.zeros(place[-1] + 2 if len(kept) else 0, np.int64)
        stood = np.zeros(len(text), np.int64)
        text[place], stood[place] = symbols[kept], kept
        return text, stood

    def search(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, dict[int, set[str]]]:
        """Of one shard: each document's first word, the words hit, and the items found by document."""
        parts, sizes = [np.zeros(0, np.int32)], []
        for text in texts:
            words = words_of(text)
            parts.append(np.fromiter((self.numbers.get(w, 0) for w in words), np.int32, len(words)))
            parts.append(np.zeros(1, np.int32))
            sizes.append(len(words) + 1)
        symbols, first = np.concatenate(parts), np.append(0, np.cumsum(sizes, dtype=np.int64))
        text, stood = self.stretches(symbols)
        edges, items = np.zeros(len(symbols) + 1, np.int64), {}
        index = FMIndex(text) if len(text) else None
        for windows, owners in self.by_size if index else ():
            which, at = index.search(windows)
            at = stood[at]
            np.add.at(edges, at, 1)
            np.add.at(edges, at + windows.shape[1], -1)
            for doc, window in np.unique(np.stack([np.searchsorted(first, at, "right") - 1, which], 1), axis=0).tolist():
                items.setdefault(doc, set()).update(owners[window])
        return first, np.cumsum(edges) > 0, items


def phrase_blocks(benchmark: DataFrame, window: int) -> Iterator[Phrases]:
    block, chars = [], 0
    for name, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        block.append((name, text))
        chars += len(text or "")
        if chars > BLOCK_CHARS:
            yield Phrases(block, window)
            block, chars = [], 0
    yield Phrases(block, window)


def passages(text: Column, benchmark: DataFrame, window: int = 10) -> Column:
    """What of ``benchmark(item_id, text)`` stands in a text: ``n_words``, ``items``, and spans of words.

    Spans are half-open word ranges (``starts``, ``ends``), merged where they
    touch. Null and empty texts hold no word and match nothing; benchmark rows
    without an id share the empty name.
    """
    found = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<string>").alias("items"),
                     F.array().cast("array<int>").alias("starts"), F.array().cast("array<int>").alias("ends"))
    for phrases in phrase_blocks(benchmark, window):
        found = search_in(phrases)(text, found)
    return found


def search_in(phrases: Phrases):
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        first, hit, items = phrases.search(texts)
        rows = []
        for doc, (names, starts, ends) in enumerate(zip(before["items"], before["starts"], before["ends"])):
            n_words = int(first[doc + 1] - first[doc] - 1)
            if doc in items:
                here = np.append(hit[first[doc] : first[doc] + n_words], False)
                for a, b in zip(starts, ends):
                    here[a:b] = True
                edges = np.flatnonzero(np.diff(here, prepend=False))
                names, starts, ends = sorted({*names, *items[doc]}), edges[::2], edges[1::2]
            rows.append((n_words, names, starts, ends))
        return pd.DataFrame(rows, columns=["n_words", "items", "starts", "ends"])

    return search


def cut_spans(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """The texts without the given spans of words; what stands between words of a span goes too."""
    kept = []
    for text, firsts, lasts in zip(texts, starts, ends):
        if len(firsts):
            words, at, parts = [m.span() for m in WORD.finditer(text)], 0, []
            for a, b in zip(firsts, lasts):
                parts.append(text[at : words[a][0]])
                at = words[b - 1][1]
            text = "".join([*parts, text[at:]])
        kept.append(text)
    return pd.Series(kept, dtype=object)


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with benchmark passages cut from ``text``; all other documents stay as they are."""
    found = docs.select(F.struct("*").alias("doc"), passages(F.col("text"), benchmark, window).alias("found"))
    text = F.pandas_udf(cut_spans, "string")("doc.text", "found.starts", "found.ends")
    return found.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def benchmark_contamination(spark: SparkSession, path: str) -> DataFrame:
    """How much of every document is benchmark text, in windows of ten words, and from which items."""
    found = read(spark, path, "documents").select(
        "doc_id", passages(F.col("text"), read(spark, path, "benchmark"), window=10).alias("found"))
    hits = F.aggregate(F.zip_with("found.ends", "found.starts", lambda b, a: (b - a).cast("long")),
                       F.lit(0).cast("long"), lambda total, words: total + words)
    return found.select(
        "doc_id", "found.n_words", hits.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.size("found.items") > 0).alias("contaminated"))
